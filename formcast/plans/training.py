"""Training jobs for the boosted points model, its variants and simpler auxiliary models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.metrics import mae
from formcast.models.boosting import BoostingConfig
from formcast.models.holdout import Holdout
from formcast.models.intervals import COVERAGE, with_intervals
from formcast.models.leagues import TASK_ROWS, predict_by_league
from formcast.models.linear import RIDGE_PENALTY, ridge_coefficients
from formcast.models.points import PointsModel, predict_if_fitted
from formcast.models.preparation import PreprocessingConfig
from formcast.models.split import TEST, in_split
from formcast.models.starts import predict_start_probabilities
from formcast.operators.features import is_complete
from formcast.operators.form import TARGET
from formcast.operators.picks import with_league
from formcast.plans.features import feature_table
from formcast.plans.reports import log_table
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN
from formcast.sources.folders import join_path
from formcast.sources.tables import (
    HISTORY_TABLE,
    read_history,
    read_table,
    read_tables,
    write_table,
)
from formcast.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

MODEL = "points_model"
_LOGGED_LEAGUES = 20


def read_holdout(
    spark: SparkSession,
    data_dir: str,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> Holdout:
    """Return the materialised features and train/test split for the history in ``data_dir``."""
    return Holdout.of(
        *read_tables(spark, data_dir, HISTORY_TABLE, "players"), preparation=preparation
    )


def fit_and_save(
    holdout: Holdout,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
) -> tuple[PointsModel | None, float | None]:
    """Fit and save ``points_model``. Return it and its logged test error, each None if unavailable."""
    spark = holdout.features.sparkSession
    model = holdout.fit_if_possible(settings)
    if model is None:
        return None, None
    model.save(spark, join_path(resolve_output_folder(spark, output_dir), MODEL))
    return model, holdout.report_error(model)


def train_points_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Fit the next-match points model on the training set and score all complete rows.

    ``split`` identifies the rows used for training. The result is empty if there are no training
    rows. Saves the model as ``points_model``, readable with ``PointsModel.load``, and logs its
    test error.
    """
    holdout = read_holdout(spark, data_dir, preparation)
    model, _ = fit_and_save(holdout, output_dir, settings)
    return predict_if_fitted(model, holdout.rows).select(
        *MATCH_KEY, "split", TARGET, PREDICTION_COLUMN
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    model_dir: str | None = None,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Score every history row with a saved model, filling missing features with 0.

    If ``model_dir`` is omitted, a model is fitted and saved first. Otherwise, the saved model's
    preprocessing config overrides ``preparation``. Writes the ``backfill`` table.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if model_dir is not None:
        preparation = PointsModel.load(spark, model_dir).preparation
    holdout = read_holdout(spark, data_dir, preparation)
    if model_dir is None:
        model_dir = join_path(output_dir, MODEL)
        holdout.fit(settings).save(spark, model_dir)
    scored = PointsModel.load(spark, model_dir).predict(holdout.features)
    backfill = scored.select(*MATCH_KEY, "n_filled", TARGET, PREDICTION_COLUMN)
    return write_table(backfill, output_dir, "backfill")


def league_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    task_rows: int = TASK_ROWS,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Fit one points model per league and score that league's complete rows.

    Uses the same features and split as the global model. ``predicted_points`` is null for leagues
    with no training rows. Leagues with more than ``task_rows`` rows use distributed training.

    Writes each league's test error to the ``league_errors`` table and logs the largest errors.
    """
    holdout = read_holdout(spark, data_dir, preparation)
    league_rows = with_league(holdout.rows, read_table(spark, data_dir, "teams"))
    predictions = predict_by_league(league_rows, settings, task_rows)
    errors = (
        predictions.filter(in_split(TEST))
        .groupBy("league_id")
        .agg(F.count("*").alias("n_test"), mae(TARGET, PREDICTION_COLUMN).alias("mae"))
    )
    errors = write_table(
        errors, resolve_output_folder(spark, output_dir), "league_errors"
    )
    log_table(
        log, "Largest test errors", errors.orderBy(F.desc("mae")), _LOGGED_LEAGUES
    )
    return predictions


def linear_points_model(
    spark: SparkSession, data_dir: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return ridge regression coefficients as an interpretable benchmark for the boosted model.

    One row per ``term``: the intercept, which is the mean of the next match's points, and each
    feature's points per standard deviation. Fitted on all complete rows.
    """
    return ridge_coefficients(
        feature_table(spark, data_dir).filter(is_complete()), penalty
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    coverage: float = COVERAGE,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Return prediction intervals for next-match points, with 80% coverage by default.

    One row per complete row. ``low_points`` and ``high_points`` are fitted on the training set, so
    the test set can be used to measure empirical coverage.
    """
    return with_intervals(
        read_holdout(spark, data_dir, preparation).rows, coverage
    ).select(*MATCH_KEY, "split", TARGET, "low_points", "high_points")


def start_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, predict the probability of playing at least 60 minutes in the next one.

    ``start_chance`` is based on the player's position and playing time to date. The last four
    gameweeks are held out as ``test``; rows with no label yet are marked ``score``.
    """
    probabilities = predict_start_probabilities(read_history(spark, data_dir))
    return probabilities.select(*MATCH_KEY, "split", "starts_next", "start_chance")
