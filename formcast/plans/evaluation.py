"""Evaluation jobs for the points model: error metrics, backtests, tuning and feature importance."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.match import PREMIUM_PRICE
from formcast.functions.metrics import mae, rmse
from formcast.models.boosting import BoostingConfig
from formcast.models.holdout import Holdout
from formcast.models.inspection import permutation_importances, split_importances
from formcast.models.points import PointsModel, predict_if_fitted
from formcast.models.preparation import PreprocessingConfig
from formcast.models.validation import (
    BAND_POINTS,
    Backtest,
    calibration,
    errors_by_position,
    search_settings,
)
from formcast.operators.backtest import baseline_error, scorable
from formcast.operators.csv_lines import archived_season
from formcast.operators.features import FEATURES, build_point_in_time_features
from formcast.operators.form import TARGET
from formcast.plans.ingest import load_history_csv
from formcast.plans.reports import log_table
from formcast.plans.training import MODEL, read_holdout
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN
from formcast.sources.folders import join_path
from formcast.sources.tables import (
    HISTORY_TABLE,
    read_history,
    read_tables,
    write_table,
)
from formcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

PAST_ONLY_FEATURES = (
    *[name for name in FEATURES if name != "premium_tag"],
    "total_points",
)


class Evaluation(NamedTuple):
    """A single-row report, the holdout model (``None`` without training data) and its features."""

    report: DataFrame
    model: PointsModel | None
    features: DataFrame


def evaluate(
    holdout: Holdout, settings: BoostingConfig = BoostingConfig()
) -> Evaluation:
    """Compute baseline, holdout and backtest metrics, fitting all models in one batch."""
    features = holdout.features
    backtest = _build_backtest(holdout, "total_points")
    fit_specs = [holdout.wanted_fit(settings), *backtest.fits(settings)]
    model, *fold_models = holdout.fit_together(fit_specs)
    fold_metrics = backtest.errors(fold_models)
    n_folds, walk_forward_mae = fold_metrics.agg(
        F.count("*"), F.avg("model_mae")
    ).first()
    metrics = {
        "model_rows": F.lit(holdout.rows.count()).cast("bigint"),
        "holdout_mae": F.lit(model and holdout.report_error(model)).cast("double"),
        "n_folds": F.lit(n_folds).cast("bigint"),
        "walk_forward_mae": F.lit(walk_forward_mae).cast("double"),
    }
    return Evaluation(baseline_error(features).withColumns(metrics), model, features)


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Return a single-row report comparing form baseline, holdout and backtest errors.

    ``baseline_mae`` covers every row with a baseline and a next match, ``holdout_mae`` covers the
    25% test split of ``model_rows``, and ``walk_forward_mae`` is the unweighted mean over the folds
    of ``walk_forward_validation``. An error metric is null if there are no rows to evaluate.

    Saves the model as ``points_model``, and writes and logs its ``feature_importances``. Call
    ``evaluate`` to get the model and the feature table as objects.
    """
    report, model, _ = evaluate(read_holdout(spark, data_dir, preparation), settings)
    output_dir = resolve_output_folder(spark, output_dir)
    if model:
        model.save(spark, join_path(output_dir, MODEL))
    importances = write_table(
        split_importances(spark, model), output_dir, "feature_importances"
    )
    log_table(
        log,
        "Feature importances",
        importances.orderBy("importance_rank"),
        len(FEATURES),
    )
    return report


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    label: str = "total_points",
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Refit the model at each gameweek cutoff and evaluate it on the following gameweek.

    Returns one row per fold of ``walk_forward_folds``. ``constant_mae`` is the error of predicting
    the training mean. The default label is the row's own points, which leak into its features, so
    these errors say little about forecast accuracy. Use ``leak_free_backtest`` to measure that.
    """
    fold_metrics = _build_backtest(
        read_holdout(spark, data_dir, preparation), label
    ).run(settings)
    log_table(
        log,
        "Mean error of the folds",
        fold_metrics.agg(F.avg("model_mae").alias("mae")),
        1,
    )
    return fold_metrics.selectExpr(
        "cutoff", "n_train", "n_test", "constant_mae", "model_mae AS mae"
    )


def leak_free_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Backtest the model against the baseline, using point-in-time features to avoid leakage.

    Each fold trains on rows whose next match was played by the cutoff, and is tested on rows
    whose next match falls in the following gameweek.
    """
    labeled_rows = scorable(
        build_point_in_time_features(read_history(spark, data_dir))
    ).select(
        *MATCH_KEY,
        "gameweek",
        "next_gameweek",
        "expected_points",
        *PAST_ONLY_FEATURES,
        TARGET,
    )
    # In a double gameweek, the first match has not been played when the second is forecast.
    is_known_at_forecast = F.col("gameweek") < F.col("next_gameweek")
    backtest = Backtest(
        materialize(labeled_rows),
        TARGET,
        "next_gameweek",
        testable=is_known_at_forecast,
    )
    return backtest.run(settings, PAST_ONLY_FEATURES).drop("constant_mae")


def cross_season_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingConfig = BoostingConfig(),
    premium_threshold: float = PREMIUM_PRICE,
) -> DataFrame:
    """Train on another season's CSV exports and evaluate on each gameweek of the stored season.

    Training uses all complete rows from the valid lines in ``history_files`` and none of the stored
    history. Model errors are reported alongside those of the form baseline and of predicting the
    archive's mean points. The result is empty if the archive has no complete rows.

    Saves the model as ``points_model`` and quarantines invalid lines.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    preparation = PreprocessingConfig(premium_threshold, 0)
    history, players = read_tables(spark, data_dir, HISTORY_TABLE, "players")
    archived_history = archived_season(load_history_csv(spark, data_dir, output_dir))
    training_set = Holdout.of(archived_history, players, preparation=preparation)
    n_train, train_mean = training_set.rows.agg(F.count("*"), F.avg(TARGET)).first()
    if model := training_set.fit_if_possible(settings):
        model.save(spark, join_path(output_dir, MODEL))
    predictions = predict_if_fitted(
        model, Holdout.of(history, players, preparation=preparation).rows
    )
    return (
        predictions.withColumn("constant", F.lit(train_mean).cast("double"))
        .groupBy("gameweek")
        .agg(
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            rmse(TARGET, "constant").alias("constant_rmse"),
            mae(TARGET, "expected_points").alias("baseline_mae"),
            rmse(TARGET, "expected_points").alias("baseline_rmse"),
            mae(TARGET, PREDICTION_COLUMN).alias("model_mae"),
            rmse(TARGET, PREDICTION_COLUMN).alias("model_rmse"),
        )
    )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Rank features by their share of the points model's total gain (squared error reduction)."""
    holdout = read_holdout(spark, data_dir, preparation)
    return split_importances(spark, holdout.fit_if_possible(settings))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Measure the increase in the model's holdout error when each feature is permuted.

    Returns one row per feature. Values are permuted across the test rows without refitting.
    ``mae_increase`` is 0 for a feature that the model ignores, and may be negative by chance.
    """
    holdout = read_holdout(spark, data_dir, preparation)
    model = holdout.fit_if_possible(settings)
    if model is None:
        metrics_schema = "holdout_mae DOUBLE, permuted_mae DOUBLE, mae_increase DOUBLE"
        return create_small_dataframe(spark, [], f"feature STRING, {metrics_schema}")
    return permutation_importances(model, holdout.test)


def tune_points_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Run a grid search over the points model's tree depth and tree count on a single holdout.

    Tries depths 2 to 4 with one third, two thirds and all of the trees in ``settings``. ``is_best``
    marks the lowest ``test_mae``.
    """
    tree_counts = [settings.trees * thirds // 3 for thirds in (1, 2, 3)]
    holdout = read_holdout(spark, data_dir, preparation)
    return search_settings(holdout.rows, settings, tree_counts=tree_counts)


def model_error_breakdown(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Compare model and form baseline errors on the same test rows, by position and overall.

    Use this to quantify the improvement over the baseline, since ``evaluation_report`` evaluates
    the two on different rows. The total row has ``position_group`` set to ``all``.
    """
    holdout = read_holdout(spark, data_dir, preparation)
    return errors_by_position(_score_test_rows(holdout, settings))


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingConfig = BoostingConfig(),
    band_points: float = BAND_POINTS,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Measure calibration by comparing predicted points with mean actual points.

    Test rows are binned by prediction, with ``band_from`` as each bin's lower bound. The top bins
    matter most, since picks are drawn from them. ``standard_error`` refers to ``mean_actual``.
    """
    holdout = read_holdout(spark, data_dir, preparation)
    return calibration(_score_test_rows(holdout, settings), band_points)


def _score_test_rows(holdout: Holdout, settings: BoostingConfig) -> DataFrame:
    return predict_if_fitted(holdout.fit_if_possible(settings), holdout.test)


def _build_backtest(holdout: Holdout, label: str) -> Backtest:
    return Backtest(
        holdout.features, label, known_in="gameweek", usable=holdout.is_complete(label)
    )
