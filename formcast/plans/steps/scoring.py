"""Scoring steps, from features to a published ranking. Uses the baseline, which needs no training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast import schemas
from formcast.functions import metrics
from formcast.functions.match import round_for_comparison
from formcast.models.vectors import feature_array
from formcast.operators.backtest import baseline_error, scorable
from formcast.operators.features import FEATURES, is_complete, fill_missing_with_zero
from formcast.operators.form import TARGET, with_form
from formcast.operators.picks import (
    TOP_PLAYERS,
    baseline_predictions,
    rank_players,
    ranking_order,
)
from formcast.plans.baseline import baseline_forecast
from formcast.plans.features import feature_table
from formcast.plans.reports import PREDICTIONS
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN
from formcast.sources.csv_files import csv_path, read_csv_with_row_numbers
from formcast.sources.tables import HISTORY_TABLE, read_history, read_tables
from formcast.sources.workspace import resolve_output_folder


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with a non-null target (the player's points in their next match)."""
    labelled = with_form(read_history(spark, data_dir)).dropna(subset=[TARGET])
    return labelled.select(*MATCH_KEY, "gameweek", TARGET)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table rows with no missing features or target."""
    return feature_table(spark, data_dir).filter(is_complete())


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows as model input: a feature array and a label."""
    return complete_cases(spark, data_dir).select(
        *MATCH_KEY,
        feature_array().alias("features"),
        F.col(TARGET).cast("double").alias("label")
    )


def zero_fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's features with missing values filled with 0, as at scoring time."""
    return fill_missing_with_zero(
        feature_table(spark, data_dir).select(*MATCH_KEY, *FEATURES)
    )


def baseline_expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline prediction after each match."""
    return with_form(read_history(spark, data_dir)).select(
        *MATCH_KEY, "expected_points"
    )


def absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each baseline prediction's absolute error against the next match's points."""
    error = metrics.absolute_error(TARGET, "expected_points").alias("abs_error")
    return scorable(with_form(read_history(spark, data_dir))).select(*MATCH_KEY, error)


def baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the baseline's mean absolute error on next-match points."""
    return baseline_error(with_form(read_history(spark, data_dir)))


def prediction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six output columns for each player, before ranking."""
    return baseline_predictions(*read_tables(spark, data_dir, HISTORY_TABLE, "players"))


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by baseline prediction without publishing the result."""
    return rank_players(
        prediction_columns(spark, data_dir), round_for_comparison(PREDICTION_COLUMN)
    )


def top_players(
    spark: SparkSession, data_dir: str, count: int = TOP_PLAYERS
) -> DataFrame:
    """Return the top ``count`` players by baseline prediction, avoiding a full sort."""
    order = ranking_order(round_for_comparison(PREDICTION_COLUMN))
    top = prediction_columns(spark, data_dir).orderBy(order).limit(count)
    rank = F.row_number().over(Window.orderBy(order)).cast("bigint")
    return top.select(rank.alias("forecast_rank"), "*")


def write_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ranking as ``predictions.csv``, and read it back with each row's place."""
    output_dir = resolve_output_folder(spark, output_dir)
    baseline_forecast(spark, data_dir, output_dir)
    path = csv_path(output_dir, PREDICTIONS)
    return read_csv_with_row_numbers(
        spark, path, schemas.PREDICTIONS_SCHEMA, "forecast_rank"
    )
