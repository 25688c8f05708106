"""Steps that compute features from a player's own match history, keyed by match."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.form import FORM_COLUMNS, TARGET, get_latest_form, with_form
from formcast.operators.season import with_season_rates
from formcast.operators.timeline import Timeline
from formcast.schemas import HISTORY_COLUMNS, MATCH_KEY
from formcast.sources.tables import read_history


def start_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each match with 1 if the player played at least 60 minutes."""
    return _select_form_columns(spark, data_dir, "start_flag")


def appearance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each match with 1 if the player played any minutes."""
    return _select_form_columns(spark, data_dir, "appearances")


def points_per_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's points scaled to 90 minutes."""
    return _select_form_columns(spark, data_dir, "points_per_90")


def last_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points from the player's previous match."""
    return _select_form_columns(spark, data_dir, "last_points")


def rolling_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean minutes over the last five matches."""
    return _select_form_columns(spark, data_dir, "minutes_last5")


def rolling_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of starts in the last five matches."""
    return _select_form_columns(spark, data_dir, "starts_last5")


def rolling_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total goals over the last three and five matches."""
    return _select_form_columns(spark, data_dir, "goals_last3", "goals_last5")


def rolling_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total assists over the last three and five matches."""
    return _select_form_columns(spark, data_dir, "assists_last3", "assists_last5")


def next_points_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training target: the points from the player's next match."""
    return _select_form_columns(spark, data_dir, TARGET)


def season_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean points over all the player's matches."""
    return _select_season_column(spark, data_dir, "season_avg")


def home_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's mean home points for home matches, and 0 otherwise."""
    return _select_season_column(spark, data_dir, "home_avg")


def season_points_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total points over all the player's matches."""
    return _select_season_column(spark, data_dir, "season_points_total")


def points_per_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's points per appearance."""
    return _select_season_column(spark, data_dir, "season_points_per_appearance")


def season_goal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's goals per appearance."""
    return _select_season_column(spark, data_dir, "season_goal_rate")


def season_assist_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's assists per appearance."""
    return _select_season_column(spark, data_dir, "season_assist_rate")


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest match, however old, with their form after that match."""
    return get_latest_form(read_history(spark, data_dir)).select(
        *HISTORY_COLUMNS, *FORM_COLUMNS
    )


def _select_form_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return with_form(read_history(spark, data_dir)).select(*MATCH_KEY, *columns)


def _select_season_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    matches = Timeline.of_matches(read_history(spark, data_dir))
    return with_season_rates(matches).select(*MATCH_KEY, column)
