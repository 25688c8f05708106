"""Fixture schedule jobs: next opponents, double and blank gameweeks, difficulty and projections."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import schedule
from formcast.operators.form import get_latest_form
from formcast.sources.tables import HISTORY_TABLE, read_table, read_tables


def next_fixture_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next gameweek, opponent and venue for each team yet to play in that gameweek.

    The next gameweek is the earliest with an unfinished fixture in any league. If a team has
    multiple fixtures in it (``n_sides``), the last one listed is used.
    """
    return schedule.get_next_opponents(read_table(spark, data_dir, "fixtures"))


def double_and_blank_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gameweeks in which a team has multiple fixtures or none.

    ``week_kind`` is ``double`` or ``blank``. Finished fixtures are included, and duplicate fixtures
    are counted once.
    """
    tables = read_tables(spark, data_dir, "teams", "gameweeks", "fixtures")
    return schedule.find_irregular_gameweeks(*tables)


def fixture_run_difficulty(
    spark: SparkSession, data_dir: str, horizon: int = schedule.HORIZON
) -> DataFrame:
    """Compute each team's fixture difficulty over the next ``horizon`` gameweeks.

    Returns one row per team. ``mean_difficulty`` is the mean points conceded by its opponents, so
    higher is easier. ``n_rated`` counts the fixtures for which that value is available.
    """
    tables = read_tables(spark, data_dir, "teams", "fixtures", HISTORY_TABLE)
    return schedule.compute_schedule_difficulty(*tables, horizon)


def multi_gameweek_projection(
    spark: SparkSession, data_dir: str, horizon: int = schedule.HORIZON
) -> DataFrame:
    """Project each player's points per gameweek, accounting for double and blank gameweeks.

    Returns one row per player with a baseline for each of the next ``horizon`` gameweeks. Each
    fixture adds that baseline, scaled by the opponent's points conceded relative to the average.
    """
    history, fixtures = read_tables(spark, data_dir, HISTORY_TABLE, "fixtures")
    return schedule.project_gameweeks(
        get_latest_form(history), fixtures, history, horizon
    )
