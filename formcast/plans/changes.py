"""Change tracking jobs: player versions, point-in-time prices, corrections and reschedules."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import changes
from formcast.sources.responses import (
    BOOTSTRAP_LOG,
    SCHEDULE_LOG,
    SUMMARY_LOG,
    read_usable,
)
from formcast.sources.tables import HISTORY_TABLE, read_tables, write_table
from formcast.sources.workspace import resolve_output_folder


def player_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, position and price.

    A new version starts when a player's values differ from their previous snapshot, in any league.
    It is effective from ``valid_from`` to ``valid_to``, which is null for the current version. A
    version is not closed when the player is missing from a snapshot.

    Writes the ``player_versions`` table.
    """
    versions = changes.build_player_versions(
        read_usable(spark, data_dir, BOOTSTRAP_LOG)
    )
    return write_table(
        versions, resolve_output_folder(spark, output_dir), "player_versions"
    )


def prices_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to the player's price and team as of the gameweek deadline.

    Values come from the player's latest snapshot at or before the deadline, fetched at ``seen_at``.
    All three columns are null if no such snapshot exists or the gameweek is not in the calendar.
    """
    history, gameweeks = read_tables(spark, data_dir, HISTORY_TABLE, "gameweeks")
    return changes.join_as_of_deadline(
        history, gameweeks, read_usable(spark, data_dir, BOOTSTRAP_LOG)
    )


def summary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upstream corrections to match data between consecutive fetches of a player.

    Compares each usable summary with the previous one, entry by entry. Returns one row per newer
    ``fetch_id``, match and changed ``field_name``. Newly added matches do not count as corrections.
    """
    return changes.detect_corrections(read_usable(spark, data_dir, SUMMARY_LOG))


def fixture_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moved, postponed or newly scheduled fixtures, which make earlier forecasts stale.

    Compares each league's earliest and latest usable schedules by fixture ID. A fixture is
    ``postponed`` if its gameweek changed to null, and ``scheduled`` if it changed from null.
    """
    return changes.detect_reschedules(read_usable(spark, data_dir, SCHEDULE_LOG))
