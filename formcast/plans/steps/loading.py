"""Loading steps, from raw API responses to the stored match history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import schemas
from formcast.functions import text
from formcast.operators import documents
from formcast.operators.keyed import join_lookup
from formcast.operators.ranking import with_global_row_number
from formcast.schemas import MATCH_KEY, MATCH_ORDER, MATCH_VALUE_COLUMNS
from formcast.sources.csv_files import csv_path, read_history_csv, write_csv
from formcast.sources.responses import (
    BOOTSTRAP_LOG,
    SCHEDULE_LOG,
    SUMMARY_LOG,
    ResponseLog,
    read_usable,
    read_usable_for_keys,
)
from formcast.sources.tables import HISTORY_TABLE, read_history, read_table
from formcast.sources.workspace import checkpoint, resolve_output_folder


def scan_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid bootstrap responses into one row per player entry, with its array index."""
    return documents.explode_player_entries(
        _read_distinct_responses(spark, data_dir, BOOTSTRAP_LOG)
    )


def scan_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid summary responses into one row per match entry, with its array index."""
    return documents.explode_match_entries(
        _read_distinct_responses(spark, data_dir, SUMMARY_LOG)
    )


def scan_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid schedule responses into one row per fixture, with its array index."""
    return documents.explode_fixture_entries(
        _read_distinct_responses(spark, data_dir, SCHEDULE_LOG)
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teams, players and gameweeks in each league's latest snapshot."""
    counts = documents.summarise_snapshots(read_usable(spark, data_dir, BOOTSTRAP_LOG))
    return counts.select("league_id", "n_teams", "n_players", "n_gameweeks")


def match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches in each player's latest summary, including unlisted players."""
    return documents.get_current_matches(read_usable(spark, data_dir, SUMMARY_LOG))


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line description of every match in each player's latest summary."""
    latest = documents.get_latest_responses(
        read_usable(spark, data_dir, SUMMARY_LOG), "player_id"
    )
    descriptions = F.posexplode(F.transform("document.history", text.match_summary))
    return latest.select("player_id", descriptions).selectExpr(
        "player_id", "BIGINT(pos) AS match_seq", "col AS description"
    )


def first_matches(
    spark: SparkSession, data_dir: str, count: int = documents.PREVIEW_MATCHES
) -> DataFrame:
    """Return the first ``count`` matches of each league's first listed player."""
    leagues = checkpoint(
        documents.summarise_snapshots(read_usable(spark, data_dir, BOOTSTRAP_LOG))
    )
    matches = documents.get_current_matches(
        read_usable_for_keys(leagues, data_dir, SUMMARY_LOG)
    )
    preview = join_lookup(
        leagues, matches.filter(F.col("match_seq") < count), "player_id", "inner"
    )
    return preview.select("league_id", *MATCH_KEY, *MATCH_VALUE_COLUMNS)


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players table with the column names used by the match history."""
    return documents.select_player_details(read_table(spark, data_dir, "players"))


def player_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player's full name."""
    return player_dimension(spark, data_dir).select("player_id", "player_name")


def price_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player's price in tenths and in whole units."""
    return player_dimension(spark, data_dir).select("player_id", "now_cost", "price")


def join_players_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match history by joining the players table to the latest summaries."""
    players = read_table(spark, data_dir, "players")
    return documents.assemble_history(
        players, read_usable(spark, data_dir, SUMMARY_LOG)
    )


def write_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as ``match_history.csv`` without sorting it, and read it back."""
    path = csv_path(resolve_output_folder(spark, output_dir), HISTORY_TABLE)
    write_csv(read_history(spark, data_dir).select(*schemas.HISTORY_COLUMNS), path)
    return read_history_csv(spark, path)


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per player, with a grand total row whose ``player_id`` is null."""
    counts = read_history(spark, data_dir).groupBy("player_id").count()
    return counts.rollup("player_id").agg(F.sum("count").alias("n_matches"))


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each match a global row number, ordered by player and then chronologically."""
    order = ["player_id", *MATCH_ORDER]
    return with_global_row_number(
        read_history(spark, data_dir).select(order), order, "row_no"
    )


def _read_distinct_responses(
    spark: SparkSession, data_dir: str, log: ResponseLog
) -> DataFrame:
    return read_usable(spark, data_dir, log).dropDuplicates(["fetch_id"])
