"""Flatten parsed responses into player, fixture and match tables.

All functions expect valid responses with a parsed ``document`` column. The order of JSON arrays is
significant, so element positions are preserved as columns from the start.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.match import price
from formcast.functions.text import match_summary, player_name
from formcast.operators.keyed import get_latest_per_key
from formcast.schemas import (
    FETCH_ORDER,
    HISTORY_COLUMNS,
    PLAYER_DETAIL_COLUMNS,
    PLAYER_VALUE_COLUMNS,
)

# Number of matches shown in a preview.
PREVIEW_MATCHES = 3


def get_latest_responses(responses: DataFrame, key_col: str) -> DataFrame:
    """Return the most recently fetched response for each league or player."""
    return get_latest_per_key(responses, [key_col], FETCH_ORDER)


def _explode_entries(responses: DataFrame, array_col: str, pos_col: str) -> DataFrame:
    passthrough_cols = [name for name in responses.columns if name != "document"]
    exploded_df = responses.select(
        *passthrough_cols, F.posexplode(array_col).alias(pos_col, "entry")
    )
    return exploded_df.selectExpr(
        *passthrough_cols, f"BIGINT({pos_col}) AS {pos_col}", "entry.*"
    )


def explode_player_entries(bootstraps: DataFrame) -> DataFrame:
    """Explode each player list into one row per entry, with its position in ``list_seq``."""
    return _explode_entries(bootstraps, "document.elements", "list_seq")


def explode_match_entries(summaries: DataFrame) -> DataFrame:
    """Explode each match list into one row per entry, with its position in ``match_seq``."""
    entries = _explode_entries(summaries, "document.history", "match_seq")
    return entries.withColumnRenamed("round", "gameweek")


def explode_fixture_entries(schedules: DataFrame) -> DataFrame:
    """Explode each schedule into one row per entry, with its position in ``fixture_seq``."""
    return _explode_entries(schedules, "document", "fixture_seq").withColumnRenamed(
        "id", "fixture_id"
    )


def get_current_player_entries(bootstraps: DataFrame) -> DataFrame:
    """Return the entries of each league's latest player list."""
    return explode_player_entries(get_latest_responses(bootstraps, "league_id"))


def get_current_matches(summaries: DataFrame) -> DataFrame:
    """Return the entries of each player's latest match list."""
    return explode_match_entries(
        get_latest_responses(summaries, "player_id").drop(*FETCH_ORDER)
    )


def get_current_fixtures(schedules: DataFrame) -> DataFrame:
    """Return the entries of each league's latest schedule."""
    return explode_fixture_entries(
        get_latest_responses(schedules, "league_id").drop(*FETCH_ORDER)
    )


def get_listed_players(bootstraps: DataFrame) -> DataFrame:
    """Return the player table with ``league_id``, deduplicated to the latest entry per ID."""
    entries = get_current_player_entries(bootstraps).dropna(subset=["id"])
    latest_entries = get_latest_per_key(entries, ["id"], [*FETCH_ORDER, "list_seq"])
    return latest_entries.select("id", "league_id", *PLAYER_VALUE_COLUMNS)


def select_player_details(players: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select player details using the history's column names, with the price in whole units."""
    return players.select(
        F.col("id").alias("player_id"),
        *passthrough_cols,
        player_name(F.col("first_name"), F.col("second_name")).alias("player_name"),
        F.col("element_type").alias("position"),
        F.col("team").alias("team_id"),
        "now_cost",
        price().alias("price"),
    )


def assemble_history(players: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return listed players' matches, enriched with their current name, position and team.

    The join runs before the match lists are exploded, so it shuffles only one row per player.
    """
    details = select_player_details(players).select("player_id", *PLAYER_DETAIL_COLUMNS)
    match_lists = get_latest_responses(summaries, "player_id").join(
        details, "player_id"
    )
    return explode_match_entries(match_lists).select(*HISTORY_COLUMNS)


def sightings(bootstraps: DataFrame) -> DataFrame:
    """Return each player's team, position and price per response, from their last entry in it."""
    return (
        build_observation_lists(bootstraps)
        .select(*FETCH_ORDER, F.inline("sightings"))
        .drop("list_seq")
    )


def build_observation_lists(bootstraps: DataFrame) -> DataFrame:
    """Build one ``sightings`` array per response, keeping each player's last entry.

    Sorting the array by ID makes a player's entries adjacent, so deduplication needs no shuffle.
    """
    sorted_entries = bootstraps.selectExpr(
        *FETCH_ORDER,
        """sort_array(transform(document.elements, (entry, list_seq) -> struct(
            entry.id AS player_id,
            list_seq AS list_seq,
            entry.team AS team_id,
            entry.element_type AS position,
            entry.now_cost AS now_cost
        ))) AS entries""",
    )
    return sorted_entries.selectExpr(
        *FETCH_ORDER,
        """filter(entries, (entry, place) ->
            entry.player_id IS NOT NULL
            AND entry.player_id IS DISTINCT FROM get(entries, place + 1).player_id
        ) AS sightings""",
    )


def summarise_snapshots(bootstraps: DataFrame) -> DataFrame:
    """Return each league's latest team, player and gameweek counts, and its first listed player."""
    first_player = F.get("document.elements", 0)
    return get_latest_responses(
        bootstraps.select(
            "league_id",
            *FETCH_ORDER,
            F.array_size("document.teams").alias("n_teams"),
            F.array_size("document.elements").alias("n_players"),
            F.array_size("document.events").alias("n_gameweeks"),
            first_player["id"].alias("player_id"),
            player_name(first_player["first_name"], first_player["second_name"]).alias(
                "player_name"
            ),
        ),
        "league_id",
    ).drop(*FETCH_ORDER)


def preview_first_matches(
    summaries: DataFrame, limit: int = PREVIEW_MATCHES
) -> DataFrame:
    """Return each player's current match count and their first ``limit`` matches as one string."""
    lines = F.transform(F.slice("document.history", 1, limit), match_summary)
    return get_latest_responses(summaries, "player_id").select(
        "player_id",
        F.array_size("document.history").alias("n_matches"),
        F.array_join(lines, "; ").alias("first_matches"),
    )
