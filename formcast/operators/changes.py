"""Change detection across successive responses: players, prices, results and fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.match import flag
from formcast.operators.calendar import calendar_of
from formcast.operators.documents import (
    explode_fixture_entries,
    explode_player_entries,
    sightings,
)
from formcast.operators.keyed import join_lookup
from formcast.operators.timeline import Timeline
from formcast.schemas import FETCH_ORDER, MATCH_KEY
from formcast.sources.workspace import checkpoint

VERSIONED_COLUMNS = ("team_id", "position", "now_cost")
CORRECTABLE_COLUMNS = (
    "total_points",
    "minutes",
    "goals_scored",
    "assists",
    "clean_sheets",
)


def build_player_versions(bootstraps: DataFrame) -> DataFrame:
    """Build an SCD Type 2 player table: one row per period of unchanged team, position and price."""
    observations = checkpoint(sightings(bootstraps.dropDuplicates(["fetch_id"])))
    state = F.struct(*VERSIONED_COLUMNS)
    versioned_df = (
        Timeline.of_rows(observations, FETCH_ORDER)
        .nearby(
            lambda window: {
                "is_change": ~state.eqNullSafe(F.lag(state).over(window)),
                "next_seen_at": F.lead("fetched_at").over(window),
            },
            reach=1,
        )
        .to_date({"version_no": flag(F.col("is_change"))})
        .rows
    )
    has_ended = F.count("next_seen_at") == F.count("*")
    return versioned_df.groupBy(
        "player_id",
        F.col("version_no").cast("int").alias("version_no"),
        *VERSIONED_COLUMNS,
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.when(has_ended, F.max("next_seen_at")).alias("valid_to"),
        F.count("*").alias("n_sightings"),
    )


def join_as_of_deadline(
    history: DataFrame, gameweeks: DataFrame, bootstraps: DataFrame
) -> DataFrame:
    """Join each match to the player's latest observation as of the gameweek deadline.

    Only a player's last observation between two deadlines can match. That leaves at most one per
    gameweek, few enough to join as an array no matter how often the player was observed.
    """
    upcoming_deadlines = F.filter(
        "deadlines", lambda deadline: deadline >= F.col("fetched_at")
    )
    observations = (
        explode_player_entries(
            bootstraps.withColumn("deadlines", calendar_of(gameweeks, "deadline_time"))
            .withColumn("next_deadline", F.array_min(upcoming_deadlines))
            .drop("deadlines")
        )
        .dropna(subset=["id", "next_deadline"])
        .groupBy(F.col("id").alias("player_id"), "next_deadline")
        .agg(
            F.max(F.struct(*FETCH_ORDER, "list_seq", "now_cost", "team")).alias(
                "sighting"
            )
        )
        .groupBy("player_id")
        .agg(F.collect_list("sighting").alias("sightings"))
    )
    matches = join_lookup(history.select(*MATCH_KEY, "gameweek"), gameweeks, "gameweek")
    latest_observation = F.expr(
        "array_max(filter(sightings, seen -> seen.fetched_at <= deadline_time))"
    )
    return (
        join_lookup(matches, observations, "player_id")
        .withColumn("seen", latest_observation)
        .selectExpr(
            *MATCH_KEY,
            "gameweek",
            "seen.fetched_at AS seen_at",
            "seen.now_cost AS cost_at_deadline",
            "seen.team AS team_at_deadline",
        )
    )


def detect_corrections(summaries: DataFrame) -> DataFrame:
    """Return one row per match field that changed since the player's previous summary.

    Duplicate responses sort next to each other, so they produce no differences. They get unique
    IDs only so that any number of them can be split across tasks.
    """
    match_lists = checkpoint(
        summaries.selectExpr(
            "player_id",
            *FETCH_ORDER,
            "monotonically_increasing_id() AS copy",
            "document.history",
        )
    )
    changed_df = (
        Timeline.of_rows(match_lists, [*FETCH_ORDER, "copy"])
        .nearby(lambda window: {"earlier": F.lag("history").over(window)}, reach=1)
        .rows.filter("earlier != history")
    )
    stack_args = ", ".join(
        f"'{c}', pair.earlier.{c}, pair.history.{c}" for c in CORRECTABLE_COLUMNS
    )
    return (
        changed_df.selectExpr(
            "player_id",
            "fetch_id",
            "posexplode(arrays_zip(earlier, history)) AS (match_seq, pair)",
        )
        .filter("pair.earlier != pair.history")
        .selectExpr(
            "player_id",
            "fetch_id",
            "BIGINT(match_seq) AS match_seq",
            f"stack({len(CORRECTABLE_COLUMNS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def detect_reschedules(schedules: DataFrame) -> DataFrame:
    """Return fixtures whose gameweek differs between their league's earliest and latest schedule."""
    fetch_order = F.struct(*FETCH_ORDER)
    earliest_and_latest = (
        schedules.groupBy("league_id")
        .agg(
            F.min_by("document", fetch_order).alias("old"),
            F.max_by("document", fetch_order).alias("new"),
        )
        .selectExpr(
            "league_id", "stack(2, false, old, true, new) AS (is_new, document)"
        )
    )
    entry = F.struct("fixture_seq", "event", "team_h", "team_a")
    is_new = F.col("is_new")
    return (
        explode_fixture_entries(earliest_and_latest)
        .dropna(subset=["fixture_id"])
        .groupBy("league_id", "fixture_id")
        .agg(
            F.max(F.when(~is_new, entry)).alias("old"),
            F.max(F.when(is_new, entry)).alias("new"),
        )
        .filter(
            "old IS NOT NULL AND new IS NOT NULL AND old.event IS DISTINCT FROM new.event"
        )
        .selectExpr(
            "league_id",
            "fixture_id",
            "new.team_h",
            "new.team_a",
            "old.event AS old_event",
            "new.event AS new_event",
            """CASE
                WHEN old.event IS NULL THEN 'scheduled'
                WHEN new.event IS NULL THEN 'postponed'
                ELSE 'moved'
            END AS change_kind""",
        )
    )
