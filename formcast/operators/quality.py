"""Data quality checks for the stored history, its consistency with the schedule, and the crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.match import MATCH_MINUTES, POSITIONS
from formcast.operators.keyed import join_lookup, anti_join
from formcast.operators.schedule import get_distinct_sides
from formcast.operators.timeline import Timeline
from formcast.schemas import EXPORT_TYPES, HISTORY_COLUMNS, MATCH_KEY, MATCH_ORDER
from formcast.sources.responses import USABLE
from formcast.sources.workspace import checkpoint

# Summaries older than this are stale and get refetched.
FRESHNESS_HOURS = 72

# Valid-range SQL predicate for each bounded measure.
_VALID_VALUE_CONDITIONS = {
    "minutes": f"minutes BETWEEN 0 AND {MATCH_MINUTES}",
    "goals_scored": "goals_scored >= 0",
    "assists": "assists >= 0",
}
# Maps each rule name to a SQL predicate that is true when a history row violates it.
RULES = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in HISTORY_COLUMNS),
    "unknown_player": "is_listed IS NULL",
    "unknown_position": f"position NOT IN {tuple(POSITIONS)}",
    "own_opponent": "team_id = opponent_team",
    "impossible_value": f"NOT ({' AND '.join(_VALID_VALUE_CONDITIONS.values())})",
    "points_without_minutes": "minutes = 0 AND total_points != 0",
    "repeated_entry": "match_seq > first_equal_seq",
    "out_of_order": "gameweek < previous_gameweek",
}


def rule_breaches(history: DataFrame, players: DataFrame) -> DataFrame:
    """Return history rows that violate any rule, with the rule names in ``broken_rules``."""
    dedup_cols = [name for name in EXPORT_TYPES if name != "player_id"]
    enriched = (
        Timeline.of_matches(history, order=["match_seq"])
        .nearby(
            lambda window: {"previous_gameweek": F.lag("gameweek").over(window)},
            reach=1,
        )
        .overall({"first_equal_seq": F.min("match_seq")}, alike=dedup_cols)
        .rows.join(
            players.selectExpr("id AS player_id", "true AS is_listed"),
            "player_id",
            "left",
        )
    )
    violated_rules = F.array(
        *[F.when(F.expr(condition), name) for name, condition in RULES.items()]
    )
    return enriched.filter(
        " OR ".join(f"({condition})" for condition in RULES.values())
    ).select(*HISTORY_COLUMNS, F.array_compact(violated_rules).alias("broken_rules"))


def count_violations_by_rule(violations: DataFrame) -> DataFrame:
    """Count the rows and players that violate each rule, including rules with no violations."""
    per_player = violations.groupBy("player_id").agg(
        *[
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in RULES
        ]
    )
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.coalesce(F.sum(name), F.lit(0)).alias("n_rows"),
            F.count_if(F.col(name) > 0).alias("n_players"),
        )
        for name in RULES
    ]
    return per_player.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def find_fixture_mismatches(history: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return history rows that match no finished fixture, with the inferred team if unambiguous."""
    join_keys = ["gameweek", "opponent_team", "was_home"]
    columns = [*MATCH_KEY, "gameweek", "team_id", "opponent_team", "was_home"]
    finished_sides = get_distinct_sides(fixtures.filter("finished"))
    unique_team = F.expr("IF(min(team_id) = max(team_id), min(team_id), NULL)")
    inferred_teams = finished_sides.groupBy(*join_keys).agg(
        unique_team.alias("likely_team_id")
    )
    unmatched = join_lookup(
        history.select(columns).dropna(),
        finished_sides,
        [*join_keys, "team_id"],
        "left_anti",
    )
    return join_lookup(unmatched, inferred_teams, join_keys).select(
        *columns, "likely_team_id"
    )


def clean_history(history: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Deduplicate the history, set out-of-range values to null and restore historical team IDs.

    Rows in a player's latest gameweek keep the current team, which determines their next fixture.
    """
    latest_gameweeks = history.groupBy("player_id").agg(
        F.max("gameweek").alias("gameweek")
    )
    past_teams = anti_join(find_fixture_mismatches(history, fixtures), latest_gameweeks)
    return (
        history.groupBy(*EXPORT_TYPES)
        .agg(F.min("match_seq").alias("match_seq"))
        .join(past_teams.select(*MATCH_KEY, "likely_team_id"), list(MATCH_KEY), "left")
        .withColumns(
            {
                "team_id": F.coalesce("likely_team_id", "team_id"),
                **{
                    name: F.when(F.expr(condition), F.col(name))
                    for name, condition in _VALID_VALUE_CONDITIONS.items()
                },
            }
        )
        .select(*HISTORY_COLUMNS)
    )


def find_missing_matches(history: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Find gameweeks within a player's history that have fewer rows than their team had fixtures."""
    fixture_counts = (
        get_distinct_sides(fixtures.filter("finished"))
        .filter("was_home OR team_id != opponent_team")
        .groupBy("team_id", "gameweek")
        .agg(F.count("*").alias("n_fixtures"))
    )
    gameweek_ranges = history.groupBy("player_id").agg(
        F.max_by("team_id", F.struct(*MATCH_ORDER)).alias("team_id"),
        F.min("gameweek").alias("first_gameweek"),
        F.max("gameweek").alias("last_gameweek"),
    )
    row_counts = history.groupBy("player_id", "gameweek").agg(
        F.count("*").alias("n_rows")
    )
    return (
        join_lookup(gameweek_ranges, fixture_counts, "team_id", "inner")
        .filter("gameweek BETWEEN first_gameweek AND last_gameweek")
        .join(row_counts, ["player_id", "gameweek"], "left")
        .fillna(0, ["n_rows"])
        .filter("n_rows < n_fixtures")
        .select("player_id", "gameweek", "team_id", "n_fixtures", "n_rows")
    )


def count_verdicts(classified: DataFrame) -> DataFrame:
    """Count rows, distinct responses and distinct subjects per ``source_table`` and verdict."""
    group_cols = ["source_table", "verdict"]
    responses = classified.groupBy(*group_cols, "subject", "fetch_id").count()
    return responses.groupBy(*group_cols).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_responses"),
        F.count_distinct("subject").alias("n_subjects"),
    )


def find_players_to_fetch(
    listed_players: DataFrame,
    classified: DataFrame,
    freshness_hours: int = FRESHNESS_HOURS,
) -> DataFrame:
    """Return the listed players who lack a fresh, usable summary, with the reason for each.

    Freshness is measured from the crawl's last request, so reruns are deterministic.
    """
    attempts = checkpoint(
        classified.groupBy("player_id").agg(
            F.count_distinct("fetch_id").alias("n_attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.max(F.when(F.col("verdict") == USABLE, F.col("fetched_at"))).alias(
                "last_usable_at"
            ),
        )
    )
    last_request_at = attempts.agg(F.max("last_attempt_at")).scalar()
    freshness_cutoff = last_request_at - F.make_dt_interval(
        hours=F.lit(freshness_hours)
    )
    reason = (
        F.when(F.isnull("n_attempts"), "never_fetched")
        .when(F.isnull("last_usable_at"), "all_failed")
        .when(F.col("last_usable_at") < freshness_cutoff, "stale")
    )
    return (
        listed_players.join(attempts, "player_id", "left")
        .select("player_id", reason.alias("reason"), "n_attempts", "last_usable_at")
        .dropna(subset=["reason"])
        .fillna(0, ["n_attempts"])
    )
