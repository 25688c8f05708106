"""Data quality checks for the raw responses and the stored match history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import quality
from formcast.operators.documents import get_current_player_entries
from formcast.sources.responses import (
    BOOTSTRAP_LOG,
    SCHEDULE_LOG,
    SUMMARY_LOG,
    quarantine,
    read_validated,
    read_usable,
    filter_unusable,
)
from formcast.sources.tables import HISTORY_TABLE, read_tables, write_table
from formcast.sources.workspace import checkpoint, resolve_output_folder


def response_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the responses in each log by validation result.

    Returns one row per ``source_table`` and ``verdict``. ``n_rows`` includes duplicate responses,
    ``n_responses`` excludes them, and ``n_subjects`` counts the distinct leagues or players requested.

    Quarantines unusable responses with their verdict and body.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    verdict_dfs = []
    for log in (BOOTSTRAP_LOG, SCHEDULE_LOG, SUMMARY_LOG):
        validated = checkpoint(read_validated(spark, data_dir, log).drop("document"))
        quarantine(filter_unusable(validated), output_dir, log.table)
        verdict_dfs.append(
            validated.selectExpr(
                f"'{log.table}' AS source_table",
                "verdict",
                f"{log.subject} AS subject",
                "fetch_id",
            )
        )
    return quality.count_verdicts(reduce(DataFrame.union, verdict_dfs))


def crawl_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fresh_hours: int = quality.FRESHNESS_HOURS,
) -> DataFrame:
    """Return the listed players whose summaries must be fetched when the crawl restarts.

    ``reason`` is ``never_fetched``, ``all_failed``, or ``stale`` if the latest usable summary was
    fetched more than ``fresh_hours`` before the crawl's last request.

    Writes the ``crawl_backlog`` table.
    """
    entries = get_current_player_entries(read_usable(spark, data_dir, BOOTSTRAP_LOG))
    player_ids = entries.selectExpr("id AS player_id").dropna().distinct()
    backlog = quality.find_players_to_fetch(
        player_ids, read_validated(spark, data_dir, SUMMARY_LOG), fresh_hours
    )
    return write_table(
        backlog, resolve_output_folder(spark, output_dir), "crawl_backlog"
    )


def history_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the history rows and players that violate each validation rule.

    Returns one row per rule in ``quality.RULES``, including rules with no violations. Writes the
    invalid rows and the rules they violate to the ``rule_breaches`` table.
    """
    violations = quality.rule_breaches(
        *read_tables(spark, data_dir, HISTORY_TABLE, "players")
    )
    saved_violations = write_table(
        violations, resolve_output_folder(spark, output_dir), "rule_breaches"
    )
    return quality.count_violations_by_rule(saved_violations)


def history_fixture_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows with no matching finished fixture, usually caused by player transfers.

    Only rows with a non-null team, opponent and venue are checked. ``likely_team_id`` is the team
    whose fixture matches the row's opponent, venue and gameweek, if there is exactly one.
    """
    return quality.find_fixture_mismatches(
        *read_tables(spark, data_dir, HISTORY_TABLE, "fixtures")
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches missing from a player's history, which rolling form windows would silently skip.

    Returns one row per player and gameweek where the player's latest team has more finished
    fixtures (``n_fixtures``) than the player has rows (``n_rows``). Only gameweeks between the
    player's first and last are checked.
    """
    return quality.find_missing_matches(
        *read_tables(spark, data_dir, HISTORY_TABLE, "fixtures")
    )


def repair_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix the data quality issues in the match history that can be resolved unambiguously.

    Deduplicates entries, keeping the first, and sets out-of-range minutes, goals and assists to
    null. A past match that corresponds to exactly one other team's fixture is reassigned to that
    team, so that a transfer doesn't attribute goals to the wrong team.

    Writes the ``match_history`` table, which other jobs can read in place of the original.
    """
    history = quality.clean_history(
        *read_tables(spark, data_dir, HISTORY_TABLE, "fixtures")
    )
    return write_table(history, resolve_output_folder(spark, output_dir), HISTORY_TABLE)
