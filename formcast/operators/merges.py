"""Merges, upserts and change detection for stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.operators.documents import explode_match_entries, select_player_details
from formcast.operators.keyed import get_latest_per_key, join_lookup, anti_join
from formcast.schemas import (
    HISTORY_COLUMNS,
    MATCH_KEY,
    MATCH_ORDER,
    MATCH_VALUE_COLUMNS,
    PLAYER_DETAIL_COLUMNS,
    PLAYER_VALUE_COLUMNS,
    UPDATE_ORDER,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"
# Absolute tolerance for comparing floating-point means.
TOLERANCE = 1e-9


def has_action(*actions: str) -> Column:
    """Return a predicate that is true when ``merge_action`` is one of ``actions``."""
    return F.col("merge_action").isin(*actions)


def merge(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    if_absent: Column | str = UNCHANGED,
) -> DataFrame:
    """Merge ``source`` into ``target``, returning one row per key with its ``merge_action``.

    Source values, including nulls, overwrite target values. Keys found only in the target keep
    their values and get the action ``if_absent``. Other columns from both sides pass through.
    """
    old, new = F.col("_old"), F.col("_new")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), if_absent)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined = (
        target.withColumn("_old", F.struct(*value_cols))
        .drop(*value_cols)
        .join(
            source.withColumn("_new", F.struct(*value_cols)).drop(*value_cols),
            list(key_cols),
            "full",
        )
    )
    merged = joined.withColumns({"merge_action": action, "_kept": F.coalesce(new, old)})
    return merged.selectExpr("* EXCEPT (_old, _new, _kept)", "_kept.*")


def merge_players(players: DataFrame, current_players: DataFrame) -> DataFrame:
    """Upsert the current player lists into the player table. Unlisted players are retained."""
    source = current_players.select("id", *PLAYER_VALUE_COLUMNS)
    return merge(players, source, ["id"], PLAYER_VALUE_COLUMNS, if_absent="unlisted")


def merge_crawl(
    history: DataFrame, summaries: DataFrame, only_changes: bool = False
) -> DataFrame:
    """Replace each crawled player's matches with those in their summary.

    ``summaries`` must have one row per player and is read twice. With ``only_changes``, unchanged
    matches are filtered out before the shuffle by player.
    """
    entries = explode_match_entries(summaries).select(*MATCH_KEY, *MATCH_VALUE_COLUMNS)
    action_filter = _change_filter(only_changes)
    merged = merge(
        history, entries, MATCH_KEY, MATCH_VALUE_COLUMNS, if_absent=DELETED
    ).filter(action_filter)
    refetched = summaries.select("player_id", F.lit(True).alias("_refetched"))
    should_skip_delete = has_action(DELETED) & F.isnull("_refetched")
    return (
        join_lookup(merged, refetched, "player_id")
        .withColumn(
            "merge_action",
            F.when(should_skip_delete, UNCHANGED).otherwise(F.col("merge_action")),
        )
        .filter(action_filter)
        .drop("_refetched")
    )


def _change_filter(only_changes: bool) -> Column:
    return ~has_action(UNCHANGED) if only_changes else F.lit(True)


def get_latest_updates(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to the latest update per match, regardless of arrival order."""
    return get_latest_per_key(feed, MATCH_KEY, UPDATE_ORDER)


def merge_updates(
    history: DataFrame, updates: DataFrame, only_changes: bool = False
) -> DataFrame:
    """Upsert one update per match into the history."""
    source = updates.select(*MATCH_KEY, "update_id", *MATCH_VALUE_COLUMNS)
    return merge(history, source, MATCH_KEY, MATCH_VALUE_COLUMNS).filter(
        _change_filter(only_changes)
    )


def apply_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per match and return all matches with only their key and value columns."""
    columns = [*MATCH_KEY, *MATCH_VALUE_COLUMNS]
    unchanged = anti_join(history.select(columns), updates.select(*MATCH_KEY))
    return unchanged.unionByName(updates.select(columns))


def to_history_rows(merged: DataFrame, history: DataFrame) -> DataFrame:
    """Convert merged rows to the history schema, dropping deleted rows.

    Inserted rows take name, position and team from the player's latest row in ``history``, if any.
    """
    details = _get_latest_player_details(history)
    inserted = join_lookup(
        merged.filter(has_action(INSERTED)).drop(*PLAYER_DETAIL_COLUMNS),
        details,
        "player_id",
    )
    return (
        merged.filter(has_action(UPDATED, UNCHANGED))
        .unionByName(inserted)
        .select(*HISTORY_COLUMNS)
    )


def refresh_player_details(
    history: DataFrame, players: DataFrame, original_history: DataFrame
) -> DataFrame:
    """Return the history rows with a stale name, position or team, updated to current values.

    Current values, including nulls, come from ``players``. Players missing from that table fall
    back to their latest row in ``original_history``.
    """
    current_details = select_player_details(players).select(
        "player_id", *PLAYER_DETAIL_COLUMNS
    )
    details = current_details.union(
        anti_join(
            _get_latest_player_details(original_history),
            current_details.select("player_id"),
        )
    )
    details_struct = F.struct(*PLAYER_DETAIL_COLUMNS)
    refreshed = join_lookup(
        history.withColumn("_old", details_struct).drop(*PLAYER_DETAIL_COLUMNS),
        details,
        "player_id",
    )
    return refreshed.filter(details_struct != F.col("_old")).select(*HISTORY_COLUMNS)


def _get_latest_player_details(history: DataFrame) -> DataFrame:
    return get_latest_per_key(history, ["player_id"], MATCH_ORDER).select(
        "player_id", *PLAYER_DETAIL_COLUMNS
    )


def find_changed_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the new (``is_new``) or changed rows of ``after``. Non-key columns must be numeric."""
    value_cols = [name for name in after.columns if name not in key_cols]
    change_conditions = [
        f"coalesce(abs(DOUBLE({name}) - _old.{name}) > {TOLERANCE}, NOT {name} <=> _old.{name})"
        for name in value_cols
    ]
    return (
        after.join(
            before.select(*key_cols, F.struct(*value_cols).alias("_old")),
            list(key_cols),
            "left",
        )
        .filter(" OR ".join(["_old IS NULL", *change_conditions]))
        .selectExpr(*key_cols, "_old IS NULL AS is_new", *value_cols)
    )
