"""Jobs that update stored tables incrementally.

Each job maintains a ``VersionedTable`` in its output folder. The first run initialises it from the
input table, which is never modified; later runs update the stored copy. Runs write only changed
rows and are idempotent. An interrupted run leaves the table unchanged.

Other jobs read the merged history and players from that folder like any other table. If a load
rewrites either table there, the next merge reinitialises from the newly loaded data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formcast import schemas
from formcast.operators import merges
from formcast.operators.documents import get_latest_responses, get_listed_players
from formcast.operators.form import TARGET, build_form_timeline
from formcast.operators.keyed import prefilter_by_keys, semi_join, anti_join
from formcast.operators.merges import DELETED, INSERTED, UPDATED, has_action
from formcast.schemas import MATCH_KEY
from formcast.sources.folders import join_path
from formcast.sources.responses import BOOTSTRAP_LOG, SUMMARY_LOG, read_usable
from formcast.sources.stored import VersionedTable
from formcast.sources.tables import (
    HISTORY_TABLE,
    MERGED,
    get_latest_format,
    get_merge_target,
    read_table_in_format,
    read_table,
    read_tables,
)
from formcast.sources.workspace import checkpoint, resolve_output_folder

_FORM_MEANS = ("form_last3", "form_last5", "minutes_last5")


def stored_history(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the history table that crawls and feed updates are merged into."""
    return get_merge_target(spark, output_dir, HISTORY_TABLE)


def stored_players(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the players table that player lists are merged into."""
    return get_merge_target(spark, output_dir, "players")


def stored_form(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the per-match form table maintained by ``refresh_rolling_form``."""
    mean_fields = ", ".join(f"{name} DOUBLE" for name in _FORM_MEANS)
    schema = (
        f"player_id BIGINT, match_seq BIGINT, gameweek INT, {mean_fields}, {TARGET} INT"
    )
    return VersionedTable(spark, join_path(output_dir, "form"), schema, MATCH_KEY)


def merge_crawl_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the matches of every refetched player and return each match's merge action.

    A player's latest valid summary replaces all their rows, even if it is empty; other players are
    unaffected. ``merge_action`` is ``inserted``, ``updated``, ``unchanged`` or ``deleted``. Deleted
    matches are returned with their old values and removed from the stored table.
    """
    summaries = get_latest_responses(
        read_usable(spark, data_dir, SUMMARY_LOG), "player_id"
    )
    merged = _merge_into_history(
        checkpoint(summaries), merges.merge_crawl, data_dir, output_dir
    )
    return merged.select(*MATCH_KEY, "merge_action", *schemas.MATCH_VALUE_COLUMNS)


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert live updates and late corrections and return each match's merge action.

    The latest update, identified by ``update_id``, overwrites a match's gameweek and measures, even
    with nulls. ``merge_action`` is ``inserted``, ``updated`` or ``unchanged``. The history stores
    no update timestamps, so the feed must contain all updates to date for each match it includes.
    """
    updates = checkpoint(
        merges.get_latest_updates(read_table(spark, data_dir, "match_feed"))
    )
    merged = _merge_into_history(updates, merges.merge_updates, data_dir, output_dir)
    return merged.select(
        *MATCH_KEY, "merge_action", "update_id", *schemas.MATCH_VALUE_COLUMNS
    )


def upsert_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest player lists and return each player's merge action.

    One row per player, with post-merge values. ``merge_action`` is ``inserted``, ``updated``,
    ``unchanged`` or ``unlisted``. Stored players who are no longer listed are retained unchanged.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = stored_players(spark, output_dir)
    initial = _read_initial_rows(spark, data_dir, output_dir, "players")
    listed = get_listed_players(read_usable(spark, data_dir, BOOTSTRAP_LOG))
    merged = checkpoint(
        merges.merge_players(table.read() if initial is None else initial, listed)
    )
    if initial is None:
        table.upsert(merged.filter(has_action(INSERTED, UPDATED)))
    else:
        table.replace(merged)
    return merged.select("id", "merge_action", *schemas.PLAYER_VALUE_COLUMNS)


def merge_all(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Merge the player lists, crawl and feed, then refresh the history's player details.

    Players missing from the players table keep the details from their last input history row.
    """
    input_history = read_table(spark, data_dir, HISTORY_TABLE)
    for merge_job in (
        upsert_players,
        merge_crawl_into_history,
        merge_feed_into_history,
    ):
        merge_job(spark, data_dir, output_dir)
    table = stored_history(spark, output_dir)
    players = stored_players(spark, output_dir).read()
    table.upsert(merges.refresh_player_details(table.read(), players, input_history))


def refresh_rolling_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the form table from the feed and return the changed rows.

    These are new matches (``is_new``), corrected matches, and neighbouring matches whose rolling
    means or target change as a result. Form depends only on a player's own matches, so only the
    players in the feed are recomputed. Applied updates are persisted, so the feed only needs to
    contain new ones. The resulting table is equivalent to a full rebuild.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = stored_form(spark, output_dir)
    history, feed = read_tables(spark, data_dir, HISTORY_TABLE, "match_feed")
    if not table.exists():
        table.replace(build_form_timeline(history).rows)
    player_ids = checkpoint(feed.select("player_id").distinct())
    updates_path = join_path(output_dir, "form_updates")
    updates_table = VersionedTable(
        spark, updates_path, schemas.TABLE_SCHEMAS["match_feed"], MATCH_KEY
    )
    prior_updates = semi_join(updates_table.read(near=player_ids), player_ids)
    updates = checkpoint(merges.get_latest_updates(prior_updates.unionByName(feed)))
    updates_table.upsert(
        anti_join(updates, prior_updates.select(*MATCH_KEY, *schemas.UPDATE_ORDER))
    )

    stored = prefilter_by_keys(table.read(near=player_ids), player_ids)
    form = build_form_timeline(
        merges.apply_updates(semi_join(history, player_ids), updates)
    ).rows
    changed = checkpoint(
        merges.find_changed_rows(stored, form.select(stored.columns), MATCH_KEY)
    )
    table.upsert(changed)
    return changed


def _merge_into_history(
    incoming: DataFrame,
    merge_fn: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Merge ``incoming`` into the stored history with ``merge_fn`` and return the full result.

    Only the incoming players are merged. The first run writes the whole history with their changes
    applied; later runs write only the changes. The full result is evaluated lazily.
    """
    spark = incoming.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    table = stored_history(spark, output_dir)
    initial = _read_initial_rows(spark, data_dir, output_dir, HISTORY_TABLE)
    history, candidates = (
        (table.read(), table.read(near=incoming))
        if initial is None
        else (initial, initial)
    )
    affected_rows = prefilter_by_keys(candidates, incoming.select("player_id"))
    changes = checkpoint(merge_fn(affected_rows, incoming, only_changes=True))
    new_rows = merges.to_history_rows(changes, affected_rows)
    if initial is None:
        table.upsert(new_rows, clear=changes.filter(has_action(DELETED)))
    else:
        table.replace(
            anti_join(history, changes.select(*MATCH_KEY)).unionByName(new_rows)
        )
    return merge_fn(history, incoming)


def _read_initial_rows(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> DataFrame | None:
    """Return the rows to initialise a merge target, or None if it can be updated incrementally."""
    table_format = get_latest_format(spark, output_dir, name)
    if table_format is None:
        return read_table_in_format(
            spark, data_dir, name, get_latest_format(spark, data_dir, name)
        )
    return (
        None
        if table_format == MERGED
        else read_table_in_format(spark, output_dir, name, table_format)
    )
