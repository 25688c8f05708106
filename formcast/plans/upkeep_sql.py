"""DuckDB SQL equivalents of the first run of each incremental update job."""

from collections.abc import Sequence

from formcast.plans import common_sql as common
from formcast.schemas import MATCH_VALUE_COLUMNS, PLAYER_VALUE_COLUMNS


def _any_column_differs(columns: Sequence[str]) -> str:
    return " OR ".join(
        f"stored.{name} IS DISTINCT FROM fresh.{name}" for name in columns
    )


def _merged_columns(columns: Sequence[str], key: str) -> str:
    return ", ".join(
        f"if(fresh.{key} IS NULL, stored.{c}, fresh.{c}) AS {c}" for c in columns
    )


MERGE_CRAWL_INTO_HISTORY = f"""
    SELECT player_id, match_seq,
        CASE WHEN stored.player_id IS NULL THEN 'inserted'
             WHEN player_id NOT IN (SELECT player_id FROM ({common.SUMMARIES})) THEN 'unchanged'
             WHEN fresh.player_id IS NULL THEN 'deleted'
             WHEN {_any_column_differs(MATCH_VALUE_COLUMNS)} THEN 'updated' ELSE 'unchanged' END AS merge_action,
        {_merged_columns(MATCH_VALUE_COLUMNS, "player_id")}
    FROM match_history AS stored
    FULL JOIN ({common.CURRENT_MATCHES}) AS fresh USING (player_id, match_seq)
"""

MERGE_FEED_INTO_HISTORY = f"""
    SELECT player_id, match_seq,
        CASE WHEN stored.player_id IS NULL THEN 'inserted'
             WHEN update_id IS NOT NULL AND ({_any_column_differs(MATCH_VALUE_COLUMNS)}) THEN 'updated'
             ELSE 'unchanged' END AS merge_action,
        update_id, {_merged_columns(MATCH_VALUE_COLUMNS, "player_id")}
    FROM match_history AS stored
    FULL JOIN ({common.LATEST_UPDATES}) AS fresh USING (player_id, match_seq)
"""

UPSERT_PLAYERS = f"""
    SELECT id,
        CASE WHEN stored.id IS NULL THEN 'inserted' WHEN fresh.id IS NULL THEN 'unlisted'
             WHEN {_any_column_differs(PLAYER_VALUE_COLUMNS)} THEN 'updated' ELSE 'unchanged' END AS merge_action,
        {_merged_columns(PLAYER_VALUE_COLUMNS, "id")}
    FROM players AS stored FULL JOIN ({common.LISTED_PLAYERS}) AS fresh USING (id)
"""

REFRESH_ROLLING_FORM = f"""
    SELECT player_id, match_seq, stored.player_id IS NULL AS is_new, fresh.gameweek,
           fresh.form_last3, fresh.form_last5, fresh.minutes_last5, fresh.target_next_points
    FROM ({common.build_form_query(f"({MERGE_FEED_INTO_HISTORY})")}) AS fresh
    LEFT JOIN ({common.FORM}) AS stored USING (player_id, match_seq)
    WHERE {_any_column_differs(["gameweek", "form_last3", "form_last5", "minutes_last5"])}
       OR {_any_column_differs(["target_next_points"])}
"""
