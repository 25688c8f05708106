"""DuckDB SQL equivalents of the ingest jobs."""

from formcast.plans import common_sql as common
from formcast.schemas import EXPORT_TYPES

LOAD_PLAYERS = f"""
    SELECT id AS player_id, league_id, {common.PLAYER_NAME} AS player_name,
           element_type AS position, team AS team_id, now_cost, now_cost / 10 AS price
    FROM ({common.LISTED_PLAYERS})
"""

LOAD_FIXTURES = (
    f"SELECT * EXCLUDE (fetch_id, fetched_at) FROM ({common.CURRENT_FIXTURES})"
)

BUILD_HISTORY = f"""
    SELECT player_id, player_name, position, team_id, gameweek, {common.MEASURES}, match_seq
    FROM ({LOAD_PLAYERS}) JOIN ({common.CURRENT_MATCHES}) USING (player_id)
"""

MATCH_DESCRIPTIONS = f"""
    SELECT player_id, match_seq,
        'GW ' || coalesce(gameweek::TEXT, 'None')
        || ': ' || coalesce(total_points::TEXT, 'None')
        || ' pts, ' || coalesce(minutes::TEXT, 'None')
        || ' mins vs team ' || coalesce(opponent_team::TEXT, 'None') AS description
    FROM ({common.CURRENT_MATCHES})
"""

SNAPSHOT_OVERVIEW = f"""
    WITH first_players AS (
        SELECT league_id, id AS player_id, {common.PLAYER_NAME} AS player_name
        FROM ({common.CURRENT_PLAYER_ENTRIES}) WHERE list_seq = 0
    ), shown AS (
        SELECT player_id, string_agg(description, '; ' ORDER BY match_seq) AS text
        FROM ({MATCH_DESCRIPTIONS}) WHERE match_seq < 3 GROUP BY player_id
    ), lists AS (
        SELECT player_id, len(entries)::INT AS n_matches, coalesce(text, '') AS first_matches
        FROM ({common.LATEST_SUMMARIES}) LEFT JOIN shown USING (player_id)
    )
    SELECT league_id,
        json_array_length(document->>'teams')::INT AS n_teams, len(entries)::INT AS n_players,
        json_array_length(document->>'events')::INT AS n_gameweeks,
        player_id, player_name, n_matches, first_matches
    FROM ({common.LATEST_BOOTSTRAPS})
    LEFT JOIN first_players USING (league_id)
    LEFT JOIN lists USING (player_id)
"""

_CAST_TEMPLATES = {
    "STRING": "{field}",
    "BOOLEAN": "CASE lower({field}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "INT": r"try_cast(regexp_extract({field}, '^(-?[0-9]+)(\.0)?$', 1) AS INT)",
    "BIGINT": r"try_cast(regexp_extract({field}, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)",
}
_TYPED_FIELDS = ", ".join(
    f"{_CAST_TEMPLATES[sql_type].format(field=f'fields[{index}]')} AS {name}"
    for index, (name, sql_type) in enumerate(EXPORT_TYPES.items(), 1)
)
_ALL_CASTS_VALID = " AND ".join(
    f"(fields[{index}] IS NULL OR {name} IS NOT NULL)"
    for index, name in enumerate(EXPORT_TYPES, 1)
)
_VALID_VALUES = ", ".join(
    f"CASE WHEN is_valid THEN {name} END AS {name}" for name in EXPORT_TYPES
)

LOAD_HISTORY_CSV = f"""
    WITH lines AS (
        SELECT file_id, generate_subscripts(parts, 1) AS line_no,
               regexp_replace(unnest(parts), chr(13) || '$', '') AS line
        FROM (SELECT file_id, string_split(content, chr(10)) AS parts FROM history_files)
    ), cut AS (
        SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
        FROM lines WHERE line NOT IN ('', '{",".join(EXPORT_TYPES)}')
    ), unquoted AS (
        SELECT *, [
            nullif(CASE WHEN text[1] = '"' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
            FOR text IN raw
        ] AS fields
        FROM cut
    ), judged AS (
        SELECT *, len(raw) = 12 AND array_to_string(raw, ',') = line AND {_ALL_CASTS_VALID} AS is_valid
        FROM (SELECT *, {_TYPED_FIELDS} FROM unquoted)
    )
    SELECT file_id, line_no, is_valid, {_VALID_VALUES} FROM judged
"""

EXPORT_HISTORY_CSV = """
    SELECT row_number() OVER (ORDER BY player_id, gameweek, match_seq) AS row_no,
           * REPLACE (nullif(player_name, '') AS player_name)
    FROM match_history
"""
