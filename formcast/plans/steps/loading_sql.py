"""DuckDB SQL equivalents of the loading steps."""

from formcast.plans import common_sql as common
from formcast.plans import ingest_sql

SCAN_BOOTSTRAP = common.PLAYER_ENTRIES
SCAN_PLAYER_HISTORY = common.MATCH_ENTRIES
SCAN_FIXTURES = common.FIXTURE_ENTRIES

SNAPSHOT_COUNTS = f"""
    SELECT league_id, n_teams, n_players, n_gameweeks FROM ({ingest_sql.SNAPSHOT_OVERVIEW})
"""

MATCH_ROWS = f"SELECT * EXCLUDE (fetch_id, fetched_at) FROM ({common.CURRENT_MATCHES})"
MATCH_SUMMARY = ingest_sql.MATCH_DESCRIPTIONS

FIRST_MATCHES = f"""
    SELECT league_id, matches.*
    FROM ({common.CURRENT_PLAYER_ENTRIES}) JOIN ({MATCH_ROWS}) AS matches ON player_id = id
    WHERE list_seq = 0 AND match_seq < 3
"""

PLAYER_DIMENSION = f"""
    SELECT id AS player_id, {common.PLAYER_NAME} AS player_name, element_type AS position,
           team AS team_id, now_cost, now_cost / 10 AS price
    FROM players
"""

PLAYER_NAME = f"SELECT player_id, player_name FROM ({PLAYER_DIMENSION})"
PRICE_UNITS = f"SELECT player_id, now_cost, price FROM ({PLAYER_DIMENSION})"

JOIN_PLAYERS_MATCHES = f"""
    SELECT player_id, player_name, position, team_id, gameweek, {common.MEASURES}, match_seq
    FROM ({PLAYER_DIMENSION}) JOIN ({MATCH_ROWS}) USING (player_id)
"""

WRITE_HISTORY_CSV = "SELECT * FROM match_history"

HISTORY_COUNTS = """
    SELECT player_id, count(*) AS n_matches
    FROM match_history GROUP BY ROLLUP (player_id) HAVING n_matches > 0
"""

CHRONOLOGICAL_ORDER = f"""
    SELECT player_id, gameweek, match_seq, row_no FROM ({ingest_sql.EXPORT_HISTORY_CSV})
"""
