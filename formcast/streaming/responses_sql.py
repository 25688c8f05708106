"""DuckDB SQL for the expected final state of the streaming jobs over all crawl responses."""

from formcast.plans import common_sql as common

STREAM_SUMMARY_INGEST = f"""
    SELECT player_id, match_seq, fetch_id, gameweek, {common.MEASURES}
    FROM ({common.CURRENT_MATCHES})
"""

_NEXT_FIXTURES = f"""
    SELECT * FROM ({common.CURRENT_FIXTURES})
    WHERE finished IS NOT TRUE AND team_h IS NOT NULL AND team_a IS NOT NULL
    QUALIFY event = min(event) OVER (PARTITION BY league_id)
"""

STREAM_NEXT_FIXTURES = f"""
    SELECT league_id, team_id, event AS next_gameweek, opponent_team, was_home
    FROM ({common.build_sides_query(_NEXT_FIXTURES)})
    QUALIFY row_number() OVER (
        PARTITION BY league_id, team_id ORDER BY fixture_seq DESC, was_home
    ) = 1
"""

STREAM_PLAYER_PRICES = f"""
    SELECT player_id, len(costs) AS n_sightings, costs[1] AS first_cost, costs[-1] AS now_cost,
           list_min(costs) AS min_cost, list_max(costs) AS max_cost,
           costs[-1] - costs[1] AS cost_change
    FROM (
        SELECT id AS player_id, list(now_cost ORDER BY fetched_at, fetch_id) AS costs
        FROM ({common.PLAYER_SNAPSHOTS}) WHERE now_cost IS NOT NULL GROUP BY id
    )
"""
