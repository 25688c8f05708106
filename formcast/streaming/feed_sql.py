"""DuckDB reference queries for the streaming jobs' output after processing the entire feed."""

from formcast.plans import common_sql as common

STREAM_MATCH_UPSERTS = f"""
    SELECT player_id, match_seq, update_id, updated_at, n_updates, team_id, gameweek,
           {common.MEASURES}
    FROM ({common.LATEST_UPDATES}) JOIN (
        SELECT player_id, match_seq, count(DISTINCT update_id) AS n_updates
        FROM match_feed GROUP BY 1, 2
    ) USING (player_id, match_seq)
"""

STREAM_FEED_ACTIVITY = """
    SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS n_updates,
           count(*) FILTER (delay > 600) AS n_late,
           count(*) FILTER (total_points IS NULL OR minutes IS NULL) AS n_incomplete,
           max(delay) AS max_delay_seconds
    FROM (
        SELECT DISTINCT *,
               floor((epoch_us(received_at) - epoch_us(updated_at)) / 1e6)::BIGINT AS delay
        FROM match_feed
    )
    GROUP BY 1
"""

STREAM_PLAYER_FORM = f"""
    SELECT player_id, count(*) OVER (PARTITION BY player_id) AS n_matches, gameweek,
           form_last3, form_last5, minutes_last5, starts_last5, expected_points
    FROM ({common.build_form_query(f"({common.LATEST_UPDATES})")}) QUALIFY next_gameweek IS NULL
"""

STREAM_TEAM_STRENGTHS = common.build_strengths_query(f"({common.LATEST_UPDATES})")

STREAM_GAMEWEEK_LEADERS = f"""
    WITH scores AS (
        SELECT league_id, gameweek, player_id,
               sum(coalesce(total_points, 0))::BIGINT AS gameweek_points, count(*) AS n_matches
        FROM ({common.LATEST_UPDATES})
        JOIN players ON id = player_id JOIN teams ON teams.team_id = team
        GROUP BY 1, 2, 3
    )
    SELECT league_id, gameweek, (row_number() OVER (
               PARTITION BY league_id, gameweek ORDER BY gameweek_points DESC, player_id
           ))::INT AS place,
           player_id, gameweek_points, n_matches
    FROM scores QUALIFY place <= 15
"""
