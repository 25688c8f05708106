"""DuckDB SQL equivalents of the audit jobs."""

from formcast.plans import common_sql as common

RESPONSE_AUDIT = """
    WITH responses AS (
        SELECT 'bootstrap_docs' AS source_table, '$.elements' AS path,
               league_id AS subject, fetch_id, http_status, body
        FROM bootstrap_docs
        UNION ALL
        SELECT 'fixture_docs', '$', league_id, fetch_id, http_status, body FROM fixture_docs
        UNION ALL
        SELECT 'summary_docs', '$.history', player_id, fetch_id, http_status, body FROM summary_docs
    )
    SELECT source_table,
        CASE WHEN http_status IS NULL THEN 'no_answer'
             WHEN http_status != 200 THEN 'http_error'
             WHEN coalesce(body, '') = '' THEN 'empty'
             WHEN NOT json_valid(body) THEN 'malformed'
             WHEN json_type(body, path) = 'ARRAY' THEN 'usable'
             ELSE 'wrong_shape' END AS verdict,
        count(*) AS n_rows, count(DISTINCT fetch_id) AS n_responses,
        count(DISTINCT subject) AS n_subjects
    FROM responses GROUP BY 1, 2
"""

CRAWL_BACKLOG = f"""
    WITH attempts AS (
        SELECT player_id, count(DISTINCT fetch_id) AS attempts FROM summary_docs GROUP BY 1
    ), successes AS (
        SELECT player_id, max(fetched_at) AS last_usable_at FROM ({common.SUMMARIES}) GROUP BY 1
    )
    SELECT player_id,
        CASE WHEN attempts IS NULL THEN 'never_fetched'
             WHEN last_usable_at IS NULL THEN 'all_failed' ELSE 'stale' END AS reason,
        coalesce(attempts, 0) AS n_attempts, last_usable_at
    FROM (SELECT id AS player_id FROM ({common.LISTED_PLAYERS}))
    LEFT JOIN attempts USING (player_id) LEFT JOIN successes USING (player_id)
    WHERE last_usable_at IS NULL
       OR last_usable_at < (SELECT max(fetched_at) FROM summary_docs) - INTERVAL 72 HOURS
"""

HISTORY_QUALITY_REPORT = f"""
    WITH verdicts AS (
        SELECT player_id, unnest([
            ('missing_value', player_name IS NULL OR position IS NULL OR team_id IS NULL
                OR total_points IS NULL OR minutes IS NULL OR was_home IS NULL
                OR opponent_team IS NULL OR goals_scored IS NULL OR assists IS NULL
                OR clean_sheets IS NULL),
            ('unknown_player', player_id NOT IN (SELECT id FROM players)),
            ('unknown_position', position NOT BETWEEN 1 AND 4),
            ('own_opponent', team_id = opponent_team),
            ('impossible_value', minutes < 0 OR minutes > 90 OR goals_scored < 0 OR assists < 0),
            ('points_without_minutes', minutes = 0 AND total_points != 0),
            ('repeated_entry', row_number() OVER equal > 1),
            ('out_of_order', gameweek < lag(gameweek) OVER listed)
        ]::STRUCT(rule_name TEXT, broken BOOLEAN)[], recursive := true)
        FROM match_history
        WINDOW listed AS (PARTITION BY player_id ORDER BY match_seq), equal AS (
            PARTITION BY player_id, player_name, position, team_id, gameweek, {common.MEASURES}
            ORDER BY match_seq
        )
    ), rules AS (
        SELECT unnest([
            'missing_value', 'unknown_player', 'unknown_position', 'own_opponent',
            'impossible_value', 'points_without_minutes', 'repeated_entry', 'out_of_order'
        ]) AS rule_name
    )
    SELECT rule_name, count(player_id) AS n_rows, count(DISTINCT player_id) AS n_players
    FROM rules LEFT JOIN (SELECT * FROM verdicts WHERE broken) USING (rule_name) GROUP BY 1
"""

_FINISHED_FIXTURES = (
    "SELECT DISTINCT event, team_h, team_a FROM fixtures WHERE finished"
)

HISTORY_FIXTURE_MISMATCHES = f"""
    WITH meetings AS (
        SELECT event AS gameweek, opponent_team, was_home, list(team_id) AS teams
        FROM ({common.build_sides_query(_FINISHED_FIXTURES)}) GROUP BY ALL
    )
    SELECT player_id, match_seq, gameweek, team_id, opponent_team, was_home,
           CASE WHEN len(teams) = 1 THEN teams[1] END AS likely_team_id
    FROM match_history LEFT JOIN meetings USING (gameweek, opponent_team, was_home)
    WHERE team_id IS NOT NULL AND opponent_team IS NOT NULL AND was_home IS NOT NULL
      AND list_contains(teams, team_id) IS NOT TRUE
"""

HISTORY_GAPS = f"""
    WITH due AS (
        SELECT last.player_id, f.event AS gameweek, last.team_id, count(*) AS n_fixtures
        FROM ({common.LATEST_FORM}) AS last
        JOIN (SELECT event, unnest(list_distinct([team_h, team_a])) AS team FROM ({_FINISHED_FIXTURES})) AS f
          ON f.team = last.team_id AND f.event <= last.gameweek
        WHERE f.event >= (SELECT min(gameweek) FROM match_history WHERE player_id = last.player_id)
        GROUP BY ALL
    )
    SELECT due.*, count(match_seq) AS n_rows
    FROM due LEFT JOIN match_history USING (player_id, gameweek)
    GROUP BY ALL HAVING n_rows < n_fixtures
"""

REPAIR_HISTORY = f"""
    SELECT match_history.* REPLACE (
        CASE WHEN gameweek < max(gameweek) OVER (PARTITION BY player_id)
             THEN coalesce(likely_team_id, team_id) ELSE team_id END AS team_id,
        if(minutes < 0 OR minutes > 90, NULL, minutes) AS minutes,
        if(goals_scored < 0, NULL, goals_scored) AS goals_scored,
        if(assists < 0, NULL, assists) AS assists
    )
    FROM (
        SELECT * FROM match_history QUALIFY row_number() OVER (
            PARTITION BY player_id, player_name, position, team_id, gameweek, {common.MEASURES}
            ORDER BY match_seq
        ) = 1
    ) AS match_history
    LEFT JOIN (SELECT player_id, match_seq, likely_team_id FROM ({HISTORY_FIXTURE_MISMATCHES}))
        USING (player_id, match_seq)
"""
