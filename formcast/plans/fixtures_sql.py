"""DuckDB SQL equivalents of the fixture jobs."""

from formcast.plans import common_sql as common

NEXT_GAMEWEEK = f"SELECT min(event) AS next_gameweek FROM ({common.UPCOMING_FIXTURES})"

NEXT_FIXTURES = (
    f"SELECT * FROM ({common.UPCOMING_FIXTURES}) WHERE event = ({NEXT_GAMEWEEK})"
)

NEXT_FIXTURE_MAP = f"""
    SELECT team_id, event AS next_gameweek, opponent_team, was_home,
           count(*) OVER (PARTITION BY team_id) AS n_sides
    FROM ({common.build_sides_query(NEXT_FIXTURES)})
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY fixture_seq DESC, was_home) = 1
"""

_DISTINCT_FIXTURES = "SELECT DISTINCT event AS gameweek, team_h, team_a FROM fixtures"

DOUBLE_AND_BLANK_GAMEWEEKS = f"""
    SELECT team_id, gameweek, if(count(was_home) = 0, 'blank', 'double') AS week_kind,
           count(was_home) AS n_fixtures, count(*) FILTER (was_home) AS n_home
    FROM (SELECT team_id, unnest((SELECT list(gameweek) FROM gameweeks)) AS gameweek FROM teams)
    LEFT JOIN ({common.build_sides_query(_DISTINCT_FIXTURES)}) USING (team_id, gameweek)
    GROUP BY 1, 2 HAVING n_fixtures != 1
"""

_HORIZON_FIXTURES = f"{_DISTINCT_FIXTURES} WHERE finished IS NOT TRUE AND event <= ({NEXT_GAMEWEEK}) + 4"

UPCOMING_SIDES = f"""
    SELECT * FROM ({common.build_sides_query(_HORIZON_FIXTURES)})
    LEFT JOIN (SELECT opponent_team, avg(total_points) AS difficulty FROM match_history GROUP BY 1)
    USING (opponent_team)
"""

FIXTURE_RUN_DIFFICULTY = f"""
    SELECT team_id, league_id, count(was_home) AS n_fixtures, count(*) FILTER (was_home) AS n_home,
           count(difficulty) AS n_rated, avg(difficulty) AS mean_difficulty
    FROM teams LEFT JOIN ({UPCOMING_SIDES}) USING (team_id) GROUP BY 1, 2
"""

MULTI_GAMEWEEK_PROJECTION = f"""
    WITH weeks AS (
        SELECT player_id, team_id, expected_points,
               ({NEXT_GAMEWEEK}) + unnest([0, 1, 2, 3, 4]) AS gameweek,
               (SELECT nullif(avg(total_points), 0) FROM match_history) AS average
        FROM ({common.LATEST_FORM}) WHERE expected_points IS NOT NULL
    )
    SELECT player_id, gameweek, count(was_home) AS n_fixtures,
           sum(if(was_home IS NULL, 0, expected_points * coalesce(difficulty / average, 1)))
               AS projected_points
    FROM weeks LEFT JOIN ({UPCOMING_SIDES}) USING (team_id, gameweek)
    WHERE gameweek IS NOT NULL GROUP BY 1, 2
"""
