"""DuckDB SQL equivalents of the team jobs."""

from formcast.plans import common_sql as common

TEAM_STRENGTHS = common.build_strengths_query("match_history")


def with_opponent_strengths(relation: str) -> str:
    """Build a query adding mean-imputed opponent strengths to a table or parenthesised subquery."""
    return f"""
        SELECT faced.*, points_conceded AS fixture_difficulty,
               coalesce(defence_index, avg(defence_index) OVER ()) AS opp_def_strength,
               coalesce(attack, avg(attack) OVER ()) AS opp_att_strength,
               defence_index IS NULL OR attack IS NULL AS was_missing
        FROM {relation} AS faced
        LEFT JOIN ({TEAM_STRENGTHS}) AS rated ON rated.team_id = faced.opponent_team
    """


MATCH_FIXTURE_DIFFICULTY = with_opponent_strengths(
    "(SELECT player_id, match_seq, opponent_team FROM match_history)"
)

OPPONENT_STRENGTH_TO_DATE = """
    WITH earlier AS (
        SELECT weeks.gameweek, team_id, opponent_team, goals_scored, total_points
        FROM (SELECT DISTINCT gameweek FROM match_history) AS weeks
        JOIN match_history ON match_history.gameweek < weeks.gameweek
    ), attacks AS (
        SELECT gameweek, team_id AS opponent_team, avg(goals_scored) AS opp_att_strength
        FROM earlier GROUP BY 1, 2
    ), defences AS (
        SELECT gameweek, opponent_team, avg(total_points) AS fixture_difficulty,
               max(avg(total_points)) OVER (PARTITION BY gameweek) AS worst
        FROM earlier WHERE opponent_team IS NOT NULL GROUP BY 1, 2
    )
    SELECT opponent_team, gameweek, opp_att_strength, fixture_difficulty,
           fixture_difficulty / nullif(worst, 0) AS opp_def_strength
    FROM (SELECT DISTINCT opponent_team, gameweek FROM match_history)
    LEFT JOIN attacks USING (opponent_team, gameweek)
    LEFT JOIN defences USING (opponent_team, gameweek)
    WHERE opponent_team IS NOT NULL
"""

TEAM_ROLLING_FORM = """
    WITH roles AS (
        SELECT team_id, gameweek, true AS is_for, goals_scored AS value FROM match_history
        UNION ALL
        SELECT opponent_team, gameweek, false, total_points FROM match_history
    )
    SELECT team_id, weeks.gameweek,
           count(*) FILTER (is_for) AS n_rows_for, count(*) FILTER (NOT is_for) AS n_rows_against,
           avg(value) FILTER (is_for) AS attack_last5,
           avg(value) FILTER (NOT is_for) AS conceded_last5
    FROM (SELECT DISTINCT team_id, gameweek FROM roles) AS weeks JOIN roles USING (team_id)
    WHERE weeks.gameweek::BIGINT - roles.gameweek BETWEEN 0 AND 4
    GROUP BY 1, 2
"""

POINTS_CONCEDED_BY_POSITION = """
    SELECT opponent_team, was_home, count(*) AS n_rows, avg(total_points) AS points_all,
           avg(total_points) FILTER (position = 1) AS points_gk,
           avg(total_points) FILTER (position = 2) AS points_def,
           avg(total_points) FILTER (position = 3) AS points_mid,
           avg(total_points) FILTER (position = 4) AS points_fwd
    FROM match_history WHERE opponent_team IS NOT NULL AND was_home IS NOT NULL GROUP BY 1, 2
"""

TEAM_CONTRIBUTION_SHARES = """
    SELECT *, involvements / nullif(sum(involvements) OVER (PARTITION BY team_id), 0) AS team_share,
           rank() OVER (PARTITION BY team_id ORDER BY involvements DESC) AS team_rank
    FROM (
        SELECT team_id, player_id,
               sum(coalesce(goals_scored, 0) + coalesce(assists, 0))::BIGINT AS involvements
        FROM match_history WHERE team_id IS NOT NULL GROUP BY 1, 2
    )
"""
