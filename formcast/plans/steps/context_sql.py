"""DuckDB SQL equivalents of the context steps."""

from formcast.plans import common_sql as common
from formcast.plans import fixtures_sql
from formcast.plans.features_sql import NEXT_MATCHES
from formcast.plans.steps.form_sql import select_per_match
from formcast.plans.teams_sql import MATCH_FIXTURE_DIFFICULTY

POSITION_ONE_HOT = select_per_match("position, is_gk, is_def, is_mid, is_fwd")
ATTACH_COST = select_per_match(
    "now_cost", "FROM match_history LEFT JOIN players ON id = player_id"
)
PREMIUM_TAG = select_per_match(
    "now_cost, if(now_cost >= 11, 1, 0) AS premium_tag", ATTACH_COST
)
CURRENT_COST = (
    f"SELECT DISTINCT player_id, now_cost / 10 AS now_cost FROM ({ATTACH_COST})"
)

TEAM_ATTACK = """
    SELECT team_id, avg(goals_scored) AS attack
    FROM match_history WHERE team_id IS NOT NULL GROUP BY 1
"""

POINTS_CONCEDED = """
    SELECT opponent_team AS team_id, avg(total_points) AS points_conceded
    FROM match_history WHERE opponent_team IS NOT NULL GROUP BY 1
"""

DEFENCE_INDEX = f"""
    SELECT team_id, points_conceded / nullif(max(points_conceded) OVER (), 0) AS defence_index
    FROM ({POINTS_CONCEDED})
"""

FIXTURE_DIFFICULTY = select_per_match("fixture_difficulty", MATCH_FIXTURE_DIFFICULTY)
OPPONENT_STRENGTH = select_per_match("opp_def_strength, opp_att_strength")

UPCOMING_FIXTURES = common.UPCOMING_FIXTURES
NEXT_GAMEWEEK = fixtures_sql.NEXT_GAMEWEEK
NEXT_GAMEWEEK_FIXTURES = fixtures_sql.NEXT_FIXTURES
FIXTURE_SIDES = f"SELECT * EXCLUDE (team_h, team_a) FROM ({common.build_sides_query('FROM fixtures')})"
TEAM_FIXTURE_MAP = (
    f"SELECT team_id, opponent_team, was_home FROM ({fixtures_sql.NEXT_FIXTURE_MAP})"
)

NEXT_FIXTURE_CONTEXT = f"""
    SELECT player_id, team_id, opponent_team, was_home, fixture_difficulty FROM ({NEXT_MATCHES})
"""

IMPUTE_STRENGTH = f"""
    SELECT player_id, opp_def_strength, opp_att_strength, was_missing FROM ({NEXT_MATCHES})
"""
