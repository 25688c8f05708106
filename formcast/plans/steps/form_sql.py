"""DuckDB SQL equivalents of the form steps."""

from formcast.plans.common_sql import LATEST_FORM
from formcast.plans.features_sql import FEATURE_TABLE
from formcast.plans.players_sql import ROLLING_FORM


def select_per_match(columns: str, query: str = FEATURE_TABLE) -> str:
    """Build SQL that selects the match key and ``columns`` from ``query``."""
    return f"SELECT player_id, match_seq, {columns} FROM ({query})"


START_FLAG = select_per_match("start_flag", ROLLING_FORM)
APPEARANCE_FLAG = select_per_match("appearances", ROLLING_FORM)
POINTS_PER_90 = select_per_match("points_per_90")
LAST_POINTS = select_per_match("last_points")
ROLLING_MINUTES = select_per_match("minutes_last5")
ROLLING_STARTS = select_per_match("starts_last5")
ROLLING_GOALS = select_per_match("goals_last3, goals_last5")
ROLLING_ASSISTS = select_per_match("assists_last3, assists_last5")
NEXT_POINTS_TARGET = select_per_match("target_next_points")
SEASON_AVG = select_per_match("season_avg")
HOME_AVG = select_per_match("home_avg")
SEASON_POINTS_TOTAL = select_per_match("season_points_total")
POINTS_PER_APPEARANCE = select_per_match("season_points_per_appearance")
SEASON_GOAL_RATE = select_per_match("season_goal_rate")
SEASON_ASSIST_RATE = select_per_match("season_assist_rate")

LATEST_STATE = f"""
    SELECT * EXCLUDE (target_next_points, next_gameweek, points_per_90, expected_points)
    FROM ({LATEST_FORM})
"""
