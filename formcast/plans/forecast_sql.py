"""DuckDB SQL equivalents of the forecast steps that don't depend on a fitted model."""

from formcast.plans.features_sql import SCORING_FRAME
from formcast.plans.fixtures_sql import UPCOMING_SIDES
from formcast.plans.ingest_sql import BUILD_HISTORY, LOAD_PLAYERS
from formcast.plans.players_sql import PLAYER_SEASON_RATES
from formcast.plans.teams_sql import MATCH_FIXTURE_DIFFICULTY, TEAM_STRENGTHS

PLAYERS_FORECAST_FROM_RESPONSES = f"""
    SELECT player_id, player_name, position, team_id, price AS now_cost
    FROM ({LOAD_PLAYERS})
    SEMI JOIN (SELECT player_id FROM ({BUILD_HISTORY}) WHERE gameweek IS NOT NULL) USING (player_id)
"""

UPCOMING_MATCH_FEATURES = f"""
    WITH past AS ({MATCH_FIXTURE_DIFFICULTY})
    SELECT gameweek, latest.* REPLACE (
        side.was_home AS was_home,
        if(side.was_home, home_mean, 0) AS home_avg,
        coalesce(defence_index, (SELECT avg(opp_def_strength) FROM past)) AS opp_def_strength,
        coalesce(attack, (SELECT avg(opp_att_strength) FROM past)) AS opp_att_strength
    )
    FROM ({SCORING_FRAME}) AS latest
    JOIN ({PLAYER_SEASON_RATES}) USING (player_id)
    JOIN ({UPCOMING_SIDES}) AS side USING (team_id)
    LEFT JOIN ({TEAM_STRENGTHS}) AS rated ON rated.team_id = side.opponent_team
"""
