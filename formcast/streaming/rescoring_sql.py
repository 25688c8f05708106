"""DuckDB reference query for the live forecast's features after processing the entire feed."""

from formcast.plans.common_sql import build_form_query
from formcast.plans.features_sql import SCORING_FRAME
from formcast.plans.players_sql import home_avg, season_rates
from formcast.plans.upkeep_sql import MERGE_FEED_INTO_HISTORY

LIVE_FEATURES = f"""
    SELECT * FROM (
        SELECT * EXCLUDE (was_home), {season_rates("OVER season")}, {home_avg("OVER season")}
        FROM ({build_form_query(f"({MERGE_FEED_INTO_HISTORY})")})
        WHERE player_id IN (SELECT player_id FROM match_feed)
        WINDOW season AS (PARTITION BY player_id) QUALIFY next_gameweek IS NULL
    ) JOIN (
        SELECT player_id, was_home, opp_def_strength, opp_att_strength,
               is_gk, is_def, is_mid, is_fwd, premium_tag
        FROM ({SCORING_FRAME})
    ) USING (player_id)
"""
