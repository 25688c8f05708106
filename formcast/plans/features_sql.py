"""DuckDB SQL equivalents of the feature jobs."""

from formcast.operators.features import FEATURES
from formcast.plans import common_sql as common
from formcast.plans.fixtures_sql import NEXT_FIXTURE_MAP
from formcast.plans.players_sql import home_avg, season_rates
from formcast.plans.teams_sql import with_opponent_strengths

FEATURES_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
FEATURES_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)
FEATURES_AS_LIST = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"
FEATURES_ZERO_FILLED = ", ".join(
    f"coalesce({name}::DOUBLE, 0) AS {name}" for name in FEATURES
)

_FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) + 1 AS place"
_UNPIVOT_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest({FEATURES_AS_LIST}) AS value"
)

FEATURE_TABLE = f"""
    SELECT player_id, match_seq, player_name, position, team_id, gameweek, opponent_team,
           total_points, {", ".join(FEATURES)}, target_next_points
    FROM (
        SELECT *, {season_rates("OVER season")}, {home_avg("OVER season")},
               if(position = 1, 1, 0) AS is_gk, if(position = 2, 1, 0) AS is_def,
               if(position = 3, 1, 0) AS is_mid, if(position = 4, 1, 0) AS is_fwd,
               if(now_cost >= 11, 1, 0) AS premium_tag
        FROM ({with_opponent_strengths(f"({common.FORM})")}) LEFT JOIN players ON id = player_id
        WINDOW season AS (PARTITION BY player_id)
    )
"""

COMPLETE_ROWS = f"""
    SELECT * FROM ({FEATURE_TABLE}) WHERE {FEATURES_NOT_NULL} AND target_next_points IS NOT NULL
"""

TRAINING_ROWS = f"""
    SELECT player_id, match_seq, {FEATURES_AS_DOUBLES}, target_next_points::DOUBLE AS target_next_points
    FROM ({COMPLETE_ROWS})
"""

_LATEST_WITH_NEXT_FIXTURE = f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (opponent_team, was_home, opp_def_strength, opp_att_strength)
        FROM ({FEATURE_TABLE})
        QUALIFY lead(gameweek) OVER ({common.MATCH_WINDOW_SPEC}) IS NULL
    ) LEFT JOIN ({NEXT_FIXTURE_MAP}) USING (team_id)
)"""

NEXT_MATCHES = with_opponent_strengths(_LATEST_WITH_NEXT_FIXTURE)

SCORING_FRAME = f"""
    SELECT player_id, match_seq, team_id, opponent_team, fixture_difficulty,
           now_cost / 10 AS now_cost, {FEATURES_ZERO_FILLED}
    FROM ({NEXT_MATCHES}) LEFT JOIN players ON id = player_id
"""

HOLDOUT_SPLIT = f"""
    SELECT player_id, match_seq, gameweek,
           if(md5(concat_ws(':', 42, player_id, match_seq)) < '4', 'test', 'train') AS split
    FROM ({COMPLETE_ROWS})
"""

WALK_FORWARD_FOLDS = f"""
    WITH usable AS (
        SELECT *, min(gameweek) OVER (PARTITION BY player_id) AS debut
        FROM ({FEATURE_TABLE}) WHERE {FEATURES_NOT_NULL} AND total_points IS NOT NULL
    )
    SELECT cutoff, count(*) FILTER (gameweek <= cutoff) AS n_train,
           count(*) FILTER (gameweek > cutoff) AS n_test,
           count(DISTINCT player_id) FILTER (debut > cutoff) AS n_new_players,
           avg(total_points) FILTER (gameweek <= cutoff) AS train_mean_points,
           avg(total_points) FILTER (gameweek > cutoff) AS test_mean_points
    FROM (SELECT DISTINCT gameweek - 1 AS cutoff FROM usable WHERE gameweek > 8)
    JOIN usable ON gameweek <= cutoff + 1
    GROUP BY cutoff HAVING n_train > 0 AND n_test >= 30
"""

FEATURE_PROFILE = f"""
    WITH cells AS (SELECT player_id, target_next_points AS y, {_UNPIVOT_FEATURES} FROM ({FEATURE_TABLE}))
    SELECT feature, count(player_id) - count(value) AS n_missing, avg(value) AS mean_value,
           stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value,
           CASE WHEN regr_sxx(y, value) > 1e-18 AND regr_syy(y, value) > 1e-18
                THEN corr(y, value) END AS target_correlation
    FROM ({_FEATURE_NAMES}) LEFT JOIN cells USING (feature) GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS (SELECT player_id, match_seq, {_UNPIVOT_FEATURES} FROM ({COMPLETE_ROWS})),
    measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
        FROM cells AS a JOIN cells AS b USING (player_id, match_seq)
        GROUP BY 1, 2 HAVING var_pop(a.value) > 1e-18 AND var_pop(b.value) > 1e-18
    )
    SELECT * FROM (
        SELECT a.feature AS feature_a, b.feature AS feature_b
        FROM ({_FEATURE_NAMES}) AS a JOIN ({_FEATURE_NAMES}) AS b ON a.place < b.place
    ) LEFT JOIN measured USING (feature_a, feature_b)
"""

SCORING_DRIFT = f"""
    WITH trained AS (
        SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_stddev,
               avg((value = 0)::INT) AS train_zero_share
        FROM (SELECT {_UNPIVOT_FEATURES} FROM ({COMPLETE_ROWS})) GROUP BY 1
    ), scored AS (
        SELECT feature, avg(value) AS scoring_mean, avg((value = 0)::INT) AS scoring_zero_share
        FROM (SELECT {_UNPIVOT_FEATURES} FROM ({SCORING_FRAME})) GROUP BY 1
    )
    SELECT feature, train_mean, train_stddev, scoring_mean,
           if(train_stddev > 1e-9, (scoring_mean - train_mean) / train_stddev, NULL) AS mean_shift,
           train_zero_share, scoring_zero_share
    FROM ({_FEATURE_NAMES}) LEFT JOIN trained USING (feature) LEFT JOIN scored USING (feature)
"""
