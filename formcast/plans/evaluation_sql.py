"""DuckDB SQL equivalents of the backtest metrics that don't depend on a fitted model."""

from formcast.plans.baseline_sql import BASELINE_ERRORS
from formcast.plans.features_sql import (
    FEATURES_NOT_NULL,
    FEATURE_TABLE,
    WALK_FORWARD_FOLDS,
)

CONSTANT_ERRORS_BY_FOLD = f"""
    SELECT cutoff, n_train, n_test, avg(abs(total_points - train_mean_points)) AS constant_mae
    FROM ({WALK_FORWARD_FOLDS}) JOIN ({FEATURE_TABLE}) ON gameweek = cutoff + 1 AND {FEATURES_NOT_NULL}
    GROUP BY ALL
"""

BASELINE_ERRORS_BY_FOLD = f"""
    SELECT cutoff, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
           avg(abs_error) FILTER (is_test) AS baseline_mae,
           sqrt(avg(abs_error * abs_error) FILTER (is_test)) AS baseline_rmse
    FROM (
        SELECT cutoff, abs_error, next_gameweek > cutoff AS is_test
        FROM (SELECT DISTINCT gameweek - 1 AS cutoff FROM match_history WHERE gameweek > 8)
        JOIN ({BASELINE_ERRORS}) ON gameweek <= cutoff AND next_gameweek <= cutoff + 1
    )
    GROUP BY cutoff HAVING n_train > 0 AND n_test >= 30
"""
