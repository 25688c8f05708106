"""DuckDB SQL equivalents of the scoring steps."""

from formcast.plans.baseline_sql import BASELINE_ERRORS, BASELINE_FORECAST
from formcast.plans.common_sql import FORM
from formcast.plans.features_sql import (
    FEATURES_AS_LIST,
    COMPLETE_ROWS,
    FEATURES_ZERO_FILLED,
)
from formcast.plans.steps.form_sql import select_per_match

LABELLED_ROWS = f"{select_per_match('gameweek, target_next_points')} WHERE target_next_points IS NOT NULL"
COMPLETE_CASES = COMPLETE_ROWS
FEATURE_VECTOR = select_per_match(
    f"{FEATURES_AS_LIST} AS features, target_next_points::DOUBLE AS label",
    COMPLETE_ROWS,
)
ZERO_FILL_FEATURES = select_per_match(FEATURES_ZERO_FILLED)

BASELINE_EXPECTED_POINTS = select_per_match("expected_points", FORM)
ABSOLUTE_ERROR = select_per_match("abs_error", BASELINE_ERRORS)
BASELINE_MAE = f"""
    SELECT count(*) AS baseline_rows, avg(abs_error) AS baseline_mae FROM ({BASELINE_ERRORS})
"""

PREDICTION_COLUMNS = f"SELECT * EXCLUDE (forecast_rank) FROM ({BASELINE_FORECAST})"
RANK_PREDICTIONS = BASELINE_FORECAST
TOP_PLAYERS = f"SELECT * FROM ({BASELINE_FORECAST}) WHERE forecast_rank <= 15"
WRITE_PREDICTIONS_CSV = BASELINE_FORECAST
