"""Tests for backtests and the evaluation report."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from formcast.models.boosting import BoostingConfig
from formcast.models.points import PointsModel
from formcast.operators.form import TARGET
from formcast.plans import evaluation, training
from formcast.plans.common_sql import FORM
from formcast.plans.steps.scoring_sql import BASELINE_MAE
from formcast.schemas import PREDICTION_COLUMN
from formcast.sources.tables import HISTORY_TABLE
from tests.support import match, collect_sorted_rows, write_tables

SMALL_MODEL_PARAMS = BoostingConfig(trees=3, learning_rate=0.5)


def test_importances_and_tuning_are_consistent_with_holdout_model(spark, tiny_dir):
    config = BoostingConfig(trees=9, learning_rate=0.3)
    predictions = training.train_points_model(
        spark, tiny_dir, settings=config
    ).toPandas()
    mae_by_split = (
        (predictions[PREDICTION_COLUMN] - predictions[TARGET])
        .abs()
        .groupby(predictions.split)
        .mean()
    )

    importances = evaluation.feature_importances(spark, tiny_dir, config).toPandas()
    importances = (
        importances.sort_values("importance_rank").set_index("feature").importance
    )
    assert importances.sum() == pytest.approx(1) and importances.is_monotonic_decreasing
    assert len(importances) == 27 and importances.index[0] in (
        "season_avg",
        "season_points_total",
    )

    permutation_results = evaluation.permutation_importance(
        spark, tiny_dir, config
    ).toPandas()
    mae_increases = permutation_results.set_index("feature").mae_increase
    assert list(permutation_results.holdout_mae) == pytest.approx(
        [mae_by_split["test"]] * 27
    )
    assert (
        mae_increases.idxmax() == importances.index[0]
        and not mae_increases[importances == 0].any()
    )

    trials = evaluation.tune_points_model(spark, tiny_dir, config).toPandas()
    trials = trials.set_index(["max_depth", "n_trees"])
    assert trials.test_mae[3, 9] == pytest.approx(mae_by_split["test"])
    assert list(trials.index[trials.is_best]) == [trials.test_mae.idxmin()]
    assert all(
        (np.diff(trials.train_rmse.unstack(), axis=axis) < 0).all() for axis in (0, 1)
    )


def test_cross_season_model_trains_only_on_archive(spark, tmp_path):
    def make_csv_line(player, gameweek, points):
        return f"{player},A,3,1,{gameweek},{points},90,True,1,0,0,0\n"

    season_lines = [
        make_csv_line(player, gameweek, 6)
        for player in (1, 2)
        for gameweek in (1, 2, 3)
    ]
    # The second file duplicates the first and adds a second match in the last gameweek.
    extra_lines = [
        make_csv_line(1, 3, "6.0").replace(",90,", ",45,"),
        make_csv_line(1, "", 50),
        make_csv_line(1, 4, "??"),
    ]
    files = [
        {"file_id": n, "content": "".join(season_lines + extra_lines * n)}
        for n in (0, 1)
    ]
    common_fields = {
        "team_id": 1,
        "opponent_team": 1,
        "was_home": True,
        "goals_scored": 0,
        "assists": 0,
    }
    scores = enumerate([2, 4, 9, 1])
    history = [
        match(1, seq, total_points=points, minutes=45, **common_fields)
        for seq, points in scores
    ]
    data_dir = write_tables(tmp_path, history_files=files, match_history=history)
    assert collect_sorted_rows(
        evaluation.cross_season_backtest(spark, data_dir, tmp_path, SMALL_MODEL_PARAMS)
    ) == [
        (2, 3, 1, 3.0, 7.5, 7.5, 3.0, 3.0),
        (3, 3, 1, 5.0, 1.5, 1.5, 5.0, 5.0),
    ]
    assert PointsModel.load(spark, tmp_path / training.MODEL).trees.base == 6


@pytest.mark.parametrize(
    "job",
    [
        training.train_points_model,
        training.league_models,
        training.linear_points_model,
        training.forecast_intervals,
        training.start_probability,
        evaluation.walk_forward_validation,
        evaluation.leak_free_backtest,
        evaluation.cross_season_backtest,
        evaluation.permutation_importance,
        evaluation.tune_points_model,
        evaluation.model_error_breakdown,
        evaluation.forecast_calibration,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_empty_input_still_produces_reports(spark, empty_dir):
    assert collect_sorted_rows(evaluation.evaluation_report(spark, empty_dir)) == [
        (0, None, 0, None, 0, None)
    ]
    assert (
        collect_sorted_rows(
            evaluation.feature_importances(spark, empty_dir), "importance"
        )
        == [(0.0,)] * 27
    )
