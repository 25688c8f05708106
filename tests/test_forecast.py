"""Tests for the full-size points model and the forecast jobs that use it."""

import logging

import numpy as np
import pytest

from formcast.models.boosting import BoostingConfig
from formcast.models.points import NoTrainingDataError
from formcast.operators.features import FEATURES
from formcast.operators.form import TARGET
from formcast.operators.schedule import NoUpcomingFixtures
from formcast.plans import features_sql, forecast, training
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN, PREDICTIONS_SCHEMA
from formcast.sources.tables import read_table
from formcast.streaming.rescoring import stream_forecast_updates
from tests.support import (
    match,
    response,
    collect_sorted_rows,
    run_sql,
    update,
    write_tables,
)

SMALL_MODEL_PARAMS = BoostingConfig(trees=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train with the default config and return the predictions and saved model directory."""
    output_dir = tmp_path_factory.mktemp("trained")
    predictions = training.train_points_model(spark, sample_dir, output_dir).toPandas()
    return predictions.set_index(list(MATCH_KEY)), str(output_dir / training.MODEL)


@pytest.fixture(scope="module")
def features(sample_dir):
    return (
        run_sql(sample_dir, features_sql.FEATURE_TABLE)
        .to_pandas()
        .set_index(list(MATCH_KEY))
    )


def test_holdout_error_is_comparable_to_season_average_baseline(trained, features):
    predictions, _ = trained
    assert sorted(predictions.index) == sorted(
        features.dropna(subset=[*FEATURES, TARGET]).index
    )
    test_pdf = predictions[predictions.split == "test"].join(features.season_avg)
    assert abs(len(test_pdf) - len(predictions) / 4) <= 2 * len(predictions) ** 0.5
    mse = (
        test_pdf[[PREDICTION_COLUMN, "season_avg"]]
        .sub(test_pdf[TARGET], axis=0)
        .pow(2)
        .mean()
    )
    assert 0.8 <= mse[PREDICTION_COLUMN] / mse.season_avg <= 1.08


def test_backfill_scores_all_rows_and_matches_training_predictions(
    spark, sample_dir, trained, features
):
    predictions, model_dir = trained
    backfill = training.score_with_saved_model(
        spark, sample_dir, model_dir=model_dir
    ).toPandas()
    backfill = backfill.set_index(list(MATCH_KEY))
    assert (
        len(backfill) == len(features)
        and np.isfinite(backfill[PREDICTION_COLUMN]).all()
    )
    assert (
        backfill.n_filled[features.index] == features[list(FEATURES)].isna().sum(axis=1)
    ).all()
    assert (
        backfill[PREDICTION_COLUMN][predictions.index] == predictions[PREDICTION_COLUMN]
    ).all()


def test_forecast_requires_upcoming_fixtures_and_training_data(
    spark, empty_dir, tmp_path
):
    for job in (forecast.forecast_next_gameweek, forecast.forecast_from_responses):
        with pytest.raises(NoUpcomingFixtures):
            job(spark, empty_dir)
    first_fixture = {"fixture_seq": 0, "event": 1, "team_h": 1, "team_a": 2}
    with pytest.raises(NoTrainingDataError):
        forecast.forecast_next_gameweek(
            spark, write_tables(tmp_path, fixtures=[first_fixture])
        )


def write_priced_season(data_dir, **extra_tables):
    """Write a 40-player season where only price predicts who scores highly in the last match."""
    common_fields = {
        "minutes": 90,
        "was_home": True,
        "goals_scored": 0,
        "assists": 0,
        "opponent_team": 2,
    }
    history = [
        match(
            n,
            seq,
            total_points=points,
            team_id=1 + n // 20,
            player_name="Old",
            **common_fields,
        )
        for n in range(40)
        for seq, points in enumerate([0, *[2] * 6, 8] if n % 2 else [8, *[2] * 6, 0])
    ]
    # Only the second-to-last match has complete features; its rolling windows exclude the first.
    history = [
        row if row["match_seq"] == 6 else row | {"assists": None} for row in history
    ]
    players = [
        {"id": n, "team": 1 + n // 20, "now_cost": 50 + 60 * (n % 2)} for n in range(40)
    ]
    return write_tables(
        data_dir,
        match_history=history,
        players=players[1:],
        fixtures=[{"fixture_seq": 0, "event": 9, "team_h": 1, "team_a": 2}],
        **extra_tables,
    )


def test_forecast_after_merge_applies_bootstrap_then_crawl_then_feed(spark, tmp_path):
    crawled_history = [
        {"round": 1, "total_points": 5},
        {"round": 2, "total_points": 1},
        {"minutes": 9},
    ]
    bootstrap_player = {
        "id": 1,
        "first_name": "Ada",
        "team": 2,
        "element_type": 4,
        "now_cost": 75,
    }
    data_dir = write_priced_season(
        tmp_path / "data",
        bootstrap_docs=[response(1, 1, {"elements": [bootstrap_player]})],
        summary_docs=[
            response(1, 1, {"history": crawled_history}),
            response(2, 2, {"history": []}),
        ],
        match_feed=[update(1, 1, 1, total_points=7), update(2, 0, 8), update(3, 99, 0)],
        fixture_docs=[response(1, 1, [{"event": 9, "team_h": 2, "team_a": 5}])],
    )
    store_dir, snapshots = tmp_path / "store", []
    for _ in range(2):
        forecast_df = forecast.forecast_after_merge(
            spark, data_dir, store_dir, SMALL_MODEL_PARAMS
        )
        snapshots.append(
            [
                collect_sorted_rows(read_table(spark, store_dir, t))
                for t in ("match_history", "players")
            ]
        )
        subset_df = forecast_df.filter("player_id IN (0, 1, 2, 3, 99)").drop(
            "forecast_rank", PREDICTION_COLUMN
        )
        assert collect_sorted_rows(subset_df) == [
            (0, "Old", None, 1, None, 9, None, 1.0, 20.0),
            (1, "Ada", 4, 2, 7.5, 2, 5, 6.0, 12.0),
            (3, None, None, 1, 11.0, 8, None, 4.0, 20.0),
            (99, None, None, None, None, 1, None, 0.0, 0.0),
        ]
        assert collect_sorted_rows(forecast_df, "forecast_rank") == [
            (rank,) for rank in range(1, 41)
        ]
    assert snapshots[0] == snapshots[1]
