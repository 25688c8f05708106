"""Model tests: holdout accuracy, synthetic signal recovery and parity with reference results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from formcast.models.boosting import BoostingConfig
from formcast.models.points import NoTrainingDataError, PointsModel
from formcast.models.split import with_split
from formcast.operators.features import FEATURES
from formcast.operators.form import TARGET
from formcast.plans import training
from formcast.plans.training_sql import START_LABELS
from formcast.schemas import MATCH_KEY, PREDICTION_COLUMN
from tests.support import (
    assert_results_equal,
    match,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

# A small model is enough because the synthetic signal is simple and nearly noise-free.
SMALL_MODEL_PARAMS = BoostingConfig(trees=6, learning_rate=0.6, subsample=1.0)


def mean_squared_error(pdf, prediction_col=PREDICTION_COLUMN):
    return ((pdf[TARGET] - pdf[prediction_col]) ** 2).mean()


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data with signal only in ``season_avg`` (strong) and ``minutes`` (weak)."""
    rng = np.random.default_rng(1)
    pdf = (
        pd.DataFrame(rng.integers(0, 10, (2_000, len(FEATURES))), columns=FEATURES)
        * 1.0
    )
    pdf["premium_tag"] = 1.0
    pdf[TARGET] = (
        3 * pdf.season_avg + 4 * (pdf.minutes > 4) + rng.integers(0, 2, len(pdf))
    )
    pdf["player_id"], pdf["match_seq"] = np.divmod(np.arange(len(pdf)), 10)
    return with_split(spark.createDataFrame(pdf)).checkpoint()


@pytest.fixture(scope="module")
def model(planted):
    return PointsModel.fit(planted.filter("split = 'train'"), SMALL_MODEL_PARAMS)


def test_model_learns_synthetic_signal(planted, model):
    test_pdf = model.predict(planted.filter("split = 'test'")).toPandas()
    assert mean_squared_error(test_pdf) < 0.02 * test_pdf[TARGET].var()


def test_loaded_model_matches_original_and_treats_null_features_as_zero(
    spark, planted, model, tmp_path
):
    model.save(spark, tmp_path / "model")
    loaded = PointsModel.load(spark, tmp_path / "model")
    df_with_nulls = planted.replace(0.0, None, list(FEATURES)).select(
        *reversed(planted.columns)
    )
    assert loaded.features == FEATURES
    columns = [*MATCH_KEY, PREDICTION_COLUMN]
    assert collect_sorted_rows(
        loaded.predict(df_with_nulls), *columns
    ) == collect_sorted_rows(model.predict(planted), *columns)


def test_prediction_intervals_meet_holdout_coverage_and_beat_constant_baseline(
    spark, sample_dir
):
    pdf = training.forecast_intervals(spark, sample_dir).toPandas()
    assert (pdf.low_points <= pdf.high_points).all()
    test_pdf = pdf[pdf.split == "test"]
    actual = test_pdf[TARGET]

    def interval_score(low, high):
        return (
            high - low + 10 * ((low - actual).clip(0) + (actual - high).clip(0))
        ).mean()

    baseline_score = min(
        interval_score(low, high) for low in range(-4, 5) for high in range(low, 20)
    )
    assert (
        0.74 <= actual.between(test_pdf.low_points, test_pdf.high_points).mean() <= 0.94
    )
    assert (
        interval_score(test_pdf.low_points, test_pdf.high_points)
        <= 0.95 * baseline_score
    )


def test_start_probabilities_are_calibrated_and_beat_base_rate_on_later_gameweeks(
    spark, sample_dir
):
    probabilities = training.start_probability(spark, sample_dir).toArrow()
    assert_results_equal(
        probabilities.drop_columns("start_chance"), run_sql(sample_dir, START_LABELS)
    )
    pdf = probabilities.to_pandas()
    test_pdf = pdf[pdf.split == "test"]
    assert pdf.start_chance.between(0, 1).all()
    assert (
        (test_pdf.starts_next - test_pdf.start_chance) ** 2
    ).mean() <= 0.85 * test_pdf.starts_next.var()
    assert test_pdf.start_chance.mean() == pytest.approx(
        test_pdf.starts_next.mean(), abs=0.03
    )


def test_start_probability_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_history=[match(1, 0), match(1, 1, minutes=90)]
    )
    assert collect_sorted_rows(training.start_probability(spark, data_dir)) == [
        (1, 0, "test", 1, 0.5),
        (1, 1, "score", None, 0.5),
    ]


def test_fit_accepts_single_row_and_rejects_empty_input(planted):
    single_row_df = planted.filter("player_id = 0 AND match_seq = 0")
    (scored_row,) = (
        PointsModel.fit(single_row_df, BoostingConfig(trees=12))
        .predict(single_row_df)
        .collect()
    )
    assert scored_row[PREDICTION_COLUMN] == pytest.approx(scored_row[TARGET])
    with pytest.raises(NoTrainingDataError):
        PointsModel.fit(planted.limit(0))
