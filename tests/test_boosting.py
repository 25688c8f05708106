"""Distributed boosting: parity with a reference implementation and MLlib, and fault tolerance."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from formcast.models import blocks, boosting
from formcast.models.boosting import (
    BoostingConfig,
    fit_boosted_trees,
    get_subsample_params,
)
from formcast.models.passes import ClusterRows, TaskRows
from formcast.models.points import FitSpec, PointsModel, fit_models
from formcast.models.trees import leaves_of
from formcast.models.vectors import with_vector
from formcast.schemas import PREDICTION_COLUMN
from formcast.sources.workspace import CHECKPOINT_SETTING
from tests.support import configured

FEATURE_NAMES = ["a", "b", "c", "constant", "real"]
BOOSTING_PARAMS = BoostingConfig(trees=12, learning_rate=0.2)


def make_random_rows(n_rows):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(0, 6, (n_rows, 3)) * 1.0, columns=FEATURE_NAMES[:3])
    pdf = pdf.assign(constant=1.0, real=rng.normal(size=n_rows).round(2), match_seq=0)
    return pdf.assign(
        player_id=pdf.index, y=pdf.a * pdf.b + rng.integers(-9, 9, n_rows) / 4
    )


def fit(df, config=BOOSTING_PARAMS, label="y"):
    return PointsModel.fit(df, config, FEATURE_NAMES, label)


def assert_models_equal(left, right):
    for left_field, right_field in zip(left.trees, right.trees):
        np.testing.assert_array_equal(left_field, right_field)


def brute_force_tree_predictions(values, residuals, depth):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""

    def split_error(left_mask):
        return sum(
            mask.sum() * residuals[mask].var() for mask in (left_mask, ~left_mask)
        )

    splits = [
        column <= value for column in values.T for value in np.unique(column)[:-1]
    ]
    predictions = np.full(len(values), residuals.mean())
    if depth and splits:
        left_mask = min(splits, key=split_error)
        for mask in (left_mask, ~left_mask):
            predictions[mask] = brute_force_tree_predictions(
                values[mask], residuals[mask], depth - 1
            )
    return predictions


def test_fit_matches_reference_gradient_boosting(spark):
    pdf = make_random_rows(110)
    config = BoostingConfig(4, learning_rate=0.3, subsample=1.0)
    values = pdf[FEATURE_NAMES].to_numpy()
    labels = pdf.y.to_numpy()
    expected = np.full(len(pdf), labels.mean())
    for _ in range(config.trees):
        expected += config.learning_rate * brute_force_tree_predictions(
            values, labels - expected, 3
        )
    model = fit(spark.createDataFrame(pdf), config)
    np.testing.assert_allclose(model.trees.predict(values.T), expected, atol=1e-6)


def test_default_config_fits_best_tree_to_current_residuals_of_each_subsample():
    pdf = make_random_rows(110).round({"real": 1})
    config = BoostingConfig()
    values = pdf[FEATURE_NAMES].to_numpy()
    row_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 110)
    block = blocks.build_block(values.T, row_hashes, {0: pdf.y.to_numpy()})
    trees = fit_boosted_trees(TaskRows(block), {0: config})[0]
    masks = [
        blocks.is_in_subsample(row_hashes.view(np.uint64), *params)
        for params in get_subsample_params(config)
    ]
    assert np.mean(masks) == pytest.approx(0.8, abs=0.01)
    assert len({mask.tobytes() for mask in masks}) == len(trees.values) == 300
    residuals = pdf.y - trees.base
    for mask, features, thresholds, node_values in zip(masks, *trees[1:4]):
        leaves = leaves_of(values.T, features, thresholds)
        sampled_residuals = residuals[mask]
        leaf_means = sampled_residuals.groupby(leaves[mask]).transform("mean")
        expected = brute_force_tree_predictions(
            values[mask], sampled_residuals.to_numpy(), config.depth
        )
        assert leaf_means.var(ddof=0) == pytest.approx(expected.var())
        leaf_values = node_values[7 + leaves]
        np.testing.assert_allclose(
            leaf_values[mask], config.learning_rate * leaf_means, atol=1e-6
        )
        residuals -= leaf_values


def test_holdout_error_is_no_worse_than_mllib(spark):
    df = spark.createDataFrame(make_random_rows(4_000))
    train_df = df.filter("player_id < 3000")
    test_df = df.filter("player_id >= 3000")
    # MLlib fits trees to twice the residual, so halve stepSize to match the learning rate.
    gbt = GBTRegressor(
        labelCol="y", maxIter=30, maxDepth=3, stepSize=0.125, subsamplingRate=0.8
    )
    scored_df = (
        gbt.setSeed(1)
        .fit(with_vector(train_df, FEATURE_NAMES))
        .transform(with_vector(test_df, FEATURE_NAMES))
    )
    scored_df = fit(train_df, BoostingConfig(trees=30, learning_rate=0.25)).predict(
        scored_df
    )
    model_mse, mllib_mse = scored_df.selectExpr(
        f"avg(pow(y - {PREDICTION_COLUMN}, 2))", "avg(pow(y - prediction, 2))"
    ).first()
    assert model_mse <= 1.02 * mllib_mse


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    df = spark.createDataFrame(make_random_rows(2_000))
    config = replace(BOOSTING_PARAMS, trees=5)
    model = fit(df, config)
    # Use enough tasks to also trigger aggregation of their results on the executors.
    monkeypatch.setattr("formcast.models.vectors._MOST_TASK_ROWS", 170)
    monkeypatch.setattr("formcast.models.passes._FAN_IN", 3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_models_equal(fit(df.orderBy("real"), config), model)


def test_batched_fits_match_individual_fits(spark, monkeypatch):
    df = spark.createDataFrame(make_random_rows(900))
    config = replace(BOOSTING_PARAMS, trees=5)
    specs = [
        FitSpec(F.expr("player_id < 200"), config, "y"),
        FitSpec(F.expr("player_id < 0"), config, "y"),
        FitSpec(F.expr("c > 1"), replace(config, trees=2, depth=4, seed=1), "y"),
        FitSpec(F.expr("IF(a > 2, true, NULL)"), replace(config, depth=1), "b"),
    ]
    monkeypatch.setattr("formcast.models.points.FITS_TOGETHER", 3)
    models = fit_models(df, specs, FEATURE_NAMES)
    assert [model is None for model in models] == [False, True, False, False]
    for spec, model in zip(specs, models):
        if model:
            assert_models_equal(
                model, fit(df.filter(spec.where), spec.settings, spec.label)
            )


def test_shuffled_row_count_does_not_grow_with_model_count(spark, monkeypatch):
    df = spark.createDataFrame(make_random_rows(900))
    shuffled_counts = []

    def record_row_count(examples, *args):
        shuffled_counts.append(examples.count())
        return ClusterRows(examples, *args)

    monkeypatch.setattr("formcast.models.points.ClusterRows", record_row_count)
    for cutoffs in ([800], range(100, 801, 100)):
        specs = [
            FitSpec(F.col("player_id") < cutoff, replace(BOOSTING_PARAMS, trees=1), "y")
            for cutoff in cutoffs
        ]
        assert all(fit_models(df, specs, FEATURE_NAMES))
    assert shuffled_counts == [800, 800]


def test_fit_recovers_from_cache_loss_and_cleans_up(spark, monkeypatch):
    df = spark.createDataFrame(make_random_rows(300))
    config = replace(BOOSTING_PARAMS, depth=1)
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 1)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    rdds_before = set(get_cached_rdds())
    files_before = set(checkpoint_dir.glob("*/rdd-*"))
    model = fit(df, config)
    assert (
        set(get_cached_rdds()) <= rdds_before
        and set(checkpoint_dir.glob("*/rdd-*")) <= files_before
    )
    best_splits = boosting._best_splits
    call_counter = iter(range(config.trees))

    def evict_cache(*args):
        if next(call_counter) in (0, 2, 6, 7, 10):
            for rdd_id in set(get_cached_rdds()) - rdds_before:
                spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                    rdd_id, True
                )
        return best_splits(*args)

    monkeypatch.setattr(boosting, "_best_splits", evict_cache)
    assert_models_equal(fit(df, config), model)


@pytest.mark.parametrize(
    "setting", [{"subsample": 1.5}, {"depth": 0}, {"trees": 0}, {"bins": 256}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        BoostingConfig(**setting)
