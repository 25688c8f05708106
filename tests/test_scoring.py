"""Check that scoring minimises data transfer and tree traversals without changing predictions."""

import tracemalloc

import numpy as np
import pyarrow as pa

from formcast.models.points import PointsModel
from formcast.models.trees import Trees, leaves_of
from formcast.models.vectors import to_columns
from formcast.schemas import PREDICTION_COLUMN


def make_stumps(num_trees):
    values = np.random.default_rng(8).normal(size=(num_trees, 3))
    thresholds = np.arange(1, num_trees + 1, dtype=np.float32)[:, None] / 10
    return Trees(
        2.0, np.zeros((num_trees, 1), int), thresholds, values, np.ones((num_trees, 1))
    )


def test_features_are_passed_to_trees_as_float32(spark, monkeypatch):
    def to_columns_checked(arrays):
        if arrays.type.value_type != pa.float32():
            raise TypeError(arrays.type)
        return to_columns(arrays)

    monkeypatch.setattr("formcast.models.points.to_columns", to_columns_checked)
    values = [None, 0.1, 0.1 + 4e-9, 0.1 + 2e-8, 0.3, float("nan"), -7.0]
    trees = make_stumps(3)
    features_df = spark.createDataFrame([(value,) for value in values], "x DOUBLE")
    actual = [
        row[PREDICTION_COLUMN]
        for row in PointsModel(trees, ["x"]).predict(features_df).collect()
    ]
    float64_features = pa.array([[value or 0.0] for value in values])
    assert actual == trees.predict(to_columns(float64_features)).tolist()


def test_staged_predictions_traverse_each_tree_once(monkeypatch):
    trees = make_stumps(9)
    columns = np.linspace(0, 1, 40)[None]
    tree_counts, traversals = [6, 0, 9, 3, 3], []
    expected = [trees.first(num_trees).predict(columns) for num_trees in tree_counts]

    def spy_leaves_of(*args):
        traversals.append(1)
        return leaves_of(*args)

    monkeypatch.setattr("formcast.models.trees.leaves_of", spy_leaves_of)
    np.testing.assert_array_equal(trees.predict_after(columns, tree_counts), expected)
    assert len(traversals) == 9


def test_contributions_are_computed_only_for_split_features():
    trees = make_stumps(9)
    columns = np.random.default_rng(1).random((27, 5_000))
    tracemalloc.start()
    contributions = trees.contributions(columns)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * contributions.nbytes and not contributions[:, 1:].any()
    bias = trees.base + trees.values[:, 0].sum()
    np.testing.assert_allclose(bias + contributions[:, 0], trees.predict(columns))


def test_to_columns_does_not_concatenate_arrow_batches():
    values = np.random.default_rng(2).random((60_000, 27), np.float32)
    arrays = pa.chunked_array(pa.array(list(batch)) for batch in np.split(values, 6))
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(proxy_pool := pa.proxy_memory_pool(default_pool))
    try:
        columns = to_columns(arrays)
    finally:
        pa.set_memory_pool(default_pool)
    assert proxy_pool.max_memory() < values.nbytes / 10
    np.testing.assert_array_equal(columns, values.T)
