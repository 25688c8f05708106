"""Tests for training row blocks: bytes read per pass and exactness of histogram sums."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from formcast.models import blocks, passes
from formcast.models.boosting import (
    BoostingConfig,
    fit_boosted_trees,
    get_subsample_params,
)
from formcast.models.packing import Packing
from formcast.models.passes import TaskRows
from formcast.models.trees import leaves_of
from formcast.models.vectors import choose_task_count

# Approximate cardinalities of the points model's features.
CARDINALITIES = [1, *[2] * 5, *[6] * 7, 25, *[90] * 6, *[1_500] * 7]


def make_random_block(n_rows):
    rng = np.random.default_rng(3)
    columns = np.array(
        [rng.integers(cardinality, size=n_rows) for cardinality in CARDINALITIES],
        np.float32,
    )
    return (
        columns,
        rng.integers(-(2**63), 2**63, n_rows),
        rng.integers(-3, 20, n_rows) * 1.0,
    )


def test_backtest_passes_read_bounded_bytes_per_row():
    (columns, sample_keys, points), bytes_per_row = make_random_block(20_000), []

    class SizeTrackingRows(TaskRows):
        def total(self, map_fn, *reduce_args):
            bytes_per_row.append(
                super().total(lambda block: len(pickle.dumps(block))) / len(sample_keys)
            )
            return super().total(map_fn, *reduce_args)

    gameweeks = np.arange(len(sample_keys)) % 17
    folds = {
        cutoff: np.where(gameweeks < cutoff, points, np.nan) for cutoff in range(8, 17)
    }
    fit_boosted_trees(
        SizeTrackingRows(blocks.build_block(columns, sample_keys, folds)),
        dict.fromkeys(folds, BoostingConfig(9)),
    )
    assert bytes_per_row[0] < 80 and max(bytes_per_row[1:]) < 65


@pytest.mark.parametrize("count", [200, 70_000])
@pytest.mark.parametrize("scale", [1, 6, 2**12, 2**-30])
def test_packed_histograms_match_bincount_at_any_label_scale(count, scale):
    columns, sample_keys, points = make_random_block(count)
    labels = {0: np.where(columns[6] > 0, points * scale, np.nan), 1: -points * scale}
    packing = Packing.of(CARDINALITIES, count)
    bin_edges = [np.arange(cardinality) for cardinality in CARDINALITIES]
    block = blocks.binned(
        blocks.build_block(columns, sample_keys, labels),
        bin_edges,
        {0: 0, 1: 0},
        packing,
    )
    bin_indices = np.concatenate(
        [start + edges for start, edges in zip(packing.starts, bin_edges)]
    )
    trees = [([20 + n, 7, 13], [700, n, 40], [0.5, -0.25, n, 0.125]) for n in range(7)]
    subsample_params = get_subsample_params(BoostingConfig())[0]
    splits = ([21, 1, 14], [20, 0, 50])
    request = (*subsample_params, *splits, [0, 2, 3])
    per_model_args = [
        dict.fromkeys(labels, arg) for arg in (trees, request, bin_indices)
    ]
    histograms = blocks.histograms(
        block, *per_model_args[:2], packing, per_model_args[2]
    )

    predictions = sum(
        np.take(leaf_values, leaves_of(columns, *tree)) for *tree, leaf_values in trees
    )
    is_sampled = blocks.is_in_subsample(sample_keys.view(np.uint64), *subsample_params)
    for model_id, model_labels in labels.items():
        for node, histogram in zip(request[-1], histograms[model_id], strict=True):
            node_mask = (
                is_sampled
                & ~np.isnan(model_labels)
                & (leaves_of(columns, *splits) == node)
            )
            for actual, weights in (
                (histogram.real, None),
                (histogram.imag, (model_labels - predictions)[node_mask]),
            ):
                binned_columns = zip(columns[:, node_mask].astype(int), CARDINALITIES)
                expected = [
                    np.bincount(column, weights, n_bins)
                    for column, n_bins in binned_columns
                ]
                np.testing.assert_array_equal(actual, np.concatenate(expected))


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_leaf_indices_match_tree_traversal(depth):
    rng = np.random.default_rng(4)
    n_splits = 2**depth - 1
    columns = rng.random((5, 500))
    node = np.zeros(500, int)
    features = rng.integers(5, size=n_splits)
    thresholds = rng.random(n_splits)
    for _ in range(depth):
        node = (
            2 * node + 1 + (columns[features[node], np.arange(500)] > thresholds[node])
        )
    np.testing.assert_array_equal(
        leaves_of(columns, features, thresholds), node - n_splits
    )


def test_task_consumes_all_batches_before_yielding_a_block():
    batch = pa.record_batch({"values": [[1.0, 2.0]], "labels": [[3.0]], "draw": [4]})
    batches = iter([batch] * 50)
    next(passes._serialize_blocks(batches))
    assert not list(batches)


def test_packed_rows_need_fewer_task_waves(spark):
    cores = spark.sparkContext.defaultParallelism
    assert choose_task_count(spark, cores * 9_000_000, packed=True) == 2 * cores
    assert choose_task_count(spark, cores * 9_000_000) == 9 * cores


def test_backtest_folds_select_shared_node_rows_once(monkeypatch):
    columns, sample_keys, points = make_random_block(900)
    folds = {n: np.where(columns[6] <= n, points, np.nan) for n in range(6)}
    packing = Packing.of(CARDINALITIES, 900)
    bin_edges = list(map(np.arange, CARDINALITIES))
    block = blocks.build_block(columns, sample_keys, folds)
    block = blocks.binned(block, bin_edges, dict.fromkeys(folds, 0), packing)
    subsample_params = get_subsample_params(BoostingConfig())[0]
    calls = []
    flatnonzero = np.flatnonzero
    # The trees differ, but share the same splits on the path to the requested node.
    requests = {
        n: (*subsample_params, [21, 1, 14], [700, 0, 10 * n], [1]) for n in folds
    }
    trees = dict.fromkeys(folds, ())
    bin_indices = dict.fromkeys(folds, np.arange(packing.starts[-1]))
    per_fold_histograms = [
        blocks.histograms(block, trees, {n: requests[n]}, packing, bin_indices)[n]
        for n in folds
    ]

    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: calls.append(1) or flatnonzero(mask)
    )
    batched_histograms = blocks.histograms(block, trees, requests, packing, bin_indices)
    assert len(calls) == 1
    np.testing.assert_array_equal(
        [batched_histograms[n] for n in folds], per_fold_histograms
    )
