"""Tests that training passes avoid row copies, repeated tree traversals and blocking on input."""

import gc
import operator
import pickle
import tracemalloc
from functools import partial

import numpy as np
from pyspark import cloudpickle

from formcast.models import blocks, passes
from formcast.models.block_files import BlockFiles
from formcast.models.boosting import (
    BoostingConfig,
    fit_boosted_trees,
    get_subsample_params,
)
from formcast.models.packing import Packing
from formcast.models.passes import ClusterRows, TaskRows
from tests.test_blocks import CARDINALITIES, make_random_block
from tests.test_boosting import assert_models_equal, fit, make_random_rows


def make_labelled_block(n_rows, n_models=1):
    columns, row_hashes, points = make_random_block(n_rows)
    return blocks.build_block(
        columns, row_hashes, dict.fromkeys(range(n_models), points)
    )


def spy_on(monkeypatch, target, name):
    calls, original = [], getattr(target, name)

    def record_call(*args, **kwargs):
        calls.append((*args, *kwargs.values()))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, record_call)
    return calls


def test_block_read_is_zero_copy(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    block = (
        np.ones((3, 100_001), np.uint16),
        np.arange(100_001),
        {0: (np.ones(7), np.ones(0))},
    )
    files = BlockFiles([block])
    tracemalloc.start()
    (loaded_block,) = files.read(0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < block[1].nbytes / 2
    np.testing.assert_equal(loaded_block, block)


def test_each_completed_tree_is_traversed_once_by_default(monkeypatch):
    traversals = spy_on(monkeypatch, Packing, "leaves")
    fit_boosted_trees(TaskRows(make_labelled_block(300)), {0: BoostingConfig(20)})
    assert len(traversals) == 19


def test_root_histogram_is_exact_without_materializing_row_indices(monkeypatch):
    columns, row_hashes, points = make_random_block(70_000)
    labels = {0: np.where(columns[6] > 0, points * 999, np.nan), 1: points}
    labels[2] = np.where(columns[7] > 2, points, np.nan)
    packing = Packing.of(CARDINALITIES, 70_000)
    edges = list(map(np.arange, CARDINALITIES))
    block = blocks.build_block(columns, row_hashes, labels)
    block = blocks.binned(block, edges, dict.fromkeys(labels, 0), packing)
    subsample_params = get_subsample_params(BoostingConfig())[0]
    flatnonzero_calls = spy_on(monkeypatch, np, "flatnonzero")
    model_args = (), (*subsample_params, [], [], [0]), np.arange(packing.starts[-1])
    trees, requests, slots = (dict.fromkeys(labels, arg) for arg in model_args)
    histograms = blocks.histograms(block, trees, requests, packing, slots)
    assert not flatnonzero_calls
    for model_id, model_labels in labels.items():
        mask = blocks.is_in_subsample(
            row_hashes.view(np.uint64), *subsample_params
        ) & ~np.isnan(model_labels)
        for actual, weights in (
            (histograms[model_id].real, None),
            (histograms[model_id].imag, model_labels[mask]),
        ):
            bins = zip(columns[:, mask].astype(int), np.diff(packing.starts))
            expected = [np.bincount(column, weights, size) for column, size in bins]
            np.testing.assert_array_equal(actual[0], np.concatenate(expected))


def test_residuals_stay_exact_beyond_int32_range():
    packing = Packing.of([2], 2)
    residuals = np.array([2**31 - 1, 1 - 2**31], np.int32)
    block = (
        packing.pack([np.arange(2)]),
        np.arange(2),
        {0: (0, np.packbits([1, 1]), residuals)},
    )
    _, _, models = blocks.advanced(block, {0: [([0], [0], [-1.0, 1.0])]}, packing)
    assert models[0][2].tolist() == [2**31 - 1 + 2**24, 1 - 2**31 - 2**24]


def test_long_fit_from_spark_cache_produces_same_model(spark, monkeypatch):
    monkeypatch.setattr("formcast.models.boosting._PASSES_PER_UPDATE", 1)
    monkeypatch.setattr(passes, "_UPDATES_PER_CHECKPOINT", 2)
    df = spark.createDataFrame(make_random_rows(300))
    config = BoostingConfig(trees=20, depth=1)
    model = fit(df, config)
    monkeypatch.setattr(ClusterRows, "_total_of_files", lambda *_: None)
    assert_models_equal(fit(df, config), model)


def test_task_aggregates_blocks_before_consuming_input(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    monkeypatch.setattr(gc, "freeze", lambda: None)
    pickled_files = [pickle.dumps(BlockFiles([(0, 0, {0: n})])) for n in (5, 6)]
    events = []

    def compute_stats(block):
        events.append("measured")
        return block[2]

    rows = map(events.append, ["read"])
    merge_fn = partial(passes._merge_results, operator.add)
    assert passes._aggregate_block_files(
        pickled_files, 0, [], compute_stats, merge_fn, 1, rows
    ) == [{0: 6}]
    assert events == ["measured", "read"]


def test_fit_pickles_task_code_once(spark, monkeypatch):
    pickle_calls = spy_on(monkeypatch, cloudpickle.Pickler, "reducer_override")
    fit(spark.createDataFrame(make_random_rows(300)), BoostingConfig(trees=3))
    assert sum(obj is blocks.histograms for _, obj in pickle_calls) == 1


def test_worker_calls_gc_freeze_once_without_counting_frozen_objects(monkeypatch):
    freeze_calls, count_calls = (
        spy_on(monkeypatch, gc, name) for name in ("freeze", "get_freeze_count")
    )
    try:
        for _ in range(3):
            passes._prepare_worker()
    finally:
        gc.unfreeze()
    assert (len(freeze_calls), len(count_calls)) == (1, 0)


def test_mixed_depth_models_start_trees_in_sync_without_extra_passes(monkeypatch):
    block = make_labelled_block(300, 3)
    configs = {n: BoostingConfig(6, depth=n + 2) for n in range(3)}
    individual_fits = [
        fit_boosted_trees(TaskRows(make_labelled_block(300)), {0: config})[0]
        for config in configs.values()
    ]
    histogram_calls, update_calls = (
        spy_on(monkeypatch, blocks, name) for name in ("histograms", "advanced")
    )
    batched_fits = fit_boosted_trees(TaskRows(block), configs)
    assert (len(histogram_calls), len(update_calls)) == (24, 5)
    assert not any(
        trees[n] for _, trees, requests, *_ in histogram_calls for n in requests
    )
    np.testing.assert_equal([batched_fits[n] for n in configs], individual_fits)
