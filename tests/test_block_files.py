"""Training reads rows from executor-local files and produces the same model if those are lost."""

import os
from pathlib import Path

import numpy as np
import pytest

from formcast.models import boosting, passes
from formcast.models.block_files import BlockFiles
from formcast.models.boosting import BoostingConfig
from formcast.sources.workspace import CHECKPOINT_SETTING
from tests.test_boosting import assert_models_equal, fit, make_random_rows

STUMPS = BoostingConfig(trees=5, depth=1)


def list_training_folders(spark):
    local_dirs = spark.sparkContext.parallelize([0], 1).map(
        lambda _: os.environ["SPARK_LOCAL_DIRS"]
    )
    return {
        path
        for local_dir in local_dirs.first().split(",")
        for path in Path(local_dir).glob("formcast-fit-*")
    }


def doubled(block):
    return *block[:2], 2 * block[2]


@pytest.fixture
def files(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    return BlockFiles((np.arange(4), np.arange(4), value) for value in (1, 2, 3))


def test_training_passes_do_not_store_rows_in_spark_cache(spark, monkeypatch):
    get_storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo
    best_splits = boosting._best_splits
    initial_rdd_ids = {rdd.id() for rdd in get_storage_info()}
    initial_folders = list_training_folders(spark)
    cache_sizes = []

    def record_cache_size(*args):
        new_rdds = [
            rdd for rdd in get_storage_info() if rdd.id() not in initial_rdd_ids
        ]
        cache_sizes.append(sum(rdd.memSize() + rdd.diskSize() for rdd in new_rdds))
        return best_splits(*args)

    monkeypatch.setattr(boosting, "_best_splits", record_cache_size)
    fit(spark.createDataFrame(make_random_rows(30_000)), STUMPS)
    assert max(cache_sizes) < 30_000
    assert list_training_folders(spark) == initial_folders


@pytest.mark.parametrize("lost_after", [0, 1, 2])
def test_model_is_unchanged_after_block_file_and_cache_loss(
    spark, monkeypatch, caplog, lost_after
):
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    train_df = spark.createDataFrame(make_random_rows(300))
    jsc = spark.sparkContext._jsc
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    initial_folders = list_training_folders(spark)
    initial_rdd_ids = set(jsc.getPersistentRDDs())
    initial_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    expected_model = fit(train_df, STUMPS)
    best_splits = boosting._best_splits
    call_counter = iter(range(STUMPS.trees))

    def inject_data_loss(*args):
        if (call_index := next(call_counter)) == lost_after:
            next(
                min(list_training_folders(spark) - initial_folders).glob("*/0-draws")
            ).unlink()
        elif call_index == lost_after + 1:
            for rdd_id in set(jsc.getPersistentRDDs()) - initial_rdd_ids:
                jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return best_splits(*args)

    monkeypatch.setattr(boosting, "_best_splits", inject_data_loss)
    assert_models_equal(fit(train_df, STUMPS), expected_model)
    assert [record.name for record in caplog.records].count(passes.log.name) == 1
    assert (
        list_training_folders(spark) == initial_folders
        and set(jsc.getPersistentRDDs()) <= initial_rdd_ids
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) <= initial_checkpoints


def test_retried_task_applies_update_exactly_once(files):
    next(files.read(0, [doubled]))
    for _ in range(2):
        assert [block[2] for block in files.read(0, [doubled])] == [2, 4, 6]
    assert [block[2] for block in files.read(1, [doubled, doubled])] == [8, 16, 24]


def test_only_changed_files_are_rewritten(files, tmp_path):
    def get_inodes():
        return {path.name: path.stat().st_ino for path in tmp_path.glob("*/*/*")}

    initial_inodes = get_inodes()
    list(files.read(0, [doubled]))
    rewritten = dict(get_inodes().items() - initial_inodes.items())
    assert sorted(rewritten) == ["0-models", "1-models", "2-models"]
    assert [path.name for path in tmp_path.glob("*/*")] == ["1"]
    files.remove()
    assert not list(tmp_path.iterdir())
