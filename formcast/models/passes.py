"""Training data stored as blocks on the executors, and aggregation passes over those blocks."""

import gc
import io
import logging
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import batched
from types import FunctionType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from formcast.models.block_files import BlockFiles, BlockTransform, changed_by
from formcast.models.blocks import Block, build_block
from formcast.models.vectors import choose_task_count, to_columns
from formcast.sources.folders import delete_checkpoint
from formcast.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

# Arrow batches per block (about 320,000 rows), which keeps memory usage per pass low.
_BLOCK_BATCHES = 32
# Above this many tasks, results are partially aggregated on the executors first.
_FAN_IN = 32
# Reapplying up to this many transforms in every pass is cheaper than re-caching the blocks.
_CHANGES_PER_UPDATE = 8
_UPDATES_PER_CHECKPOINT = 7
# Minimum rows per task for a single model. Below this, task startup costs more than the work.
_FEWEST_TASK_ROWS = 50_000
# Any other storage level would make Spark decompress every block in every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Upper bound on the size of the working arrays that a pass needs for one block.
_WORKING_BYTES = 30 * 2**20
# GC freeze threshold: more objects than a task creates, but fewer than a worker's modules hold.
_MOST_TRACKED_OBJECTS = 10_000


def to_block(rows: pa.Table) -> Block:
    """Convert the ``values``, ``draw`` and ``labels`` columns to a block. Runs inside a task."""
    labels = pc.list_flatten(rows["labels"]).to_numpy().reshape(len(rows), -1)
    return build_block(
        to_columns(rows["values"]), rows["draw"].to_numpy(), dict(enumerate(labels.T))
    )


class ClusterRows:
    """A distributed training set of ``count`` rows, shuffled once into evenly sized partitions.

    ``examples`` has the columns ``values``, ``draw`` and ``labels``. ``labels`` holds one label per
    model, which is null if that model doesn't train on the row.

    Passes run on an RDD because a fit makes hundreds of them, and query planning would often take
    longer than the pass itself. Spark caches only each partition's file locations, so data locality
    schedules its tasks on the executor that has the files. If a task can't read them, training
    falls back to blocks in Spark's cache.
    """

    def __init__(self, examples: DataFrame, count: int, n_models: int):
        self._spark = examples.sparkSession
        get_shared_folder(self._spark)
        n_tasks = choose_task_count(
            self._spark, count, _FEWEST_TASK_ROWS // n_models, packed=True
        )
        self._spread = examples.repartition(n_tasks, "draw")
        self._files = self._spread.mapInArrow(
            _pack_to_files, "files BINARY"
        ).rdd.persist(_STORAGE)
        # Truncate the lineage, or the query plan would be shipped with every task of every pass.
        self._files.checkpoint()
        self._changes, self._version = [], 0
        self._places, self._cached = None, None
        self._code = cache(cloudpickle.dumps)
        self._depth = max(math.ceil(math.log(n_tasks, _FAN_IN)), 1)

    def total(
        self,
        measure: Callable[[Block], dict[int, Any]],
        combine: Callable = operator.add,
    ) -> dict[int, Any]:
        """Apply ``measure`` to every block and combine the results per model, in a single pass."""
        if self._cached is None:
            if (result := self._total_of_files(measure, combine)) is not None:
                return result
            log.warning(
                "A task could not reach its training rows. The fit goes on more slowly."
            )
            self._release_files()
            self._cached = _CachedRows(self._spread, self._depth)
            self._cached.update(partial(changed_by, self._changes))
        return self._cached.total(measure, combine)

    def update(self, transform: BlockTransform) -> None:
        """Queue a transform to be applied to every block during the next pass."""
        if self._cached is None:
            self._changes.append(transform)
        else:
            self._cached.update(transform)

    def close(self) -> None:
        """Unpersist cached data and delete this training set's files and checkpoints."""
        self._release_files()
        if self._cached is not None:
            self._cached.close()

    def _total_of_files(
        self, measure: Callable, combine: Callable
    ) -> dict[int, Any] | None:
        self._places = self._places or [
            bytes(row.files) for row in self._files.collect()
        ]
        changes = self._changes[self._version :]
        merge = partial(_merge_results, combine)
        task = partial(
            _aggregate_block_files, self._places, self._version, changes, measure, merge
        )
        totals = self._files.mapPartitionsWithIndex(_serialize_task(task, self._code))
        if self._depth > 1:
            result = totals.treeReduce(merge, self._depth)
        else:
            result = reduce(merge, totals.collect())
        self._version += len(changes)
        return result

    def _release_files(self) -> None:
        files, self._files = self._files, None
        if files is not None:
            if files.isCheckpointed():
                files.foreach(lambda row: pickle.loads(row.files).remove())
            delete_checkpoint(self._spark, files.unpersist())


class _CachedRows:
    """Cached blocks that any executor can fetch, recomputed from the last checkpoint if lost."""

    def __init__(self, spread: DataFrame, depth: int):
        self._spark = spread.sparkSession
        self._depth = depth
        serialized_rdd = spread.mapInArrow(_serialize_blocks, "block BINARY").rdd
        self._cached = []
        self._blocks = serialized_rdd.map(lambda row: pickle.loads(row.block))
        self._checkpointed = []
        self._updates, self._waiting = 0, []

    def total(self, measure: Callable, combine: Callable) -> dict[int, Any]:
        """Apply ``measure`` to every block and combine the results per model, in a single pass."""
        pending_transforms = self._waiting

        def measure_block(block: Block) -> dict[int, Any]:
            _prepare_worker()
            return measure(changed_by(pending_transforms, block))

        return self._blocks.map(measure_block).treeReduce(
            partial(_merge_results, combine), self._depth
        )

    def update(self, transform: BlockTransform) -> None:
        """Queue a transform to be applied to every block during the next pass."""
        self._waiting.append(transform)
        # Always cache the first two updates: the initial blocks and the binned blocks.
        if self._updates >= 2 and len(self._waiting) < _CHANGES_PER_UPDATE:
            return
        transform, self._waiting = partial(changed_by, self._waiting), []
        self._release(keep=1)
        transformed_rdd = self._blocks.mapPartitions(
            lambda blocks: _buffer_blocks(map(transform, blocks))
        )
        self._blocks = transformed_rdd.persist(_STORAGE)
        self._cached.append(self._blocks)
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
            self._checkpointed.append(self._blocks)
        self._updates += 1

    def close(self) -> None:
        """Unpersist the cached blocks and delete their checkpoints."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            delete_checkpoint(self._spark, self._checkpointed.pop(0))


class TaskRows:
    """A single-block training set, small enough to train on within one task."""

    def __init__(self, block: Block):
        self._block = block

    def total(
        self,
        measure: Callable[[Block], dict[int, Any]],
        combine: Callable = operator.add,
    ) -> dict[int, Any]:
        """Apply ``measure`` to the block."""
        return measure(self._block)

    def update(self, transform: BlockTransform) -> None:
        """Replace the block with the result of ``transform``."""
        self._block = transform(self._block)


def _merge_results(
    combine: Callable, left: dict | None, right: dict | None
) -> dict | None:
    if left is None or right is None:
        return None
    return (
        left
        | right
        | {key: combine(left[key], right[key]) for key in left.keys() & right}
    )


def _aggregate_block_files(
    places: Sequence[bytes],
    version: int,
    changes: Sequence[BlockTransform],
    measure: Callable,
    combined: Callable,
    partition: int,
    rows: Iterator[Row],
) -> list[dict[int, Any] | None]:
    """Aggregate one partition's blocks. The result is None if its files can't be read.

    Over TCP, a task's input arrives about 40 ms after its function. To avoid that wait, the file
    locations are shipped with the function, and the input row, which only provides data locality,
    is read last.
    """
    _prepare_worker()
    blocks = pickle.loads(places[partition]).read(version, changes)
    try:
        total = reduce(combined, map(measure, blocks), {})
    except OSError:
        total = None
    # Drain the iterator: Spark doesn't reuse a worker that leaves input unread.
    list(rows)
    return [total]


def _serialize_task(task: Callable, code: Callable[[Any], bytes]) -> Callable:
    """Wrap a pre-pickled ``task``, using ``code`` to pickle this package's functions and classes.

    These are serialized by value, so pickling them again each time would slow down every pass.
    """

    class TaskPickler(cloudpickle.Pickler):
        def reducer_override(self, obj: Any) -> Any:
            if isinstance(obj, FunctionType | type) and obj.__module__.startswith(
                __package__
            ):
                return pickle.loads, (code(obj),)
            return super().reducer_override(obj)

    TaskPickler(buffer := io.BytesIO()).dump(task)
    pickled = buffer.getvalue()
    return lambda *args: pickle.loads(pickled)(*args)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        to_block(pa.Table.from_batches(chunk))
        for chunk in batched(batches, _BLOCK_BATCHES)
    )


def _pack_to_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"files": [cloudpickle.dumps(BlockFiles(_to_blocks(batches)))]}
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _buffer_blocks(_to_blocks(batches)):
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _buffer_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Buffer a task's blocks until all its input is read. ``choose_task_count`` bounds their size.

    A task that writes megabytes of output while megabytes of input are still unread fills the TCP
    buffers in both directions, which can deadlock the connection.
    """
    return iter(list(blocks))


def _prepare_worker() -> None:
    # Workers run GC after every task, and traversing pandas' objects can take longer than a pass.
    # Counting frozen objects would traverse them too, so count the unfrozen ones instead.
    if len(gc.get_objects()) > _MOST_TRACKED_OBJECTS:
        gc.freeze()
    # Freeing an array this large makes the allocator retain smaller arrays' memory for reuse.
    np.empty(_WORKING_BYTES, np.uint8)
