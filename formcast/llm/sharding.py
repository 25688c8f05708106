"""Range partitioning into equal-sized shards using histogram sort (Solomonik and Kale, 2010).

Each task counts the exact bytes between candidate boundaries (probes), and the counts are summed.
If no probe is close enough to a target split point, the bin containing it is subdivided and the
histogram is recomputed. This reads only keys and sizes. Once the boundaries are final, the rows are
shuffled once.

A shard may be far too large for one task, so the same search also splits the keys into ranges,
about one per shuffle partition. The row counts determine the first slot of each range.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.arrays import find_run_starts
from formcast.llm.rows import (
    NumberedTable,
    partition_count,
    scratch_tables,
    unused_column_name,
)
from formcast.llm.words import text_or_empty
from formcast.sources.folders import publishing

_PROBES_PER_CUT = 8
_MIN_PROBES = 1024
_PIECE_TOLERANCE = 0.25


class _Bin(NamedTuple):
    """A histogram bin summarising the keys between two adjacent probes."""

    least: bytes
    greatest: bytes
    n_bytes: int
    n_rows: int


class _Splitter(NamedTuple):
    """A range boundary, identified by the first key after the split."""

    key: bytes
    rows_before: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[Column] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the row's zero-based index in its shard.

    Shards and slots are ordered by the integer columns ``order_by``, nulls first. Ties, including
    duplicate rows, keep their storage order, as do all rows if ``order_by`` is empty. Rows with the
    same value in the leading column are split across shards only when needed for balance.

    ``size`` is the UTF-8 byte length of ``text`` plus 1 for a terminator, so null or empty text has
    size 1. Each boundary is within ``tolerance`` times the shard size of its target, or as close as
    row boundaries allow. Shards can therefore be empty if rows are few or very large.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance must not be negative.")
    spark = docs.sparkSession
    numbered = NumberedTable(docs)
    key = _sort_key([*order_by, F.col(numbered.number)])
    size = F.octet_length(text_or_empty("text")).cast("long") + 1
    with scratch_tables(spark) as materialize_fn:
        keys_df = materialize_fn(numbered.select(key=key, size=size).drop("row"))
        initial_bins = _compute_histogram(keys_df, [])
        shard_splitters = _find_splitters(keys_df, initial_bins, n_shards, tolerance)
        partition_splitters = _find_splitters(
            keys_df, initial_bins, partition_count(spark), _PIECE_TOLERANCE
        )
    sharded_df = _repartition_and_sort(
        numbered.rows,
        key,
        shard_splitters,
        sorted({*shard_splitters, *partition_splitters}),
    )
    return sharded_df.withColumn("size", size).drop(numbered.number)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Publish one ``shard=<n>`` Parquet directory per shard, with each file sorted by slot.

    For rows directly from ``assign_shards``, slot order continues across files by part number.
    """
    with publishing(sharded_df.sparkSession, output_dir) as staging_dir:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_dir)


def _sort_key(columns: Sequence[Column]) -> Column:
    """Encode ``columns`` as an order-preserving binary key with eight bytes per column."""
    min_long = F.lit(-(2**63))
    unsigned = (
        F.coalesce(column.cast("long"), min_long).bitwiseXOR(min_long)
        for column in columns
    )
    return F.unhex(F.concat(*(F.lpad(F.hex(value), 16, "0") for value in unsigned)))


def _find_splitters(
    keys_df: DataFrame, bins: list[_Bin], n_ranges: int, tolerance: float
) -> list[_Splitter]:
    """Refine ``bins`` until their edges split the keys into ``n_ranges`` of similar byte size."""
    bytes_per_range = sum(bin_.n_bytes for bin_ in bins) / n_ranges
    pending_targets = [bytes_per_range * i for i in range(1, n_ranges) if bins]
    splitters = []
    while pending_targets:
        bytes_before = list(accumulate((bin_.n_bytes for bin_ in bins), initial=0))
        rows_before = list(accumulate((bin_.n_rows for bin_ in bins), initial=0))
        bins_to_refine = {}
        for target in pending_targets:
            bin_idx = bisect_right(bytes_before, target) - 1
            error, edge = min(
                (abs(bytes_before[edge] - target), edge)
                for edge in (bin_idx, bin_idx + 1)
            )
            if error > tolerance * bytes_per_range and bins[bin_idx].n_rows > 1:
                bins_to_refine[target] = bins[bin_idx]
            elif edge < len(bins):
                splitters.append(_Splitter(bins[edge].least, rows_before[edge]))
        if pending_targets := list(bins_to_refine):
            bins = _compute_histogram(
                keys_df, _generate_probes(Counter(bins_to_refine.values()))
            )
    return sorted(splitters)


def _generate_probes(splits_per_bin: Counter[_Bin]) -> list[bytes]:
    """Return evenly spaced probe keys spanning each bin, in proportion to its number of splits."""
    probes_per_split = max(_PROBES_PER_CUT, _MIN_PROBES // splits_per_bin.total())
    probes = set()
    for bin_, n_splits in splits_per_bin.items():
        low, high = int.from_bytes(bin_.least), int.from_bytes(bin_.greatest) + 1
        n_steps = probes_per_split * n_splits
        probe_values = (
            low + (high - low) * step // n_steps for step in range(n_steps + 1)
        )
        probes.update(value.to_bytes(len(bin_.least)) for value in probe_values)
    return sorted(probes)


def _compute_histogram(keys_df: DataFrame, probes: list[bytes]) -> list[_Bin]:
    """Return the non-empty bins between ``probes``, in key order."""
    broadcast_probes = keys_df.sparkSession.sparkContext.broadcast(
        np.array(probes, "S")
    )

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("key")
            bin_ids = np.searchsorted(
                broadcast_probes.value, _to_byte_strings(batch["key"]), "right"
            )
            starts = find_run_starts(bin_ids)
            ends = np.append(starts[1:], len(batch))
            yield pa.record_batch(
                {
                    "bin": bin_ids[starts],
                    "least": batch["key"].take(starts),
                    "greatest": batch["key"].take(ends - 1),
                    "n_bytes": np.add.reduceat(batch["size"].to_numpy(), starts),
                    "n_rows": ends - starts,
                }
            )

    histogram_df = (
        keys_df.mapInArrow(
            compute_partial_histograms,
            "bin LONG, least BINARY, greatest BINARY, n_bytes LONG, n_rows LONG",
        )
        .groupBy("bin")
        .agg(F.min("least"), F.max("greatest"), F.sum("n_bytes"), F.sum("n_rows"))
        .drop("bin")
    )
    bins = sorted(
        _Bin(bytes(low), bytes(high), *sums)
        for low, high, *sums in histogram_df.collect()
    )
    broadcast_probes.destroy()
    return bins


def _repartition_and_sort(
    df: DataFrame,
    key: Column,
    shard_splitters: list[_Splitter],
    partition_splitters: list[_Splitter],
) -> DataFrame:
    """Shuffle each key range to its own partition, sort it, and assign ``shard`` and ``slot``."""
    partition_starts = np.array(
        [0, *(splitter.rows_before for splitter in partition_splitters)]
    )
    shard_starts = np.array(
        [0, *(splitter.rows_before for splitter in shard_splitters)]
    )
    shard_by_partition = np.searchsorted(shard_starts, partition_starts, "right") - 1
    broadcast_layout = df.sparkSession.sparkContext.broadcast(
        (
            np.array([splitter.key for splitter in partition_splitters], "S"),
            shard_by_partition.astype(np.int32),
            partition_starts - shard_starts[shard_by_partition],
        )
    )

    @F.arrow_udf("piece INT, shard INT, first_slot LONG")
    def assign_partitions(keys: pa.Array) -> pa.Array:
        boundaries, shard_ids, first_slots = broadcast_layout.value
        partition_ids = np.searchsorted(
            boundaries, _to_byte_strings(keys), "right"
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [partition_ids, shard_ids[partition_ids], first_slots[partition_ids]],
            ["piece", "shard", "first_slot"],
        )

    key_col, assignment_col, partition_col = (
        unused_column_name(df, name) for name in ("key", "home", "piece")
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return (
        df.withColumn(key_col, key)
        .withColumn(assignment_col, assign_partitions(key_col))
        .withColumn(partition_col, F.col(assignment_col).piece)
        .repartitionById(len(partition_starts), partition_col)
        .withColumns(
            {
                "shard": F.col(assignment_col).shard,
                "slot": F.col(assignment_col).first_slot + row_index,
            }
        )
        .drop(key_col, assignment_col, partition_col)
    )


def _to_byte_strings(keys: pa.Array) -> np.ndarray:
    return keys.to_numpy(zero_copy_only=False).astype("S")
