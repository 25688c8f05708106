"""Shared helpers for processing text batches as flat NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Bytes of text a task processes at a time. The arrays use about 30x the memory of the text.
BLOCK_BYTES = 2 * 2**20
_MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# SplitMix64 multipliers and increment.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def extend(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more element."""
    return mix64(hashes * _GOLDEN_RATIO + next_values)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ASCII-lowercased words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return vocab_hashes[words.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    sums[lengths > 0] = np.add.reduceat(values, starts, dtype=sums.dtype)
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``limit`` without their last element."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``BLOCK_BYTES`` each, without splitting any text."""
    return spans(pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``BLOCK_BYTES`` in the ``text`` column."""
    return (
        batch[span] for batch in batches for span in iter_text_slices(batch["text"])
    )


@contextmanager
def block_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Spark's Arrow batch size to about ``BLOCK_BYTES``.

    Batches can reach 64 MB by default, and several copies of each are held off-heap.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_SETTING)
    spark.conf.set(_MAX_BATCH_BYTES_SETTING, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_SETTING, previous_limit)
