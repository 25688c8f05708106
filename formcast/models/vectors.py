"""Assemble features into a single column: an array for NumPy or a vector for MLlib."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.features import FEATURES
from formcast.schemas import MATCH_KEY
from formcast.sources.workspace import cached

# Training runs many short jobs, so its tasks should be neither too small nor too large.
_FEWEST_TASK_ROWS = 5_000
_MOST_TASK_ROWS = 5_000_000
# Rows that aren't packed into blocks take several times the memory.
_MAX_UNPACKED_ROWS = 1_000_000
# Rows transposed per chunk, sized so that a chunk stays in the CPU cache across features.
_TRANSPOSE_CHUNK_ROWS = 2_048


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Return the features in order as an array of doubles, with nulls replaced by 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(DOUBLE({name}), 0D)' for name in features)})"
    )


def float_array(features: Sequence[str] = FEATURES) -> Column:
    """Like ``feature_array``, but as float32, which is enough for trees and halves data transfer."""
    values = (f"coalesce(FLOAT(DOUBLE({name})), 0F)" for name in features)
    return F.expr(f"array({', '.join(values)})")


def to_columns(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert feature arrays to a float32 matrix with one row per feature. Runs inside a task."""
    columns = np.empty((len(arrays[0]), len(arrays)), np.float32)
    for start in range(0, len(arrays), _TRANSPOSE_CHUNK_ROWS):
        chunk = slice(start, start + _TRANSPOSE_CHUNK_ROWS)
        columns[:, chunk] = (
            pc.list_flatten(arrays[chunk]).to_numpy().reshape(-1, len(columns)).T
        )
    return columns


def with_vector(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a ``features`` column containing the feature array as an MLlib vector."""
    return rows.withColumn("features", array_to_vector(feature_array(features)))


def choose_task_count(
    spark: SparkSession,
    count: int,
    min_rows: int = _FEWEST_TASK_ROWS,
    packed: bool = False,
) -> int:
    """Return the number of tasks to use for ``count`` training rows.

    If it exceeds the core count, it is a multiple of it, so that tasks run in full waves.
    """
    cores = max(2, spark.sparkContext.defaultParallelism)
    waves = math.ceil(
        count / (cores * (_MOST_TASK_ROWS if packed else _MAX_UNPACKED_ROWS))
    )
    return cores * waves if waves > 1 else min(cores, count // min_rows + 2)


def repartition_for_training(rows: DataFrame, count: int) -> DataFrame:
    """Hash-partition ``count`` rows evenly by match key, with one partition per training task."""
    return rows.repartition(choose_task_count(rows.sparkSession, count), *MATCH_KEY)


@contextmanager
def training_set(
    rows: DataFrame, count: int, features: Sequence[str], label: str
) -> Iterator[DataFrame]:
    """Yield ``count`` rows as a cached MLlib training set, sorted so seeded fits are reproducible."""
    sorted_df = repartition_for_training(rows, count).sortWithinPartitions(*MATCH_KEY)
    examples = with_vector(sorted_df, features).selectExpr(
        "features", f"DOUBLE({label}) AS label"
    )
    with cached(examples):
        yield examples
