"""Global row numbers and ranks, computed without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.sources.workspace import checkpoint

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33
# Spark pads part-file numbers to five digits, so file names sort out of order beyond this count.
MAX_RANGE_PARTITIONS = 100_000


def range_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df``, capping the range partition count so that file name order matches row order."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        max(int(initial_partitions or 0), int(conf.get("spark.sql.shuffle.partitions")))
        <= MAX_RANGE_PARTITIONS
    ):
        return df.orderBy(*order)
    return df.repartitionByRange(MAX_RANGE_PARTITIONS, *order).sortWithinPartitions(
        *order
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    partition_id_col: str | None = None,
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers starting at 1. The result stays sorted.

    The sort range-partitions the data, so a row's number is its position in its partition plus the
    sizes of all preceding partitions. Only the partition sizes are collected to the driver.
    If ``partition_id_col`` is given, the row's partition ID is added under that name.
    """
    sorted_df = checkpoint(
        range_sort(df, order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    columns = {output_col: partition_offset + F.col("_id") % (1 << _ROW_BITS)}
    if partition_id_col:
        columns[partition_id_col] = partition_id
    return sorted_df.withColumns(columns).drop("_id")


def value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a frequency table with one row per group and distinct value.

    ``n_equal`` is the frequency, ``n_up_to`` the cumulative frequency and ``n_in_group`` the group
    size. These give exact ranks, percentiles and medians. Points and minutes are small integers,
    so cardinality is low regardless of group size, and the window only processes distinct values.
    ``extra_aggs`` are additional aggregates per group and value.
    """
    group_window = Window.partitionBy(*group_cols)
    counts = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("n_equal"), *extra_aggs
    )
    return counts.withColumns(
        {
            "n_up_to": F.sum("n_equal").over(group_window.orderBy(value_col)),
            "n_in_group": F.sum("n_equal").over(group_window),
        }
    )


def nth_smallest(value_col: str, n: Column) -> Column:
    """Aggregate a value distribution to the smallest value with cumulative frequency >= ``n``."""
    return F.min(F.when(F.col("n_up_to") >= n, F.col(value_col)))
