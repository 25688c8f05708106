"""Skew-tolerant joins and per-key selections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

SLICE_ROWS_SETTING = "spark.formcast.sliceRows"
BROADCAST_ROWS_SETTING = "spark.formcast.broadcastRows"
_DEFAULT_SLICE_ROWS = 5_000
_DEFAULT_BROADCAST_ROWS = 500_000


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in one window partition."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key but any number of keys.

    The lookup is broadcast if its row count, ``table_rows``, is given and within the broadcast
    threshold, which assumes numeric columns. Otherwise adaptive query execution (AQE) measures
    it and, if it is large, splits skewed partitions. AQE can only split them if both sides come
    directly from a shuffle, which an aggregate on the join key would not. The rebalance hint
    guarantees that shuffle for the lookup.
    """
    should_broadcast = table_rows is not None and table_rows <= _get_broadcast_rows(
        facts.sparkSession
    )
    join_keys = [on] if isinstance(on, str) else list(on)
    return facts.join(
        lookup.hint("broadcast" if should_broadcast else "rebalance"), join_keys, how
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys``, joining on all columns of ``keys``."""
    return join_lookup(df, keys.distinct(), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``, joining on all columns of ``keys``."""
    return join_lookup(df, keys.distinct(), keys.columns, "left_anti")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return ``df`` unchanged.

    Use before a join that would discard the unmatched rows anyway, to avoid shuffling a large
    table for a small change.
    """
    n_keys = keys.count()
    if n_keys > _get_broadcast_rows(df.sparkSession):
        return df
    return join_lookup(df, keys, keys.columns, "left_semi", n_keys)


def of_players(df: DataFrame, players: DataFrame) -> DataFrame:
    """Filter ``df`` to the ``player_id`` values in ``players`` and rebalance the result.

    Without the rebalance, a downstream per-player step would reuse the join's partitioning. Spark
    could then not split a skewed partition, and one task would get all of that player's rows.
    """
    return semi_join(df, players.select("player_id")).hint("rebalance")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task shuffles only one row per key."""
    return top_n_per_group(
        df, key_cols, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups are not shuffled in
    full. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by
    default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def find_skewed_keys(
    df: DataFrame, key_col: str, max_rows: int | None = None
) -> DataFrame:
    """Return the values of ``key_col`` that have too many rows for one window partition."""
    max_rows = max_rows or get_slice_rows(df.sparkSession)
    return df.groupBy(key_col).count().filter(F.col("count") > max_rows).select(key_col)


def repartition_and_group(df: DataFrame, key_col: str) -> GroupedData:
    """Repartition and group ``df`` for work that is compute-heavy relative to its input size.

    The partition count is fixed to stop AQE coalescing small partitions into a few slow tasks.
    """
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, key_col).groupBy(key_col)


def _get_broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))
