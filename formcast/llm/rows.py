"""Row numbering, join and temporary table helpers for processing narrow rows without their text."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formcast.sources.folders import join_path
from formcast.sources.workspace import (
    materialize,
    scratch_folder,
    create_small_dataframe,
)

BROADCAST_BYTES_SETTING = "spark.formcast.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_PARTITIONS_PER_FILE = 16

MaterializeFn = Callable[[DataFrame], DataFrame]


class NumberedTable:
    """A table with zero-based row numbers in storage order: by file name, then by row index.

    IDs may be null or duplicated, so operators identify rows by row number instead. The number is
    stable across reads and task assignments. Full scans of Parquet files are numbered without a
    rewrite; any other DataFrame is first materialized to the shared folder.
    """

    def __init__(self, table: DataFrame):
        files = _list_files_if_full_scan(table)
        if files is None:
            table = materialize(table)
            files = _list_files_if_full_scan(table) or []
        self.spark = table.sparkSession
        self.number = unused_column_name(table, "row")
        file_col = unused_column_name(table, "file")
        offset_col = unused_column_name(table, "first")
        file_offsets = zip(
            (f.file for f in files), accumulate((f.n_rows for f in files), initial=0)
        )
        offsets_df = create_small_dataframe(
            self.spark, list(file_offsets), f"{file_col} BIGINT, {offset_col} BIGINT"
        )
        metadata = table.metadataColumn("_metadata")
        indexed_df = table.withColumns(
            {file_col: F.xxhash64(metadata.file_path), self.number: metadata.row_index}
        )
        self.rows = (
            lookup(
                indexed_df,
                offsets_df,
                file_col,
                spread=self.number,
                table_rows=len(files),
            )
            .withColumn(self.number, F.col(self.number) + F.col(offset_col))
            .drop(file_col, offset_col)
        )

    def select(self, **columns: Column) -> DataFrame:
        """Select the row number, aliased as ``row``, and the given columns."""
        aliased_cols = (column.alias(name) for name, column in columns.items())
        return self.rows.select(F.col(self.number).alias("row"), *aliased_cols)

    def attach(
        self, results_df: DataFrame, how: str = "left", join: Callable = DataFrame.join
    ) -> DataFrame:
        """Join ``results_df`` back to the table on ``row``.

        If the results are materialized and cover only some rows, passing ``lookup`` as ``join``
        may avoid shuffling the text.
        """
        rows = self.rows.drop(*(name for name in results_df.columns if name != "row"))
        results_df = results_df.withColumnRenamed("row", self.number)
        return join(rows, results_df, self.number, how).drop(self.number)


def _list_files_if_full_scan(table: DataFrame) -> list[Row] | None:
    """Return a row per Parquet input file, or None unless ``table`` has each of their rows once."""
    if not table.inputFiles():
        return None
    try:
        metadata = table.metadataColumn("_metadata")
        positions_df = table.select(
            metadata.file_path.alias("path"), metadata.row_index.alias("place")
        )
    except AnalysisException:
        return None
    n_rows = F.count("*")
    is_full_scan = (F.max("place") == n_rows - 1) & (
        2 * F.sum("place") == n_rows * (n_rows - 1)
    )
    files = (
        positions_df.groupBy("path")
        .agg(
            F.xxhash64("path").alias("file"),
            n_rows.alias("n_rows"),
            is_full_scan.alias("is_whole"),
        )
        .collect()
    )
    if not all(file.is_whole for file in files):
        return None
    # Sort by path length first so that part-100000 comes after part-99999.
    return sorted(files, key=lambda file: (len(file.path), file.path))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread: str | None = None,
    table_rows: int | None = None,
    extra_bytes: int = 0,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table, broadcasting the table if it is small.

    Otherwise both sides are shuffled. If the join key may be skewed in ``rows``, pass ``spread`` to
    use ``salted_join``. The size estimate counts ``table`` unless ``table_rows`` is given.
    ``extra_bytes`` is the average size of the string and array data in a row of ``table``.
    """
    spark = rows.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    row_bytes = _ROW_OVERHEAD_BYTES + 8 * len(table.columns) + extra_bytes
    if (
        table.count() if table_rows is None else table_rows
    ) * row_bytes <= broadcast_bytes(spark):
        return rows.join(F.broadcast(table), join_keys, how)
    return (
        salted_join(rows, table, join_keys, spread, how)
        if spread
        else rows.join(table, join_keys, how)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join with a salt hashed from the ``spread`` column to split skewed keys across partitions.

    Each row of ``table`` is replicated only for the salts its key uses. ``rows`` is read twice.
    """
    salt_col = unused_column_name(rows, "salt")
    n_salts = partition_count(rows.sparkSession)
    salted_df = rows.withColumn(salt_col, F.pmod(F.xxhash64(spread), F.lit(n_salts)))
    replicated_df = (
        salted_df.select(*join_keys, salt_col).distinct().join(table, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in the shared folder until the context exits."""
    with scratch_folder(spark, "tables") as temp_dir:
        paths = []

        def materialize_temp(rows: DataFrame) -> DataFrame:
            paths.append(join_path(temp_dir, str(len(paths))))
            rows.write.parquet(paths[-1])
            return spark.read.schema(rows.schema).parquet(paths[-1])

        yield materialize_temp


def with_file_compaction(materialize_fn: MaterializeFn) -> MaterializeFn:
    """Wrap ``materialize_fn`` to avoid small files when narrow rows use partitions sized for text."""

    def materialize_compacted(rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        n_files = partition_count(spark) // _PARTITIONS_PER_FILE
        return materialize_fn(
            rows.repartition(max(n_files, spark.sparkContext.defaultParallelism))
        )

    return materialize_compacted


def unused_column_name(table: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``table``."""
    existing_names = {column.lower() for column in table.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(table: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    struct_col = unused_column_name(table, "fields")
    table = table.withColumn(struct_col, struct)
    fields = table.schema[struct_col].dataType.names
    return table.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def null_safe_key(column: Column | str) -> Column:
    """Build a string join key under which nulls match each other."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))
