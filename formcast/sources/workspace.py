"""Helpers for keeping intermediate results on shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.sources.folders import join_path, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark limits files per task, so capping rows per file bounds rows per task at any compression.
_STAGED_FILE_ROWS = 20_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    Local sessions fall back to a temporary folder. On a cluster that folder would be local to each
    node, so a checkpoint directory must be configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="formcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return join_path(
        get_shared_folder(spark), "formcast", f"{prefix}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder on shared storage, deleted on exit."""
    return temporary_folder(
        spark, join_path(get_shared_folder(spark), "formcast"), prefix
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared folder."""
    return str(output_dir) if output_dir else new_folder_path(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so each consumer can prune columns.

    Spark writes wide numeric tables faster as ``orc``.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, "table")
    rows.write.save(path, file_format)
    return spark.read.load(path, file_format, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage large nested ``rows`` as temporary Parquet for the duration of a ``with`` block.

    Caching would store them uncompressed and read entire partitions without column pruning.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, "staged") as folder:
        path = join_path(folder, "rows")
        rows.write.option("maxRecordsPerFile", _STAGED_FILE_ROWS).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive parsing if it has too few partitions to use the cluster.

    Text compresses well, so a file too small to be split can still be expensive to parse. Large
    inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model metrics, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
