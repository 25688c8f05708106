"""Helpers for reading tables as streams and writing streams to versioned tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from formcast.schemas import TABLE_SCHEMAS, to_ddl
from formcast.sources.folders import join_path, is_file
from formcast.sources.stored import VersionedTable
from formcast.sources.tables import (
    PARQUET,
    get_latest_format,
    table_path,
    select_declared_columns,
)
from formcast.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and the trigger interval (``availableNow`` if unset)."""

    files_per_batch: int = 1_000
    every: str | None = None


class StreamJob:
    """A streaming job with an input directory and its own folder for its checkpoint and tables."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = join_path(resolve_output_folder(spark, output_dir), name)
        self.pace = pace

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream with its declared columns. Each new file appends rows.

        The table may be a single file, a directory of files or a partitioned directory. Raises
        ``FileNotFoundError`` if it is missing or its latest version is in another format.
        """
        path = table_path(self.data_dir, name)
        table_format = get_latest_format(self.spark, self.data_dir, name)
        if table_format != PARQUET:
            format_hint = (
                f", and a stream can't follow {name}.{table_format}"
                if table_format
                else ""
            )
            raise FileNotFoundError(
                f"{self.data_dir} has no current {name}.parquet{format_hint}."
            )
        if is_file(self.spark, path):
            # The file source treats a plain path as a directory, but a glob can match a file.
            path = join_path(self.data_dir, f"{{{name}.parquet}}")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        stream_df = reader.option(
            "maxFilesPerTrigger", self.pace.files_per_batch
        ).parquet(path)
        return select_declared_columns(stream_df, name)

    def table(self, name: str, schema: str, *key_columns: str) -> VersionedTable:
        """Return a versioned table in this job's output folder."""
        return VersionedTable(
            self.spark, join_path(self.folder, name), schema, key_columns
        )

    def run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` with each micro-batch of new or updated rows and its batch ID.

        After a restart the last batch may be replayed with the same ID. To be idempotent,
        ``write_batch`` must use that ID as the version it writes and read only earlier versions.
        """
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start(checkpointLocation=join_path(self.folder, "checkpoint"))
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep(self, aggregate_df: DataFrame, name: str, *key_columns: str) -> DataFrame:
        """Upsert a streaming aggregate into a table and return the table's current rows."""
        table = self.table(name, to_ddl(dict(aggregate_df.dtypes)), *key_columns)
        self.run(aggregate_df, table.upsert)
        return table.read()


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on ``id_column`` across micro-batches, keeping the first row to arrive.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, so each Arrow batch is
    deduplicated locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )
