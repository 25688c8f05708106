"""Readers that load JSON files into the response log schema.

Each file is treated as a successful response, with its modification time as the fetch time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_files(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Read one document per file from partition folders such as ``player_id=7``.

    For unpartitioned files, the ``subject`` key column defaults to 0, which suits a single league.
    """
    files = spark.read.text(path, wholetext=True)
    return _as_responses(
        files, subject, F.col(subject) if subject in files.columns else F.lit(0)
    )


def read_json_lines(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Read one document per line, keyed by its ``subject`` field. This avoids a file per player."""
    lines = spark.read.text(path).filter("value != ''")
    return _as_responses(lines, subject, F.get_json_object("value", f"$.{subject}"))


def _as_responses(documents: DataFrame, subject: str, key_expr: Column) -> DataFrame:
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    parsed_key = key_expr.try_cast("bigint")
    return documents.select(
        F.xxhash64("_metadata.file_path", "value").alias("fetch_id"),
        parsed_key.alias(subject),
        F.timestamp_add("MICROSECOND", modified_micros, epoch).alias("fetched_at"),
        F.when(parsed_key.isNotNull(), 200).alias("http_status"),
        F.col("value").alias("body"),
    )
