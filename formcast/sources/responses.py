"""Parsing, validation and quarantine of raw HTTP response logs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import schemas
from formcast.functions.json_text import is_well_formed, parse_strictly
from formcast.operators.keyed import join_lookup
from formcast.sources.folders import join_path
from formcast.sources.tables import read_table, write_table
from formcast.sources.workspace import ensure_min_partitions, staged

USABLE = "usable"
QUARANTINE = "quarantine"
_HTTP_OK = 200


@dataclass(frozen=True)
class ResponseLog:
    """The table name and expected document schema for one request type.

    ``required_array`` names the array field that a usable document must contain. It is None when
    the document itself is an array.
    """

    table: str
    schema: str
    required_array: str | None = None

    @property
    def subject(self) -> str:
        """The name of the key column that identifies the requested entity."""
        return schemas.RESPONSE_KEY_COLUMNS[self.table]


BOOTSTRAP_LOG = ResponseLog(
    "bootstrap_docs", schemas.BOOTSTRAP_DOCUMENT_SCHEMA, "elements"
)
SUMMARY_LOG = ResponseLog("summary_docs", schemas.SUMMARY_DOCUMENT_SCHEMA, "history")
SCHEDULE_LOG = ResponseLog("fixture_docs", schemas.SCHEDULE_DOCUMENT_SCHEMA)


def validate_responses(responses: DataFrame, log: ResponseLog) -> DataFrame:
    """Add the parsed ``document`` and a ``verdict`` holding ``usable`` or the rejection reason.

    ``body`` is set to null for usable responses: it dominates the log size and is no longer needed.
    """
    status = F.col("http_status")
    body = F.col("body")
    document = F.col("document")
    required_array = document[log.required_array] if log.required_array else document
    verdict = (
        F.when(status.isNull(), "no_answer")
        .when(status != _HTTP_OK, "http_error")
        .when(body.isNull() | (body == ""), "empty")
        .when(required_array.isNotNull(), USABLE)
        .when(is_well_formed(body), "wrong_shape")
        .otherwise("malformed")
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse the body again.
    parsed = F.explode_outer(
        F.when(status == _HTTP_OK, parse_strictly(body, log.schema))
    )
    return responses.withColumn("document", parsed).withColumns(
        {"verdict": verdict, "body": F.when(required_array.isNull(), body)}
    )


def usable(validated: DataFrame) -> DataFrame:
    """Return the usable responses with their key, ``fetch_id``, ``fetched_at`` and ``document``."""
    return validated.filter(F.col("verdict") == USABLE).drop(
        "http_status", "body", "verdict"
    )


def filter_unusable(validated: DataFrame) -> DataFrame:
    """Return the raw responses that failed validation, with the reason in ``verdict``."""
    return validated.filter(F.col("verdict") != USABLE).drop("document")


def parse_usable(responses: DataFrame, log: ResponseLog) -> DataFrame:
    """Parse responses and drop those that fail validation."""
    return usable(
        validate_responses(responses.filter(F.col("http_status") == _HTTP_OK), log)
    )


def read_validated(spark: SparkSession, data_dir: str, log: ResponseLog) -> DataFrame:
    """Read a log and return all responses with their validation results."""
    return validate_responses(
        ensure_min_partitions(read_table(spark, data_dir, log.table)), log
    )


def read_usable(spark: SparkSession, data_dir: str, log: ResponseLog) -> DataFrame:
    """Read a log and return only the usable responses."""
    return parse_usable(
        ensure_min_partitions(read_table(spark, data_dir, log.table)), log
    )


def read_usable_for_keys(keys: DataFrame, data_dir: str, log: ResponseLog) -> DataFrame:
    """Read the usable responses for the materialized ``keys``, filtering by key before parsing."""
    responses = read_table(keys.sparkSession, data_dir, log.table)
    key_columns = [log.subject]
    matched = join_lookup(
        responses, keys.select(key_columns), key_columns, "left_semi", keys.count()
    )
    return parse_usable(matched, log)


def quarantine(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write rejected records to a table under ``quarantine`` in the output folder."""
    return write_table(df, join_path(output_dir, QUARANTINE), table_name)


@contextmanager
def screened(
    spark: SparkSession, data_dir: str, log: ResponseLog, output_dir: str
) -> Iterator[DataFrame]:
    """Quarantine a log's unusable responses and yield the rest for use within a ``with`` block."""
    with staged(read_validated(spark, data_dir, log)) as validated:
        quarantine(filter_unusable(validated), output_dir, log.table)
        yield usable(validated)
