"""Table I/O for a data folder. A table is usually the file or folder ``<name>.parquet``.

The history may also be stored as ``match_history.csv``, and response logs as ``<name>.json`` or
``<name>.jsonl``. The history and players tables may be versioned merge targets at ``<name>``.
If a table exists in several formats, the most recently written one is used.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formcast.schemas import MATCH_KEY, RESPONSE_KEY_COLUMNS, TABLE_SCHEMAS
from formcast.sources.csv_files import read_history_csv
from formcast.sources.folders import (
    join_path,
    exists,
    publishing,
    get_modification_time,
)
from formcast.sources.json_files import read_json_files, read_json_lines
from formcast.sources.stored import VersionedTable

log = logging.getLogger(__name__)

HISTORY_TABLE = "match_history"
MERGED, PARQUET = "merged", "parquet"
_JSON_READERS = {"json": read_json_files, "jsonl": read_json_lines}
_MERGE_KEYS = {HISTORY_TABLE: MATCH_KEY, "players": ("id",)}


def table_path(folder: str, name: str, fmt: str = PARQUET) -> str:
    """Return the path of table ``name`` in ``folder`` for the given format."""
    return join_path(folder, name if fmt == MERGED else f"{name}.{fmt}")


def get_merge_target(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Return the versioned history or players table that updates are merged into."""
    return VersionedTable(
        spark, table_path(folder, name, MERGED), TABLE_SCHEMAS[name], _MERGE_KEYS[name]
    )


def get_latest_format(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the table's most recently written format, or None if it is not in ``folder``."""
    other_formats = (
        ["csv"]
        if name == HISTORY_TABLE
        else _JSON_READERS if name in RESPONSE_KEY_COLUMNS else []
    )
    paths = {fmt: table_path(folder, name, fmt) for fmt in (PARQUET, *other_formats)}
    existing = {fmt: path for fmt, path in paths.items() if exists(spark, path)}
    if name in _MERGE_KEYS and (
        latest_path := get_merge_target(spark, folder, name).newest_path()
    ):
        existing = {MERGED: latest_path, **existing}
    if len(existing) < 2:
        return next(iter(existing), None)
    fmt = max(existing, key=lambda fmt: get_modification_time(spark, existing[fmt]))
    log.info(
        "%s has %s as %s; the %s form is the newest",
        folder,
        name,
        " and ".join(existing),
        fmt,
    )
    return fmt


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's declared columns from its most recently written format."""
    fmt = get_latest_format(spark, data_dir, name)
    df = read_table_in_format(spark, data_dir, name, fmt)
    if name == HISTORY_TABLE and fmt != PARQUET:
        # Crawled matches may have a null gameweek, so they can't be ordered in a player's history.
        return df.dropna(subset=["gameweek"])
    return df


def read_table_in_format(
    spark: SparkSession, data_dir: str, name: str, fmt: str | None
) -> DataFrame:
    """Read all rows of a table in the given format."""
    if fmt is None:
        raise FileNotFoundError(f"{data_dir} has no table {name}.")
    path = table_path(data_dir, name, fmt)
    if fmt == MERGED:
        return get_merge_target(spark, data_dir, name).read()
    if fmt == PARQUET:
        return select_declared_columns(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(path), name
        )
    if name == HISTORY_TABLE:
        return read_history_csv(spark, path)
    return _JSON_READERS[fmt](spark, path, RESPONSE_KEY_COLUMNS[name])


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the schema's columns in order, as partition discovery can reorder or add columns."""
    return df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match history, which has one row per player and match."""
    return read_table(spark, data_dir, HISTORY_TABLE)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    path = table_path(folder, name)
    with publishing(spark, path) as staging:
        df.write.parquet(staging)
    return spark.read.schema(df.schema).parquet(path)
