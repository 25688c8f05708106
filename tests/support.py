"""Test helpers for building small inputs and comparing results."""

import importlib
import importlib.util
import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from formcast.catalog import JOBS
from formcast.schemas import TABLE_SCHEMAS

START = datetime(2025, 8, 1)
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing columns are null."""
    fields = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_rows(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def match(player_id, match_seq, gameweek=None, **values):
    gameweek = match_seq + 1 if gameweek is None else gameweek
    return {
        "player_id": player_id,
        "match_seq": match_seq,
        "gameweek": gameweek,
        **values,
    }


def update(update_id, player_id, match_seq, hour=0, **values):
    """Build a live feed row."""
    timestamps = dict.fromkeys(
        ["updated_at", "received_at"], START + timedelta(hours=hour)
    )
    return match(player_id, match_seq, update_id=update_id, **timestamps, **values)


def response(fetch_id, entity_id, body, hour=0, status=200):
    """Build a row for any response log. A non-null, non-string body is serialized as JSON."""
    return {
        "fetch_id": fetch_id,
        "league_id": entity_id,
        "player_id": entity_id,
        "fetched_at": START + timedelta(hours=hour),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job_name):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


def assert_matches_sql(spark, job_name, data_dir, **options):
    assert_results_equal(
        JOBS[job_name](spark, data_dir, **options),
        run_sql(data_dir, get_reference_sql(job_name)),
    )


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, sorted by columns unaffected by rounding."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns or table.column_names)
    sort_columns = [
        field.name for field in table.schema if field.type in _ARROW_TYPES.values()
    ]
    if sort_columns:
        table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_results_equal(actual, expected, tolerance=1e-9):
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        r if isinstance(r, pa.Table) else r.toArrow() for r in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
