"""Read and write CSV folders with a header in every file and lossless string round trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast import schemas
from formcast.operators.keyed import join_lookup
from formcast.operators.timeline import Timeline
from formcast.sources.folders import join_path, publishing
from formcast.sources.workspace import checkpoint

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null unless nullValue is set to something else.
_NULL_SENTINEL = "\uffff<null>\uffff"
# Multiline CSV files aren't splittable across tasks, so limit the rows per file.
_MAX_ROWS_PER_FILE = 5_000_000


def csv_path(folder: str, table_name: str) -> str:
    """Return the CSV path for ``table_name`` under ``folder``."""
    return join_path(folder, f"{table_name}.csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``. Sorted rows stay sorted when read in filename order."""
    with publishing(df.sparkSession, path) as staging:
        df.write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_MAX_ROWS_PER_FILE
        ).csv(staging)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder, failing on any header or value that doesn't match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.options(mode="FAILFAST", enforceSchema=False).csv(path)


def read_csv_with_row_numbers(
    spark: SparkSession, path: str, schema: str, output_col: str
) -> DataFrame:
    """Like ``read_csv``, but add a 1-based row number across all files in filename order.

    Each file is read by one task, so its rows have consecutive IDs and need no sort. The window
    processes only one row per file.
    """
    df = checkpoint(_with_source_position(read_csv(spark, path, schema)))
    file_stats = df.groupBy("_file").agg(
        F.max("_row").alias("last_row"), F.count("*").alias("size")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_file"))
    offsets = file_stats.select(
        "_file", (cumulative_count - F.col("last_row")).alias("_offset")
    )
    return join_lookup(df, offsets, "_file", "inner").selectExpr(
        f"_row + _offset AS {output_col}", "* EXCEPT (_file, _row, _offset)"
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a match history CSV exported by formcast or an external tool.

    External exports have no ``match_seq``, so each player's rows are numbered in file order. They
    may also format integers as ``3.0``, as pandas does in a column with missing values.
    """
    if "match_seq" in spark.read.options(**_CSV_OPTIONS).csv(path).columns:
        return read_csv(spark, path, schemas.HISTORY_SCHEMA)
    raw = read_csv(
        spark, path, ", ".join(f"{name} STRING" for name in schemas.EXPORT_TYPES)
    )
    cast_exprs = {
        name: F.regexp_replace(name, r"\.0$", "").cast(data_type)
        for name, data_type in schemas.EXPORT_TYPES.items()
        if data_type != "STRING"
    }
    parsed = checkpoint(_with_source_position(raw).withColumns(cast_exprs))
    numbered = (
        Timeline.of_rows(parsed, ["_file", "_row"]).to_date({"_lines": F.lit(1)}).rows
    )
    return numbered.selectExpr(*schemas.EXPORT_TYPES, "_lines - 1 AS match_seq")


def _with_source_position(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _row"
    )
