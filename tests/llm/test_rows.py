"""Tests for row numbering, lookup joins, scratch tables and connected components."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formcast.llm.components import connected_components
from formcast.llm.jobs import read
from formcast.llm.rows import NumberedTable, lookup, scratch_tables
from tests.llm.corpus import NO_BROADCAST_CONF, write_corpus
from tests.support import configured, get_executed_plan, collect_sorted_rows


@pytest.fixture
def stored(spark, tmp_path):
    return read(
        spark,
        write_corpus(tmp_path, 12, numbers=pa.table({"n": range(100)})),
        "numbers",
    )


def test_stored_rows_are_numbered_in_file_order_without_copying(stored, either_join):
    numbered = NumberedTable(stored)
    assert collect_sorted_rows(numbered.select(n=F.col("n"))) == [
        (n, n) for n in range(100)
    ]
    assert set(stored.inputFiles()) == set(numbered.rows.inputFiles())


@pytest.mark.parametrize(
    "derive",
    [
        lambda df: df.filter("n % 3 = 0"),
        lambda df: df.withColumn("copy", F.explode(F.lit([1, 2]))),
        lambda df: df.union(df),
        lambda df: df.groupBy("n").count(),
        lambda df: df.limit(0),
    ],
)
def test_derived_rows_get_unique_consecutive_numbers(stored, derive):
    derived_df = derive(stored)
    assert collect_sorted_rows(NumberedTable(derived_df).select()) == [
        (n,) for n in range(derived_df.count())
    ]


def test_lookup_spreads_skewed_join_key_across_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    settings = {
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | settings):
        joined_df = lookup(skewed_df, lookup_df, "key", spread="id")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
    assert max(size for _, size in partition_sizes) < 900


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_connected_components_of_long_path_star_and_self_loop(spark, either_join):
    path = [37 * step % 101 for step in range(101)]
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 250)),
        (500, 500),
    ]
    with scratch_tables(spark) as materialize:
        roots = dict(
            connected_components(spark.createDataFrame(edges), materialize).collect()
        )
    assert roots == dict.fromkeys(range(1, 101), 0) | dict.fromkeys(
        [*range(201, 250), 300], 200
    )
