"""Check histogram-sort sharding against a single-node global sort."""

import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formcast.llm import jobs
from formcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_doc,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_results_equal, configured, get_executed_plan


def collect_in_shard_order(sharded_df):
    rows = sorted(records(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    rows_per_shard = Counter(row["shard"] for row in rows)
    assert [row["slot"] for row in rows] == [
        n for count in rows_per_shard.values() for n in range(count)
    ]
    return rows


def assert_balanced(rows, n_shards, tolerance):
    offsets = [0, *accumulate(row["size"] for row in rows)]
    for shard in range(1, n_shards):
        target, boundary = offsets[-1] * shard / n_shards, sum(
            r["size"] for r in rows if r["shard"] < shard
        )
        min_error = min(abs(offset - target) for offset in offsets)
        assert (
            abs(boundary - target)
            <= max(min_error, tolerance * offsets[-1] / n_shards) + 1e-6
        )


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_shards_are_sorted_and_balanced_with_skewed_and_duplicate_keys(
    spark, tolerance
):
    doc_ids = [
        *(2**power for power in range(62)),
        *range(-500, 500),
        *[7] * 600,
        *[None] * 40,
    ]
    rows = [
        make_doc(n, generate_text(n, (n or 0) % 23), source=str(position))
        for position, n in enumerate(doc_ids)
    ]
    sharded_df = assign_shards(documents(spark, rows), 7, [F.col("doc_id")], tolerance)
    actual = collect_in_shard_order(sharded_df)
    expected = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0)
    )
    assert [row["source"] for row in actual] == [row["source"] for row in expected]
    assert_balanced(actual, 7, tolerance)
    assert get_executed_plan(sharded_df).count("- Exchange") == 1


def test_edge_case_rows_preserve_input_order(spark):
    actual = collect_in_shard_order(
        assign_shards(documents(spark, make_edge_case_documents()), 40)
    )
    assert [row["text"] for row in actual] == [
        row["text"] for row in make_edge_case_documents()
    ]
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in actual)
    assert max(row["shard"] for row in actual) < 40


def test_job_balances_bytes_regardless_of_partition_count(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    sharded_df = jobs.document_shards(spark, sample_dir)
    actual = collect_in_shard_order(sharded_df)
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in actual)
        == expected
    )
    assert_balanced(actual, 8, 0.005)
    with configured(spark, {"spark.sql.shuffle.partitions": 29}):
        assert_results_equal(jobs.document_shards(spark, sample_dir), sharded_df)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [make_doc(n, generate_text(n, 9)) for n in range(300)])
    with configured(spark, {"spark.sql.shuffle.partitions": 11}):
        write_shards(
            assign_shards(docs_df, 2, [-F.col("doc_id")]), str(tmp_path / "shards")
        )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) >= 11 and written_ids == list(reversed(range(300)))


def test_empty_tables_and_clashing_columns(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
    clashing_df = with_clashing_columns(documents(spark, [make_doc(1, "a")]))
    assert_extra_columns_preserved(
        assign_shards(clashing_df, 8), {"size", "shard", "slot"}
    )
