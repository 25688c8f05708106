"""Test the containment search against a brute-force comparison of all document-item pairs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formcast.llm import jobs
from formcast.llm.contamination import ContainmentConfig, flag_contamination
from formcast.llm.rows import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_doc,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    records,
    runs,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import configured, get_executed_plan


def shingles(text):
    return set(runs(re.findall(r"[^\W_]+", (text or "").lower()), 5))


def assert_equals_brute_force(actual, texts, items):
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    for row, doc_shingles in zip(actual, map(shingles, texts), strict=True):
        scores = [
            (item_id, len(doc_shingles & item) / len(item))
            for item_id, item in item_shingles
        ]
        matches = [match for match in scores if match[1] >= 0.5]
        assert row["item_ids"] == sorted({item_id for item_id, _ in matches} - {None})
        assert row["containment"] == max((score for _, score in matches), default=0)
        assert row["contaminated"] == bool(matches)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id LONG, text STRING")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 50_000])
def test_detects_exact_edited_and_partial_items_across_sizes(spark, broadcast_bytes):
    items = [
        (size, generate_text(size, size)) for size in (4, 5, 6, 9, 14, 24, 60, 150, 900)
    ]
    items += [
        items[4],
        (1, None),
        (2, ""),
        (None, generate_text("twice", 40)),
        (3, generate_text("long", 30)),
    ]
    rows = make_edge_case_documents()
    for size, item in items[:9]:
        tokens = item.split()
        passages = [
            item,
            "!! ".join(tokens).upper(),
            replace_words(item, 0, size // 14),
            " ".join(tokens[: size // 2 + 2]),
            " ".join(tokens[: size // 2 + 1]),
            f"{' '.join(tokens[size // 2 :])} {generate_text('gap', 500)} {' '.join(tokens[: size // 2])}",
        ]
        for passage in passages:
            padding = generate_text(
                f"before {len(rows)}", 37 * len(rows)
            ), generate_text("after", len(rows) % 3)
            rows.append(make_doc(len(rows), f" {passage}\n".join(padding)))
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = records(
            flag_contamination(documents(spark, rows), make_benchmark_df(spark, items))
        )
    assert Counter(row["text"] for row in actual) == Counter(
        row["text"] for row in rows
    )
    assert {0, 0.5, 1} < {row["containment"] for row in actual}
    assert_equals_brute_force(actual, [row["text"] for row in actual], items)


def test_job_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    flagged_df = jobs.benchmark_contamination(spark, sample_dir)
    actual = records(flagged_df)
    assert len(actual) == len(texts) and any(row["contaminated"] for row in actual)
    assert_equals_brute_force(actual, [texts[row["doc_id"]] for row in actual], items)
    assert "Python" not in get_executed_plan(flagged_df)


def test_detects_item_over_broadcast_limit_without_broadcasting_it(spark, monkeypatch):
    original_broadcast = F.broadcast
    broadcast_row_counts = []

    def spy_on_broadcast(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_on_broadcast)
    item = generate_text("huge", 3_000)
    docs_df = documents(
        spark,
        [
            make_doc(1, f"{generate_text(1, 50)} {item}"),
            make_doc(2, generate_text(2, 50)),
        ],
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: 10_000}):
        actual = records(
            flag_contamination(docs_df, make_benchmark_df(spark, [(7, item)]))
        )
    assert {row["doc_id"]: row["item_ids"] for row in actual} == {1: [7], 2: []}
    assert max(broadcast_row_counts) < 100


def test_larger_items_need_shorter_signatures():
    counts = [ContainmentConfig().hash_count(size_class) for size_class in range(12)]
    assert (
        counts == sorted(counts, reverse=True) and counts[3] == 49 and counts[-1] == 14
    )


def test_empty_tables_and_clashing_columns(spark, either_join):
    benchmark_df = make_benchmark_df(spark, [(1, generate_text(1, 20))])
    clashing_df = with_clashing_columns(
        documents(spark, [make_doc(1, generate_text(1, 50))])
    )
    assert flag_contamination(clashing_df.limit(0), benchmark_df).isEmpty()
    assert (
        not flag_contamination(clashing_df, benchmark_df.limit(0)).first().contaminated
    )
    flagged_df = flag_contamination(clashing_df, with_clashing_columns(benchmark_df))
    assert flagged_df.first().item_ids == [1]
    assert_extra_columns_preserved(flagged_df, {"containment"})
