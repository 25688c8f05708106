"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from formcast.llm.jobs import read
from tests.llm.corpus import (
    CLASHING_NAMES,
    DOCUMENTS_SCHEMA,
    make_doc,
    replace_words,
    generate_text,
    records,
    write_corpus,
)

BENCHMARK_TEXT = generate_text("item", 25)
CLEAN_DOCS = [
    make_doc(n, generate_text(n, 200), source=f"s{n % 3}") for n in range(150)
]
LOW_QUALITY_DOCS = [
    make_doc(n, generate_text(n, 50).replace(" ", "### ")) for n in range(200, 210)
]
DUPLICATE_DOCS = [
    make_doc(300, CLEAN_DOCS[0]["text"]),
    make_doc(301, replace_words(CLEAN_DOCS[1]["text"], 0, 2)),
]
CONTAMINATED_DOCS = [
    make_doc(
        400, f"{generate_text(400, 900)} {BENCHMARK_TEXT} {generate_text(401, 50)}"
    )
]
LABELS = pa.table(
    {"doc_id": [*range(100), *range(200, 205)], "quality": [1] * 100 + [0] * 5}
)
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]})


def write_pipeline_inputs(data_dir, rows):
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return write_corpus(
        data_dir, 3, documents=table, labels=LABELS, benchmark=BENCHMARK
    )


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_empty_corpus_yields_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path, [])).isEmpty()
