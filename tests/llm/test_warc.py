"""Round-trip tests for writing WARC archives, normalising them and reading them by index."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from formcast.llm import jobs, warc
from tests.llm.corpus import (
    generate_text,
    records,
    read_sample_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def record(number, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: file:\r\n {number}\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_each_record_becomes_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(3 * 2**20)
    blocks = [b"", record(9, b"a record within"), b"\r\n\r\n", random_bytes]
    stream = b"".join(record(number, block) for number, block in enumerate(blocks))
    source = tmp_path / "old crawl"
    target = tmp_path / "100% seekable"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(stream, 1))
    (source / "halves.gz").write_bytes(
        gzip.compress(stream[:99]) + gzip.compress(stream[99:], 1)
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))
    index_df = warc.normalise_archives(spark, str(source), str(target))
    assert (target / "empty.warc.gz.index.jsonl").read_text() == ""
    for name in ("whole.warc.gz", "halves.warc.gz"):
        archive = (target / name).read_bytes()
        entries = map(
            json.loads, (target / f"{name}.index.jsonl").read_text().splitlines()
        )
        members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == archive
        assert [zlib.decompress(m, 31) for m in members] == [
            *map(record, range(4), blocks)
        ]
    filtered_index_df = index_df.filter("url = 'file: 1' AND archive LIKE '%whole%'")
    (actual,) = records(warc.read_records(filtered_index_df))
    assert (
        actual["payload"] == blocks[1] and actual["fields"]["warc-type"] == "resource"
    )


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(0, b"x" * 99))[:-12],
        gzip.compress(record(0, b"x" * 99)[:-20]),
        gzip.compress(record(0, b"x") + b"stray"),
        record(0, b"not compressed"),
    ],
    ids=["short stream", "short record", "stray bytes", "plain"],
)
def test_corrupt_archive_raises_with_filename_and_writes_no_output(
    spark, tmp_path, content
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, either_join):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\r\n\x00\N{GRINNING FACE}\r"
    long_html = generate_text(0, 400_000)
    rows = [
        (7, "http://example.org/a b\r\nPage-ID: 99", adversarial_html),
        (3, None, adversarial_html),
        (None, "", adversarial_html),
        (5, "http://example.org/null", None),
        (4, "http://example.org/empty", ""),
        (8, "http://example.org/long", long_html),
        (8, "http://example.org/long", long_html),
    ]
    pages = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    actual_df = jobs.archived_pages(spark, write_corpus(tmp_path, 3, pages=pages))
    assert collect_sorted_rows(actual_df) == [
        expected_record(3, adversarial_html),
        expected_record(4, ""),
        expected_record(5, None, 4),
        expected_record(7, adversarial_html, 3),
        expected_record(8, long_html),
        expected_record(8, long_html, 8),
        expected_record(None, adversarial_html, 3),
    ]


def test_revisits_reference_original_record_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "larger"), (4, "u", "larger")]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA.names))
    warc.write_archives(pages_df, str(tmp_path / "streams"), revisit_bytes=6)
    index_df = warc.normalise_archives(
        spark, str(tmp_path / "streams"), str(tmp_path / "members")
    )
    actual = sorted(
        records(warc.read_records(index_df)), key=lambda row: row["fields"]["page-id"]
    )
    assert [row["payload"] for row in actual] == [b"tiny", b"tiny", b"larger", b""]
    assert (
        actual[3]["fields"]["warc-refers-to"] == actual[2]["fields"]["warc-record-id"]
    )
    assert len({row["fields"]["warc-record-id"] for row in actual}) == 4


def test_job_handles_sample_pages_and_empty_input(spark, sample_dir, tmp_path):
    expected = sorted(
        expected_record(p["page_id"], p["html"])
        for p in read_sample_rows(sample_dir, "pages")
    )
    assert collect_sorted_rows(jobs.archived_pages(spark, sample_dir)) == expected
    assert jobs.archived_pages(
        spark, write_corpus(tmp_path, pages=PAGES_SCHEMA.empty_table())
    ).isEmpty()
