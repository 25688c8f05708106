"""Write WARC archives, make them seekable, and read their records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. ``normalise_archives`` decompresses it once and writes each record as a separate gzip member,
with a sidecar index of offsets. Any number of tasks can then read the file in parallel, and
fetching a single record takes one read.

Tasks open these files through Arrow, so they must be on a file system that it supports: a shared
mount, HDFS, S3, GCS or Azure.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.arrays import BLOCK_BYTES, spans
from formcast.llm.rows import NumberedTable, lookup, partition_count
from formcast.llm.warc_files import (
    RECORD_END,
    new_file,
    open_file,
    read_block,
    read_header,
)
from formcast.llm.words import let, text_or_empty
from formcast.sources.folders import join_path, qualify_path, publishing
from formcast.sources.workspace import materialize

_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = (
    "archive STRING, offset LONG, length LONG, inflated_length LONG, "
    "record_type STRING, record_id STRING, url STRING"
)
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_RECORD_SCHEMA = "archive STRING, offset LONG, fields MAP<STRING, STRING>, http_head STRING, payload BINARY"
# The WARC 1.1 profile for a revisit record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark and by RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_AHEAD_BYTES = 256 * 2**10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Publish one WARC record per row, compressing each archive as a single gzip stream.

    ``pages`` must have ``page_id``, ``url`` and ``html``. The payload is the full HTML in UTF-8, or
    empty if null. Identical payloads of at least ``revisit_bytes`` are deduplicated: the row with
    the lowest ID becomes the response record and the others become revisit records referring to it.
    Null IDs sort last, and ties go to the first row. A null URL is written as ``about:blank``. IDs
    are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields, which are omitted when null.
    """
    timestamp = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    html = text_or_empty("html")
    numbered_df = NumberedTable(pages).select(
        page_id=F.col("page_id"),
        url=_escape_target_uri(F.col("url")),
        html=html,
        digest=payload_digest(html),
    )
    precedence = F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "row")
    originals_df = materialize(
        numbered_df.filter(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min(precedence).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    records_df = lookup(
        numbered_df, originals_df, "digest", spread="row", extra_bytes=64
    ).select(_format_record(timestamp))
    with publishing(pages.sparkSession, output_dir) as staging_dir:
        records_df.write.text(
            staging_dir, compression="gzip", lineSep=RECORD_END.decode()
        )


def normalise_archives(
    spark: SparkSession, input_dir: str, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Publish a seekable copy of each ``*.gz`` archive in ``input_dir``, and return their index.

    The index for ``NAME.warc.gz`` is ``NAME.warc.gz.index.jsonl``. Record bytes and order are
    preserved regardless of the original gzip member boundaries. Records are streamed in chunks, so
    neither a record nor the archive has to fit in memory. An empty archive produces an empty index.
    A corrupt archive fails the job with an error naming the file, and nothing is published.
    """
    listing_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(input_dir)
    )
    stem = F.regexp_extract("path", r"([^/]*?)(\.warc|\.txt)?\.gz$", 1)
    files_df = materialize(
        listing_df.select("path", F.concat(stem, F.lit(".warc.gz")).alias("name"))
    )
    n_files, n_names = files_df.agg(F.count("*"), F.count_distinct("name")).first()
    if not n_files:
        raise FileNotFoundError(f"{input_dir} has no *.gz archive.")
    if n_names < n_files:
        raise ValueError(
            f"Some archives in {input_dir} differ only in their extension."
        )
    with publishing(spark, output_dir) as staging_dir:
        staging_uri = qualify_path(spark, staging_dir)

        def rewrite_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    try:
                        _normalise_archive(
                            file["path"], staging_uri, file["name"], compression_level
                        )
                    except (
                        ValueError,
                        EOFError,
                        zlib.error,
                        gzip.BadGzipFile,
                    ) as error:
                        raise ValueError(
                            f"{file['path']} is damaged: {error}"
                        ) from error
                yield batch

        tasks_df = files_df.repartitionByRange(n_files, "name").mapInArrow(
            rewrite_archives, files_df.schema
        )
        tasks_df.write.format("noop").mode("overwrite").save()
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per record, with its location, for the normalised archives in ``archive_dir``."""
    index_df = spark.read.json(
        archive_dir, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    return index_df.withColumn(
        "archive", F.concat(F.lit(f"{qualify_path(spark, archive_dir)}/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the header ``fields`` and ``payload`` of each record in ``index_df``.

    Filter the index to read a subset. Field names are lowercase. For HTTP messages, the payload is
    the body that follows ``http_head``.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in spans(batch["inflated_length"].to_numpy(), BLOCK_BYTES):
                fields, http_headers, payloads = zip(
                    *_fetch_records(batch[span].to_pylist())
                )
                yield (
                    batch[span]
                    .select(["archive", "offset"])
                    .append_column(
                        "fields", pa.array(fields, pa.map_(pa.string(), pa.string()))
                    )
                    .append_column("http_head", pa.array(http_headers, pa.string()))
                    .append_column("payload", pa.array(payloads, pa.binary()))
                )

    locations_df = index_df.select("archive", "offset", "length", "inflated_length")
    return (
        locations_df.repartitionByRange(
            partition_count(index_df.sparkSession), "archive", "offset"
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch_batches, _RECORD_SCHEMA)
    )


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 digest of ``payload``, as used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return F.translate(
            F.concat(*(F.lpad(group, 8, "0") for group in groups)), *_BASE32_DIGITS
        )

    return let(F.sha1(payload), hex_to_base32)


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in ``url`` that could break a header line."""
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _format_record(timestamp: str) -> Column:
    """Format a WARC record without its terminator, which the writer appends."""

    def build_record_id(row_number: Column) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(timestamp), "digest", row_number))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.coalesce(F.col("original.row") != F.col("row"), F.lit(False))
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length("html"),
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(F.col("row")),
        "WARC-Date": F.lit(timestamp),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id(F.col("original.row"))),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), F.concat(http_header, payload)
    )


def _normalise_archive(
    input_path: str, output_dir: str, name: str, compression_level: int
) -> None:
    with (
        open_file(input_path) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
        new_file(join_path(output_dir, name + _INDEX_SUFFIX)) as index,
        new_file(join_path(output_dir, name)) as archive,
    ):
        while record := read_header(stream):
            header, fields = record
            offset, compressor = archive.tell(), zlib.compressobj(
                compression_level, wbits=_GZIP_WBITS
            )
            archive.write(compressor.compress(header))
            for chunk in read_block(stream, fields):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.compress(RECORD_END) + compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": archive.tell() - offset,
                "inflated_length": len(header)
                + int(fields["content-length"])
                + len(RECORD_END),
                **{
                    column: fields.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                },
            }
            index.write(json.dumps(entry).encode() + b"\n")


def _fetch_records(
    index_entries: list[dict],
) -> Iterator[tuple[dict[str, str], str | None, bytes]]:
    for path, archive_entries in groupby(index_entries, itemgetter("archive")):
        with (
            open_file(path) as file,
            io.BufferedReader(file, _READ_AHEAD_BYTES) as archive,
        ):
            for entry in archive_entries:
                archive.seek(entry["offset"])
                stream = io.BytesIO(
                    zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                )
                _, fields = read_header(stream)
                block = b"".join(read_block(stream, fields))
                if fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = block.partition(b"\r\n\r\n")
                    yield fields, http_header.decode("latin-1"), payload
                else:
                    yield fields, None, block
