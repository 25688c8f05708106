"""Jobs that run each operator on a full table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import warc
from formcast.llm.contamination import flag_contamination
from formcast.llm.curriculum import Curriculum, MixConfig
from formcast.llm.language_model import LanguageModel
from formcast.llm.main_text import extract_main_text
from formcast.llm.near_duplicates import group_near_duplicates
from formcast.llm.pseudonyms import derive_corpus_key, pseudonymise
from formcast.llm.quality import screen_quality
from formcast.llm.sharding import assign_shards
from formcast.llm.signatures import SimilarityConfig
from formcast.llm.token_counts import Vocabulary, count_tokens
from formcast.llm.words import text_or_empty
from formcast.operators.ranking import with_global_row_number
from formcast.sources.folders import join_path
from formcast.sources.tables import table_path
from formcast.sources.workspace import (
    ensure_min_partitions,
    resolve_output_folder,
    scratch_folder,
)

PSEUDONYM_KEY_SETTING = "spark.formcast.pseudonymSecret"
SHARDS = 8
MIX = MixConfig(budget=1.5, max_epochs=2)
# Weights at the start, middle and end of training. They average 3, 1 and 2, and always sum to 6.
_WEIGHT_CURVES = [[4.5, 3.0, 1.5], [0.5, 0.5, 2.5], [1.0, 2.5, 2.0]]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def build_rotating_schedule(docs: DataFrame) -> DataFrame:
    """Assign decaying, late-rising and peaking weights round-robin to sorted sources, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "turn"
    )
    curve_index = ((F.col("turn") - 1) % len(_WEIGHT_CURVES)).cast("int")
    return sources.select("source", F.lit(_WEIGHT_CURVES)[curve_index].alias("weights"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the label-calibrated rules."""
    screened = screen_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return screened.select(
        "doc_id", *metric_cols, "base_failed", "kept", "severity", "tolerance"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on the corpus.

    One seventh of the documents are held out of training by id hash; null ids are never held out.
    Only the held-out scores reflect how the model performs on unseen text.
    """
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2).alias("held_out")
    )
    docs = read(spark, data_dir, "documents").select("doc_id", "text", held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(ensure_min_partitions(docs)).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_min_partitions(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, and the positions of the replacements.

    The key comes from spark.formcast.pseudonymSecret. If unset, it defaults to a digest of all the
    original texts, so pseudonyms are stable across reruns but differ between corpora.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    secret = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    return pseudonymise(
        ensure_min_partitions(docs),
        secret.encode() if secret else derive_corpus_key(docs),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC files, then read them back and return record metadata.

    For response records, the size and digest are computed from the payload read back. Revisit
    records have no payload, so the original response's values are taken from their headers.
    """
    archive_dir = join_path(resolve_output_folder(spark, output_dir), "archives")
    with scratch_folder(spark, "crawl") as scratch_dir:
        warc.write_archives(
            read(spark, data_dir, "pages"), join_path(scratch_dir, "streams")
        )
        index = warc.normalise_archives(
            spark, join_path(scratch_dir, "streams"), archive_dir
        )
    fields = F.col("fields")
    payload = F.col("payload")
    is_response = fields["warc-type"] == "response"
    declared_bytes = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    digest = F.when(is_response, warc.payload_digest(payload)).otherwise(
        declared_digest
    )
    return warc.read_records(index).select(
        fields["page-id"].cast("long").alias("page_id"),
        F.when(is_response, F.length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def curriculum_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a curriculum 1.5 times the size of the corpus."""
    docs = read(spark, data_dir, "documents")
    allocation = Curriculum(docs, build_rotating_schedule(docs), MIX).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context ``limit``.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = ensure_min_partitions(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return count_tokens(docs, Vocabulary.load(path)).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to byte-balanced shards in hash order, keeping identical texts adjacent.

    ``law`` is the metric used to balance the shards. ``grown_shard`` is null because adding a shard
    would move every boundary.
    """
    sort_keys = F.xxhash64(text_or_empty("text")), F.col("doc_id")
    return assign_shards(read(spark, data_dir, "documents"), shards, sort_keys).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by 80% word bigram overlap and flag the documents to keep."""
    grouped = group_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(width=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
