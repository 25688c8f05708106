"""Group exact and near-duplicate documents, and select one canonical document per group."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.arrays import block_sized_batches, iter_text_blocks
from formcast.llm.hamming_join import find_similar_components
from formcast.llm.rows import (
    NumberedTable,
    MaterializeFn,
    with_file_compaction,
    lookup,
    scratch_tables,
)
from formcast.llm.signatures import SimilarityConfig
from formcast.llm.words import text_or_empty
from formcast.sources.workspace import materialize, ensure_min_partitions


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    ``docs`` must have an integer ``doc_id`` and ``text``. Words are compared after ASCII
    lowercasing, and a text shorter than the shingle size forms a single shingle. Candidate pairs
    are verified on the full shingle sets, with an inclusive similarity threshold. ``component_id``
    is the smallest id in the row's connected component, and only the row with that id is ``kept``.

    Null texts and texts without words match nothing and are always kept. Among identical rows, the
    first is kept. A null id is selected only if the group has no non-null id.
    """
    numbered = NumberedTable(docs)
    return numbered.attach(_compute_dedup_results(numbered, config)).withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": F.coalesce("component_id", F.col("doc_id").cast("long")),
            "kept": F.coalesce("kept", F.lit(True)),
        }
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as ``kept``, without adding columns."""
    numbered = NumberedTable(docs)
    duplicates = (
        _compute_dedup_results(numbered, config).filter("NOT kept").select("row")
    )
    return numbered.attach(duplicates, "left_anti", lookup)


def _compute_dedup_results(
    numbered: NumberedTable, config: SimilarityConfig
) -> DataFrame:
    """Compute and materialize the deduplication result for each row with at least one word."""
    docs = numbered.select(
        doc_id=F.col("doc_id").cast("long"), text=text_or_empty("text")
    )
    with scratch_tables(numbered.spark) as materialize_fn, block_sized_batches(
        numbered.spark
    ):
        sketches = materialize_fn(_compute_sketches(docs, config))
        materialize_fn = with_file_compaction(materialize_fn)
        exact_duplicates = materialize_fn(
            _find_exact_duplicates(sketches, materialize_fn)
        )
        nodes = sketches.select("row", "signature", "n_bytes")
        nodes = lookup(nodes, exact_duplicates, "row", "left_anti").withColumnRenamed(
            "row", "node"
        )
        texts = docs.select(F.col("row").alias("node"), "text")
        components = find_similar_components(nodes, texts, config, materialize_fn)

        grouped = lookup(
            sketches.select("row", "doc_id", "n_shingles"), exact_duplicates, "row"
        )
        grouped = grouped.withColumn("node", F.coalesce("node", "row"))
        grouped = lookup(grouped, components, "node", spread="row")
        grouped = grouped.withColumn("root", F.coalesce("root", "node"))
        return materialize(_mark_canonical_rows(grouped, materialize_fn))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit fingerprint and signature of each non-empty shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = config.shingle_sets(block["text"])
            sizes = np.fromiter(map(len, sets), np.int64)
            block, sets = block.filter(sizes > 0), [
                shingles for shingles in sets if len(shingles)
            ]
            yield pa.record_batch(
                {
                    "row": block["row"],
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "n_shingles": sizes[sizes > 0],
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "signature": pa.array(
                        map(bytes, config.signatures(sets)), pa.binary()
                    ),
                }
            )

    return ensure_min_partitions(docs).mapInArrow(
        sketch_batches,
        "row LONG, doc_id LONG, n_bytes LONG, "
        "n_shingles LONG, fingerprint BINARY, signature BINARY",
    )


def _find_exact_duplicates(
    sketches: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Map each ``row`` that duplicates an earlier shingle set to its first occurrence, ``node``."""
    rows = sketches.select("row", "fingerprint")
    groups = rows.groupBy("fingerprint").agg(
        F.min("row").alias("node"), F.count("*").alias("n")
    )
    groups = materialize_fn(groups.filter("n > 1").drop("n"))
    duplicates = lookup(
        rows, groups, "fingerprint", "inner", spread="row", extra_bytes=16
    )
    return duplicates.filter("row != node").select("row", "node")


def _mark_canonical_rows(
    grouped: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row")
    canonical = grouped.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    canonical = canonical.filter("n > 1").select("root", "first.doc_id", "first.row")
    canonical = materialize_fn(canonical.toDF("root", "kept_id", "kept_row"))
    return lookup(grouped, canonical, "root", spread="row").select(
        "row",
        "n_shingles",
        F.coalesce("kept_id", "doc_id").alias("component_id"),
        (F.coalesce("kept_row", "row") == F.col("row")).alias("kept"),
    )
