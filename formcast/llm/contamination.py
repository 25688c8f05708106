"""Benchmark contamination detection using MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so document
signatures are computed per passage of 16 shingles, and items are partitioned by size. For each
partition, the containment threshold and size bounds give a lower bound on the probability of a
MinHash collision between an item and some passage. That bound determines how many hash functions
the partition needs (as in Zhu et al., "LSH Ensemble", 2016). Document signatures are computed once,
and each partition uses the prefix it needs. Every candidate is then verified against the exact
shingles of the whole document.

The implementation uses only Spark SQL expressions. Items are broadcast in blocks sized from their
estimated bytes, so signatures are probed map-side. Signatures are only shuffled when a block is too
large to broadcast.
"""

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.rows import (
    NumberedTable,
    MaterializeFn,
    broadcast_bytes,
    lookup,
    salted_join,
    scratch_tables,
)
from formcast.llm.words import let, spelled, text_or_empty, map_ngrams, extract_words
from formcast.sources.workspace import materialize

_PASSAGE_LENGTH = 16
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIZE_CLASSES = 31
_ENTRY_BYTES = 48
# Items are hash-partitioned into blocks, so leave headroom for larger-than-average blocks.
_BLOCK_FILL = 0.8

_JoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct
    shingles. A shingle is ``width`` consecutive words, ignoring case and punctuation. ``miss_rate``
    bounds the false negative rate at the threshold; it is far lower for fully contained items.
    """

    threshold: float = 0.5
    width: int = 5
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.width > 0):
            raise ValueError(
                "threshold and miss_rate must be shares, and width positive."
            )

    def hash_count(self, size_class: int) -> int:
        """Return the signature length for items with at least ``2 ** size_class`` shingles.

        A collision occurs when a shared shingle has the minimum hash in both item and passage.
        """
        min_shingles = 2**size_class
        collision_prob = (
            self.threshold * min_shingles / (min_shingles + _PASSAGE_LENGTH - 1)
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def salts(self, count: int) -> Column:
        """Return the salts for the first ``count`` hash functions."""
        rng = random.Random(self.seed)
        return F.lit([rng.getrandbits(63) for _ in range(count)]).cast("array<bigint>")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and their maximum ``containment``.

    ``docs`` needs a ``text`` column; ``benchmark`` needs ``item_id`` and ``text``. Every row is
    returned and is evaluated only on its full text, so ids may be null or duplicated. Null texts
    and texts shorter than one shingle never match, on either side. The threshold is inclusive.
    ``item_ids`` is sorted, with no duplicates or nulls. For a clean document it is empty and
    ``containment`` is 0.
    """
    numbered = NumberedTable(docs)
    texts = numbered.select(text=text_or_empty("text"))
    with scratch_tables(docs.sparkSession) as materialize_temp:
        blocks = _blocks(materialize_temp(_compute_item_signatures(benchmark, config)))
        block_matches = (
            _find_contaminated_rows(texts, items, join_fn, config, materialize_temp)
            for items, join_fn in blocks
        )
        matches = reduce(DataFrame.union, block_matches)
        matches_by_row = materialize(
            matches.groupBy("row").agg(
                F.max("containment").alias("containment"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
    avg_id_bytes = matches_by_row.agg(
        F.avg(8 * F.size("item_ids") + F.length(F.to_json("item_ids")))
    )
    join_fn = partial(lookup, extra_bytes=int(avg_id_bytes.first()[0] or 0))
    return numbered.attach(matches_by_row, join=join_fn).withColumns(
        {
            "contaminated": F.col("containment").isNotNull(),
            "containment": F.coalesce("containment", F.lit(0.0)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def _compute_item_signatures(
    benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Compute each item's shingles and a MinHash signature sized for its size class."""
    hash_counts = [config.hash_count(size_class) for size_class in range(_SIZE_CLASSES)]
    size_class = F.length(F.bin(F.size("shingles"))) - 1
    salts = F.slice(config.salts(max(hash_counts)), 1, F.lit(hash_counts)[size_class])

    def compute_signature(hashes: Column) -> Column:
        return F.transform(
            salts,
            lambda salt: F.array_min(F.transform(hashes, lambda h: _rehash(h, salt))),
        )

    return (
        benchmark.select("item_id", text_or_empty("text").alias("text"))
        .withColumn("shingles", _shingles(config))
        .filter(F.size("shingles") > 0)
        .select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            "shingles",
            let(_shingle_hashes(config), compute_signature).alias("signature"),
        )
    )


def _blocks(items: DataFrame) -> list[tuple[DataFrame, _JoinFn]]:
    """Split items into blocks targeting the broadcast limit, and pick a join strategy for each."""
    limit = broadcast_bytes(items.sparkSession)
    n_entries = F.size("shingles") + F.size("signature")
    item_bytes = _ENTRY_BYTES * n_entries.cast("long") + F.octet_length(
        spelled(F.col("shingles"))
    )
    total_bytes, n_items = items.agg(F.sum(item_bytes), F.count("*")).first()
    if (total_bytes or 0) <= limit:
        return [(items, _broadcast_join)]
    n_blocks = min(math.ceil(total_bytes / max(_BLOCK_FILL * limit, 1)), n_items)
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks))
    return [
        (
            items.filter(block == block_id),
            _broadcast_join if n_bytes <= limit else _shuffle_join,
        )
        for block_id, n_bytes in items.groupBy(block).agg(F.sum(item_bytes)).collect()
    ]


def _broadcast_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return rows.join(F.broadcast(table), key)


def _shuffle_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return salted_join(rows, table, [key], spread="row")


def _find_contaminated_rows(
    texts: DataFrame,
    items: DataFrame,
    join_fn: _JoinFn,
    config: ContainmentConfig,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Return the (row, item) pairs that meet the threshold, with their exact containment."""
    candidates = materialize_temp(_find_candidate_pairs(texts, items, join_fn, config))
    candidate_texts = lookup(texts, candidates.select("row"), "row", "left_semi")
    item_shingles = items.select("item", F.explode("shingles").alias("shingle"))
    doc_shingles = candidate_texts.select(
        "row", F.explode(_shingles(config)).alias("shingle")
    )
    overlap_counts = (
        join_fn(doc_shingles, item_shingles, "shingle").groupBy("row", "item").count()
    )
    item_sizes = items.select("item", "item_id", F.size("shingles").alias("size"))
    return (
        join_fn(candidates.join(overlap_counts, ["row", "item"]), item_sizes, "item")
        .select("row", "item_id", (F.col("count") / F.col("size")).alias("containment"))
        .filter(F.col("containment") >= config.threshold)
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, join_fn: _JoinFn, config: ContainmentConfig
) -> DataFrame:
    """Return the (row, item) pairs where a passage shares a MinHash value with the item."""
    max_signature_length = items.agg(F.max(F.size("signature"))).first()[0] or 0
    inverted_index = items.select("item", F.explode("signature").alias("minimum"))
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)), F.lit(_PASSAGE_LENGTH)
    )
    # Unroll the minimum so codegen compiles it with the join; a lambda would be interpreted.
    passage_hashes = (
        F.get("hashes", F.col("start") + offset) for offset in range(_PASSAGE_LENGTH)
    )
    minhash = F.least(
        *(_rehash(shingle_hash, F.col("salt")) for shingle_hash in passage_hashes)
    )
    passage_minhashes = (
        texts.select("row", _shingle_hashes(config).alias("hashes"))
        .withColumn("start", F.explode(starts))
        .withColumn("salt", F.explode(config.salts(max_signature_length)))
        .select("row", minhash.alias("minimum"))
    )
    return (
        join_fn(passage_minhashes, inverted_index, "minimum")
        .select("row", "item")
        .distinct()
    )


def _shingles(config: ContainmentConfig) -> Column:
    return F.array_distinct(
        map_ngrams(
            extract_words(F.lower("text"), _TOKEN_PATTERN), config.width, spelled
        )
    )


def _shingle_hashes(config: ContainmentConfig) -> Column:
    return map_ngrams(
        extract_words(F.lower("text"), _TOKEN_PATTERN), config.width, F.xxhash64
    )


def _rehash(shingle_hash: Column, salt: Column) -> Column:
    return F.xxhash64(shingle_hash.bitwiseXOR(salt))
