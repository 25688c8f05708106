"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Texts are tokenized into ASCII-lowercased words followed by an end token. Unigrams are counted
exactly, keyed by 64-bit hash. Higher-order n-grams are far more numerous, and are stored in the
filters at just over a byte each. Nothing is pruned: the model is hash-partitioned into shards of
bounded size, and the shard count grows with the corpus.

Small models are broadcast, so texts are scored without a shuffle. For larger models, each block of
texts shuffles its distinct n-grams to the shards and receives their counts. Both strategies produce
the same scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    to_list_array,
    extend,
    hash_words,
    positions_in_runs,
    find_run_starts,
    sum_runs,
    iter_text_blocks,
    iter_text_slices,
)
from formcast.llm.bloom import (
    build_filter,
    dequantize_levels,
    quantize_counts,
    probe_levels,
)
from formcast.llm.rows import NumberedTable, partition_count, with_struct_fields
from formcast.llm.words import text_or_empty
from formcast.sources.workspace import checkpoint, materialize, ensure_min_partitions

MODEL_BROADCAST_BYTES = 256 * 2**20
_TEXT_BYTES_PER_SHARD = 16 * 2**20
_PENDING_KEYS = 4_000_000
# Sentinel hash for the end-of-text token, which also serves as the start token.
_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)
_SCORES_SCHEMA = "n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class NGramConfig:
    """Settings for n-grams of up to ``order`` tokens with Jelinek-Mercer smoothing.

    For a seen context, its estimate gets ``weight`` and the next lower order gets the remainder,
    down to add-one unigram estimates. Setting ``bits_per_event`` to 10 gives 0.8% false positives.
    """

    order: int = 2
    weight: float = 0.3
    bits_per_event: int = 10

    def __post_init__(self):
        if self.order < 2 or not 0 <= self.weight < 1 or self.bits_per_event < 2:
            raise ValueError(
                "order and bits_per_event must be 2 or more, and weight in [0, 1)."
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Each ``shards`` row has sorted ``words``, ``counts`` and filter ``bits``."""

    ngrams: NGramConfig
    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_distinct: int
    n_bytes: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: NGramConfig = NGramConfig()
    ) -> "LanguageModel":
        """Fit on the full ``text`` of every row, including duplicates. Nulls count as empty."""
        texts = docs.select(text_or_empty("text").alias("text"))
        text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        n_shards = math.ceil(text_bytes * (config.order - 1) / _TEXT_BYTES_PER_SHARD)
        shards = materialize(
            _build_shards(_count_ngrams_per_block(texts, config, n_shards), config)
        )
        n_tokens, n_distinct, n_bytes = shards.agg(
            *(F.sum(name) for name in ("n_tokens", "n_distinct", "n_bytes"))
        ).first()
        return cls(
            config, shards, n_shards, n_tokens or 0, n_distinct or 0, n_bytes or 0
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = MODEL_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the full ``text``, to every row.

        Also add ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the unigram
        log10 probability). A null or empty text consists of just the end token. Identical texts get
        identical scores. A model fitted on no data scores every text 0.
        """
        scorer = _Scorer(
            self.ngrams, self.n_shards, self.n_tokens + self.n_distinct + 1
        )
        shards = self.shards.select("shard", "words", "counts", "bits")
        if self.n_bytes <= broadcast_bytes:
            return _score_with_broadcast(docs, shards, scorer)
        return _score_with_shuffle(docs, shards, scorer)


class _Shard(NamedTuple):
    words: bytes = b""
    counts: bytes = b""
    bits: bytes = bytes(1)

    def word_counts(self, hashes: np.ndarray) -> np.ndarray:
        words = np.frombuffer(self.words, np.int64)
        counts = np.frombuffer(self.counts, np.int64)
        if not len(words):
            return np.zeros(len(hashes), np.int64)
        indices = np.searchsorted(words, hashes).clip(max=len(words) - 1)
        return np.where(words[indices] == hashes, counts[indices], 0)

    def levels(self, hashes: np.ndarray, config: NGramConfig) -> np.ndarray:
        return probe_levels(
            np.frombuffer(self.bits, np.uint8), hashes, config.bits_per_event
        )


class _TokenBlock:
    """A batch of texts as one token sequence, each padded with an end token on both sides."""

    def __init__(self, texts: pa.Array, order: int):
        words, n_words = hash_words(texts)
        self.n_tokens = n_words + 1
        self.places = positions_in_runs(n_words + 2)
        self.tokens = np.full(len(self.places), _END_TOKEN_HASH)
        self.tokens[(self.places > 0) & (np.roll(self.places, -1) > 0)] = words
        # End positions of the n-grams of each order, starting with bigrams.
        self.ends = [
            np.flatnonzero(self.places >= context_len)
            for context_len in range(1, order)
        ]
        hashes, ngrams = self.tokens, []
        for ends in self.ends:
            hashes = extend(np.roll(hashes, 1), self.tokens)
            ngrams.append(hashes[ends])
        self.grams = np.concatenate(ngrams)


def _partition_by_shard(
    n_shards: int, words: np.ndarray, ngrams: np.ndarray
) -> dict[str, pa.Array]:
    """Partition sorted hashes into one row per shard.

    The high bits select the shard. Only the low 32 bits of each n-gram hash are sent, since their
    collision rate within a shard is below the filter's false positive rate.
    """
    shift = np.uint64(32)
    shard_ids = [
        (hashes >> shift) * np.uint64(n_shards) >> shift for hashes in (words, ngrams)
    ]
    shards = np.union1d(*(ids[find_run_starts(ids)] for ids in shard_ids))
    word_offsets, ngram_offsets = (
        np.append(np.searchsorted(ids, shards), len(ids)) for ids in shard_ids
    )
    return {
        "shard": pa.array(shards.astype(np.int32)),
        "words": to_list_array(words.view(np.int64), word_offsets),
        "grams": to_list_array(ngrams.astype(np.int32), ngram_offsets),
    }


def _count_ngrams_per_block(
    texts: DataFrame, config: NGramConfig, n_shards: int
) -> DataFrame:
    """Pre-aggregate counts by block and shard, so each n-gram is shuffled only once per block."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            block = _TokenBlock(batch["text"], config.order)
            words, word_counts = np.unique(
                block.tokens[block.places > 0], return_counts=True
            )
            ngrams, ngram_counts = np.unique(block.grams, return_counts=True)
            columns = _partition_by_shard(n_shards, words, ngrams)
            columns["word_counts"] = _unflatten_like(
                columns["words"], word_counts.astype(np.int32)
            )
            columns["gram_counts"] = _unflatten_like(
                columns["grams"], ngram_counts.astype(np.int32)
            )
            yield pa.record_batch(columns)

    return ensure_min_partitions(texts).mapInArrow(
        count_ngrams,
        "shard INT, words ARRAY<LONG>, grams ARRAY<INT>, "
        "word_counts ARRAY<INT>, gram_counts ARRAY<INT>",
    )


class _CountAccumulator:
    """Accumulate counts by key, merging periodically so frequent keys use no extra memory."""

    def __init__(self):
        self.keys, self.counts, self.pending = [], [], 0

    def add(self, keys: pa.ListArray, counts: pa.ListArray) -> None:
        self.keys.append(_flatten_to_numpy(keys))
        self.counts.append(_flatten_to_numpy(counts))
        self.pending += len(self.keys[-1])
        if self.pending > _PENDING_KEYS:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(self.keys)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        counts = np.add.reduceat(
            np.concatenate(self.counts)[order], starts, dtype=np.int64
        )
        self.keys, self.counts, self.pending = [keys[order[starts]]], [counts], 0
        return self.keys[0], counts


def _build_shards(block_counts: DataFrame, config: NGramConfig) -> DataFrame:
    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        word_counter = _CountAccumulator()
        ngram_counter = _CountAccumulator()
        for batch in batches:
            word_counter.add(batch["words"], batch["word_counts"])
            ngram_counter.add(batch["grams"], batch["gram_counts"])
        words, counts = word_counter.totals()
        bits = build_filter(*ngram_counter.totals(), config.bits_per_event)
        shard = _Shard(words.tobytes(), counts.tobytes(), bits.tobytes())
        n_bytes = sum(map(len, shard))
        stats = {"n_tokens": counts.sum(), "n_distinct": len(words), "n_bytes": n_bytes}
        columns = {name: [value] for name, value in (shard._asdict() | stats).items()}
        yield pa.record_batch({"shard": pa.array(key), **columns})

    return (
        block_counts.repartitionById(
            partition_count(block_counts.sparkSession), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard INT, words BINARY, counts BINARY, bits BINARY, "
            "n_tokens LONG, n_distinct LONG, n_bytes LONG",
        )
    )


class _Scorer(NamedTuple):
    ngrams: NGramConfig
    n_shards: int
    denominator: int

    def questions(self, block: _TokenBlock) -> dict[str, pa.Array]:
        """Return the block's lookup keys: its distinct tokens and n-grams, grouped by shard."""
        sorted_hashes = (np.sort(hashes) for hashes in (block.tokens, block.grams))
        return _partition_by_shard(
            self.n_shards,
            *(hashes[find_run_starts(hashes)] for hashes in sorted_hashes),
        )

    def scores(
        self, block: _TokenBlock, word_counts: np.ndarray, levels: np.ndarray
    ) -> pa.RecordBatch:
        """Score the block's texts from lookup results in the key order of ``questions``."""
        counts = word_counts[np.unique_inverse(block.tokens).inverse_indices]
        levels = levels[np.unique_inverse(block.grams).inverse_indices]
        unigram_probs = (counts + 1) / self.denominator
        smoothed = unigram_probs.copy()
        lower_order_counts = counts
        lower_order_levels = quantize_counts(counts)
        for ends in block.ends:
            # An n-gram can't be more frequent than its parts; this cap corrects many false positives.
            max_levels = np.minimum(
                lower_order_levels[ends - 1], lower_order_levels[ends]
            )
            ngram_levels = np.zeros_like(lower_order_levels)
            ngram_levels[ends], levels = (
                np.minimum(levels[: len(ends)], max_levels),
                levels[len(ends) :],
            )
            ngram_counts = dequantize_levels(ngram_levels)
            seen = ends[lower_order_counts[ends - 1] > 0]
            estimate = np.minimum(ngram_counts[seen] / lower_order_counts[seen - 1], 1)
            smoothed[seen] += self.ngrams.weight * (estimate - smoothed[seen])
            lower_order_counts = ngram_counts
            lower_order_levels = ngram_levels
        terms = {
            "n_known": counts > 0,
            "base_score": np.log10(unigram_probs),
            "score": np.log10(smoothed),
        }
        is_scored = block.places > 0
        sums = {
            name: sum_runs(values[is_scored], block.n_tokens)
            for name, values in terms.items()
        }
        return pa.record_batch({"n_tokens": block.n_tokens, **sums})


def _score_with_broadcast(
    docs: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        {shard_id: tuple(fields) for shard_id, *fields in shards.toLocalIterator()}
    )

    def score_block(texts: pa.Array) -> pa.Array:
        block = _TokenBlock(texts, scorer.ngrams.order)
        counts = []
        levels = []
        for shard_id, words, ngrams in zip(*scorer.questions(block).values()):
            shard = _Shard(*broadcast_model.value.get(shard_id.as_py(), ()))
            counts.append(shard.word_counts(words.values.to_numpy()))
            levels.append(shard.levels(ngrams.values.to_numpy(), scorer.ngrams))
        scores = scorer.scores(block, np.concatenate(counts), np.concatenate(levels))
        return scores.to_struct_array()

    @F.arrow_udf(_SCORES_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_block(texts[span]) for span in iter_text_slices(texts)]
        )

    return with_struct_fields(docs, score_udf(text_or_empty("text")))


def _score_with_shuffle(
    docs: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            columns = (
                to_list_array(column, [0, len(batch)]) for column in batch.columns
            )
            yield pa.record_batch(list(columns), ["rows", "texts"])

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"], batch["texts"]):
                lookups = scorer.questions(
                    _TokenBlock(texts.values, scorer.ngrams.order)
                )
                block_ids = pa.repeat(block_id, len(lookups["shard"]))
                yield pa.record_batch({"block": block_ids, **lookups})

    def score_block(packed: pa.Table, lookup_results: pa.Table) -> pa.Table:
        lookup_results = lookup_results.sort_by("shard")
        scores = scorer.scores(
            _TokenBlock(packed["texts"][0].values, scorer.ngrams.order),
            *(
                _flatten_to_numpy(lookup_results[name].combine_chunks())
                for name in ("counts", "levels")
            ),
        )
        return pa.table(scores.add_column(0, "row", packed["rows"][0].values))

    numbered = NumberedTable(docs)
    # Checkpoint so lookups and their results refer to the same blocks, even if a task is retried.
    blocks = checkpoint(
        numbered.select(text=text_or_empty("text"))
        .mapInArrow(pack_blocks, "rows ARRAY<LONG>, texts ARRAY<STRING>")
        .withColumn("block", F.col("rows")[0])
    )
    lookups = blocks.mapInArrow(
        build_lookups, "block LONG, shard INT, words ARRAY<LONG>, grams ARRAY<INT>"
    )
    lookup_results = _probe_shards(lookups, shards, scorer.ngrams)
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return numbered.attach(
        materialize(cogrouped.applyInArrow(score_block, f"row LONG, {_SCORES_SCHEMA}"))
    )


def _probe_shards(
    questions: DataFrame, shards: DataFrame, config: NGramConfig
) -> DataFrame:
    """Look up counts and levels, sorting each shard before its lookups so they can be streamed."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            starts = find_run_starts(batch["shard"].to_numpy()).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                run = batch[start:end]
                shard_id = batch["shard"][start].as_py()
                if run["model"][0].is_valid:
                    shard_cache = {shard_id: _Shard(**run["model"][0].as_py())}
                    run = run[1:]
                shard = shard_cache.get(shard_id, _Shard())
                words = run["words"]
                ngrams = run["grams"]
                counts = _unflatten_like(
                    words, shard.word_counts(_flatten_to_numpy(words))
                )
                levels = _unflatten_like(
                    ngrams, shard.levels(_flatten_to_numpy(ngrams), config)
                )
                yield pa.record_batch(
                    [run["block"], run["shard"], counts, levels],
                    ["block", "shard", "counts", "levels"],
                )

    models = shards.select("shard", F.struct(*_Shard._fields).alias("model"))
    return (
        questions.unionByName(models, allowMissingColumns=True)
        .repartitionById(partition_count(shards.sparkSession), "shard")
        .sortWithinPartitions("shard", F.col("model").isNull())
        .mapInArrow(
            probe_batches,
            "block LONG, shard INT, counts ARRAY<LONG>, levels ARRAY<BYTE>",
        )
    )


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def _unflatten_like(lists: pa.ListArray, values: np.ndarray) -> pa.ListArray:
    offsets = lists.offsets.to_numpy()
    return to_list_array(values, offsets - offsets[0])
