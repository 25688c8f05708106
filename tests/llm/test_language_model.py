"""Test the Bloom filter language model against a dictionary-based reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from formcast.llm import jobs
from formcast.llm.bloom import build_filter, quantize_counts, probe_levels
from formcast.llm.language_model import LanguageModel, NGramConfig
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_doc,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    runs,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_results_equal

END = " "


class ReferenceModel:
    def __init__(self, texts, config):
        self.ngrams, self.counts = config, Counter()
        for tokens in map(self.tokens, texts):
            self.counts.update(runs(tokens[1:], 1))
            for width in range(2, config.order + 1):
                self.counts.update(runs(tokens, width))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_distinct = len(unigram_counts)

    @staticmethod
    def tokens(text):
        return [END, *words(text, lower=True), END]

    def stored(self, ngram):
        count = self.counts[tuple(ngram)]
        bucket_min = 2 ** (count.bit_length() - 1)
        return (
            count
            if len(ngram) == 1 or not count
            else (bucket_min + 2 * bucket_min - 1) / 2
        )

    def scores(self, text):
        tokens, totals = self.tokens(text), Counter()
        for index in range(1, len(tokens)):
            count = self.counts[(tokens[index],)]
            prob = (count + 1) / (self.n_tokens + self.n_distinct + 1)
            totals.update(
                n_tokens=1, n_known=int(count > 0), base_score=math.log10(prob)
            )
            for start in range(index - 1, max(index - self.ngrams.order, -1), -1):
                if context_count := self.stored(tokens[start:index]):
                    ngram_prob = min(
                        self.stored(tokens[start : index + 1]) / context_count, 1
                    )
                    prob = (
                        self.ngrams.weight * ngram_prob
                        + (1 - self.ngrams.weight) * prob
                    )
            totals.update(score=math.log10(prob))
        return dict(totals)


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = np.split(rng.permutation(200_000).astype(np.int32) - 50_000, 2)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**45)
    bloom_filter = build_filter(keys, counts, 10)
    errors = probe_levels(bloom_filter, keys, 10) - quantize_counts(counts)
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.012
        and np.mean(errors > 1) < 0.0005
    )
    assert np.mean(probe_levels(bloom_filter, absent_keys, 10) > 0) < 0.012


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model_with_and_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr("formcast.llm.language_model._TEXT_BYTES_PER_SHARD", 50_000)
    monkeypatch.setattr("formcast.llm.language_model._PENDING_KEYS", 100)
    monkeypatch.setattr("formcast.llm.arrays.BLOCK_BYTES", 2_000)
    train_rows = make_edge_case_documents() + [
        make_doc(n, generate_text(n, 150, vocabulary=30)) for n in range(40)
    ]
    eval_df = documents(
        spark,
        train_rows
        + [make_doc(n, generate_text(n, 80, vocabulary=60)) for n in range(50, 60)],
    )
    # This many bits eliminates false positives here, leaving only quantisation error.
    config = NGramConfig(order, bits_per_event=40)
    model = LanguageModel.fit(documents(spark, train_rows), config)
    reference = ReferenceModel([row["text"] for row in train_rows], config)
    assert model.n_shards > 3
    assert (model.n_tokens, model.n_distinct) == (
        reference.n_tokens,
        reference.n_distinct,
    )
    for row in records(model.score(eval_df)):
        expected = reference.scores(row["text"])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
    assert_results_equal(model.score(eval_df, broadcast_bytes=0), model.score(eval_df))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def generate_markov_tokens(seed):
        rng, states = random.Random(seed), [0]
        while len(states) < 200:
            states.append((7 * states[-1] + rng.randrange(3)) % 300)
        return [f"w{state}" for state in states]

    model = LanguageModel.fit(
        documents(
            spark, [make_doc(n, " ".join(generate_markov_tokens(n))) for n in range(60)]
        )
    )
    sequences = [
        generate_markov_tokens("new"),
        random.Random(0).sample(generate_markov_tokens("new"), 200),
    ]
    held_out_df = documents(
        spark, [make_doc(n, " ".join(tokens)) for n, tokens in enumerate(sequences)]
    )
    fluent, shuffled = model.score(held_out_df).orderBy("doc_id").collect()
    assert (
        fluent.score > 0.6 * fluent.base_score and shuffled.score < shuffled.base_score
    )


def test_job_holds_out_one_seventh_of_documents(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(tiny_dir, "documents")
    }
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    reference = ReferenceModel(
        [texts[n] for n in texts.keys() - held_out_ids], NGramConfig()
    )
    actual = records(jobs.language_model_scores(spark, tiny_dir))
    assert len(actual) == len(texts)
    for row in actual:
        expected = reference.scores(texts[row["doc_id"]])
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            reference.n_tokens,
        )
        assert -1e-6 < row["score"] - expected.pop("score") < 4 + 0.05 * row["n_tokens"]
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_empty_tables_and_clashing_columns(spark, broadcast_bytes):
    empty_df = documents(spark, [])
    clashing_df = with_clashing_columns(documents(spark, [make_doc(1, "a b")]))
    empty_model = LanguageModel.fit(empty_df)
    assert LanguageModel.fit(clashing_df).score(empty_df, broadcast_bytes).isEmpty()
    scored_df = empty_model.score(clashing_df, broadcast_bytes)
    assert scored_df.select("n_tokens", "n_known", "score").first() == (3, 0, 0)
    assert_extra_columns_preserved(scored_df, {"score", "n_tokens"})
