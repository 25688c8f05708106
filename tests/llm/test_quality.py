"""Check quality metrics against a brute-force reference and verify the false rejection bound."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from formcast.llm import jobs
from formcast.llm.binomial import lower_tail, upper_bound
from formcast.llm.quality import RiskControlConfig, calibrate_thresholds, screen_quality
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
from tests.support import get_executed_plan


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(runs(tokens, 8))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(runs(tokens, 8))
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id LONG, quality INT")


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 100) + "#" * n_symbols


def test_edge_case_metrics_match_brute_force(spark):
    repeated_phrase = generate_text("chorus", 9)
    texts = [
        "la " * 8,
        "la " * 9,
        f"{repeated_phrase} {generate_text(1, 42)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(1, 41)} {repeated_phrase}",
        "a\n\n \na\n \na\r\nb\na",
        generate_text("few words", 3_000, vocabulary=3),
        generate_text(2, 19),
        generate_text(2, 20) + " <b>#*$%&|",
    ]
    rows = make_edge_case_documents() + [
        make_doc(n, text) for n, text in enumerate(texts)
    ]
    actual = records(screen_quality(documents(spark, rows), make_labels_df(spark, [])))
    assert Counter(row["text"] for row in actual) == Counter(
        row["text"] for row in rows
    )
    for row in actual:
        assert compute_expected_metrics(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"]) and row["tolerance"] is None


def test_job_matches_brute_force_and_thresholds_reject_no_good_documents(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    actual = records(verdicts_df)
    assert len(actual) == len(texts) and "Python" not in get_executed_plan(verdicts_df)
    assert all(
        compute_expected_metrics(texts[row["doc_id"]]).items() <= row.items()
        for row in actual
    )
    rejected_ids = (
        row["doc_id"] for row in actual if not (row["kept"] or row["base_failed"])
    )
    rejections_by_label = Counter(map(labels.get, rejected_ids))
    assert (
        rejections_by_label[0] > 10
        and rejections_by_label[None] > 10
        and rejections_by_label[1] == 0
    )


def test_binomial_tails_and_bounds_are_exact(spark):
    cases = [(0, 1), (0, 59), (1, 21), (3, 200), (25, 700), (230, 5_000)]
    events, trials = F.col("events"), F.col("trials")
    actual_df = spark.createDataFrame(cases, "events LONG, trials LONG").select(
        "*",
        lower_tail(events, trials, F.lit(0.05)),
        upper_bound(events, trials, F.lit(0.01)),
    )

    def binomial_cdf(k, n, rate):
        numer, denom = Fraction(rate).limit_denominator(10**9).as_integer_ratio()
        scaled_cdf = sum(
            math.comb(n, i) * numer**i * (denom - numer) ** (n - i)
            for i in range(k + 1)
        )
        return scaled_cdf / denom**n

    for k, n, p_value, bound in actual_df.collect():
        assert p_value == pytest.approx(binomial_cdf(k, n, 0.05), rel=1e-9)
        assert binomial_cdf(k, n, bound) == pytest.approx(0.01, rel=1e-6)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark, either_join):
    """Good texts have symbol counts uniform on ``[0, limit)``; bad texts overlap the upper half."""
    rng, rows, labels = random.Random(3), [], []
    symbol_limits = {"plain": 40, "code": 160, None: 80}
    for lang, limit in symbol_limits.items():
        for is_good in [True] * 300 + [False] * 600:
            n_symbols = rng.randrange(limit) + (0 if is_good else limit // 2)
            labels.append((len(rows), int(is_good)))
            rows.append(
                make_doc(len(rows), make_text_with_symbols(len(rows), n_symbols), lang)
            )
    risk_config = RiskControlConfig(false_rejection=0.2)
    thresholds = records(
        calibrate_thresholds(
            documents(spark, rows), make_labels_df(spark, labels), risk_config
        )
    )
    assert {row["stratum"] for row in thresholds} == set(symbol_limits)
    for row in thresholds:
        limit = symbol_limits[row["stratum"]]
        true_risk = (
            sum(
                n_symbols / 100 > row["cutoffs"]["symbols"]
                for n_symbols in range(limit)
            )
            / limit
        )
        assert 0.03 < true_risk <= row["risk_bound"] <= 0.2
        assert row["p_value"] <= 0.05 / 3


def test_more_strata_require_more_labels(spark):
    """0 of 60 good documents rejected certifies 5% risk at 95% confidence for one stratum, not two."""

    def calibrate_strata(langs):
        rows = [
            make_doc(n, make_text_with_symbols(n, 90 * (n % 61 == 0)), langs[n // 61])
            for n in range(122)
        ]
        labels = [(n, int(n % 61 > 0)) for n in range(61 * len(set(langs)))]
        duplicated_inputs = documents(spark, rows * 2), make_labels_df(
            spark, labels * 2 + [(None, 1), (1, None)]
        )
        return [
            (row["n_good"], row["bad_rejected"])
            for row in records(calibrate_thresholds(*duplicated_inputs))
        ]

    assert (
        calibrate_strata(["en", "en"]) == [(60, 1)]
        and calibrate_strata(["en", "fr"]) == []
    )


def test_empty_tables_and_clashing_columns(spark):
    labels_df = make_labels_df(spark, [(1, 1)])
    assert screen_quality(documents(spark, []), labels_df).isEmpty()
    clashing_df = with_clashing_columns(
        documents(spark, [make_doc(1, generate_text(1, 30))])
    )
    assert_extra_columns_preserved(
        screen_quality(clashing_df, labels_df), {"kept", "tolerance", "severity"}
    )


@pytest.mark.parametrize(
    "setting", [{"confidence": 1}, {"limits": {"colour": 1}}, {"limits": {}}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        RiskControlConfig(**setting)
