"""Test the Hamming join against a brute-force comparison of all pairs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from formcast.llm import jobs
from formcast.llm.arrays import mix64
from formcast.llm.near_duplicates import group_near_duplicates
from formcast.llm.signatures import SimilarityConfig, hamming_distances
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
    words,
)


def brute_force_components(rows, width):
    """Return Counters of (doc ID, shingle count, component ID) tuples and of the IDs to keep."""
    token_lists = [words(row["text"], lower=True) for row in rows]
    shingle_sets = [
        set(runs(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in token_lists
    ]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        small, large = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        if small and groups[i] != groups[j] and 100 * len(small) >= 80 * len(large):
            if 100 * len(small & large) >= 80 * len(small | large):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    min_doc_ids = dict.fromkeys(groups)
    for group, row in zip(groups, rows):
        min_doc_ids[group] = min(
            {min_doc_ids[group], row["doc_id"]} - {None}, default=None
        )
    assignments = (
        (row["doc_id"], len(shingles), min_doc_ids[g])
        for row, shingles, g in zip(rows, shingle_sets, groups)
    )
    return Counter(assignments), Counter(min_doc_ids.values())


def collect_components(grouped_df):
    rows = records(grouped_df)
    return (
        Counter(
            (row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows
        ),
        Counter(row["doc_id"] for row in rows if row["kept"]),
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(bits=1, chunk_length=20, errors=2),
        SimilarityConfig(chunk_length=3, errors=0),
    ],
)
def test_signatures_within_radius_always_share_join_key(similarity):
    """Spread errors as evenly as possible, so that one more error leaves no matching chunk."""
    rng = np.random.default_rng(1)
    shape = (200, similarity.chunks, similarity.chunk_length)
    signatures = rng.integers(0, 2**similarity.bits, (200, similarity.length), np.uint8)
    error_mask = (rng.random(shape).argsort() <= similarity.errors).reshape(200, -1)
    outside_radius = signatures ^ error_mask
    for row in error_mask:
        row[rng.choice(np.flatnonzero(row))] = False
    within_radius = signatures ^ error_mask
    assert set(hamming_distances(signatures, within_radius)) == {similarity.radius}
    assert (
        (similarity.keys(signatures) == similarity.keys(within_radius))
        .any(axis=1)
        .all()
    )
    assert not (similarity.keys(signatures) == similarity.keys(outside_radius)).any()


def test_distances_at_threshold_are_binomial_and_rarely_exceed_radius():
    similarity = SimilarityConfig(width=1)
    distances = []
    for offset in range(0, 100_000, 10_000):
        unions = mix64(
            np.arange(100 * offset, 100 * (offset + 10_000), dtype=np.uint64)
        )
        shingle_sets = (
            list(unions.reshape(-1, 100)[:, start : start + 90]) for start in (0, 10)
        )
        distances.append(hamming_distances(*map(similarity.signatures, shingle_sets)))
    distances = np.concatenate(distances)
    mismatch_prob = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(192 * mismatch_prob, rel=0.002)
    assert distances.var() == pytest.approx(
        192 * mismatch_prob * (1 - mismatch_prob), rel=0.02
    )
    # Under the binomial distribution, 0.9 pairs are expected to exceed the radius.
    assert np.count_nonzero(distances > similarity.radius) <= 4


@pytest.mark.parametrize("width", [2, 5])
def test_edge_case_rows_chains_and_dense_cluster_near_threshold(
    spark, monkeypatch, either_join, width
):
    monkeypatch.setattr("formcast.llm.hamming_join._TILE_NODES", 12)
    monkeypatch.setattr("formcast.llm.hamming_join._BLOCK_NODES", 16)
    base = generate_text("base", 150)
    chain = [generate_text("chain", 150)]
    boundary_tokens = generate_text("edge", width + 9).split()
    for step in range(40):
        chain.append(replace_words(chain[-1], step, 12 // width))
    texts = [
        *(replace_words(base, n, n % (36 // width)) for n in range(200)),
        *(chain[17 * step % 41] for step in range(41)),
        *[base.upper(), base.replace(" ", "\n")] * 40,
        *(" ".join(boundary_tokens[:end]) for end in (None, -2, -5)),
        *(
            f"{generate_text('shared', 70)} {generate_text(n, 20 + n)}"
            for n in range(40)
        ),
    ]
    rows = [
        make_doc(7 * n % 1_009, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    grouped_df = group_near_duplicates(documents(spark, rows), SimilarityConfig(width))
    assert collect_components(grouped_df) == brute_force_components(rows, width)


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(read_sample_rows(sample_dir, "documents"), 2)
    assert collect_components(jobs.near_duplicate_groups(spark, sample_dir)) == expected


def test_empty_tables_and_clashing_columns(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
    clashing_df = with_clashing_columns(
        documents(spark, [make_doc(1, "a"), make_doc(2, "A")])
    )
    assert_extra_columns_preserved(group_near_duplicates(clashing_df), {"kept"})


@pytest.mark.parametrize(
    "setting", [{"bits": 9}, {"errors": 6}, {"width": 0}, {"percent": 50}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        SimilarityConfig(**setting)
