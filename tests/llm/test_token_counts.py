"""Check token counts against the ``tokenizers`` library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from formcast.llm import jobs
from formcast.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    records,
    read_sample_rows,
    with_clashing_columns,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file())


def test_counts_match_reference_for_repeated_chars_special_tokens_and_random_text(
    vocabulary,
):
    rng = random.Random(5)
    fragments = [*"aaelt  \n\t\r.=-0'\x00\x1c\x85\xa0é漢\N{GRINNING FACE}"]
    fragments += "'ll", "'S", "<|endoftext|>"
    texts = [
        *(
            "",
            " ",
            "<|endoftext|>",
            "<|endoftext",
            "".join(rng.choices("acgt", k=30_000)),
        ),
        *(char * count for char in "a=. \n0" for count in (*range(1, 70), 10_001)),
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3_000)),
    ]
    assert vocabulary.count(texts).tolist() == reference_token_counts(texts)
    assert (
        vocabulary.count([""]).tolist() == [0] and vocabulary.count([]).tolist() == []
    )


def test_counts_match_reference_across_unicode_range(vocabulary):
    code_points = [
        *range(0, 0xD800, 3),
        *range(0xE000, 0x34000, 7),
        *range(0x34000, 0x110000, 997),
    ]
    texts = [f"a{char}'s {char}1 {char}!" for char in map(chr, code_points)]
    assert vocabulary.count(texts).tolist() == reference_token_counts(texts)


def test_edge_case_rows_empty_tables_and_clashing_columns(spark, vocabulary):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_documents()))
    counts_df = count_tokens(docs_df, vocabulary)
    expected = reference_token_counts(row["text"] for row in make_edge_case_documents())
    assert [row["n_tokens"] for row in records(counts_df)] == expected
    assert_extra_columns_preserved(counts_df, {"n_tokens"})
    assert count_tokens(docs_df.limit(0), vocabulary).isEmpty()


def test_job_matches_reference_counts(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(tiny_dir, "documents")
    }
    counts = dict(zip(texts, reference_token_counts(texts.values())))
    expected = {
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    }
    assert (
        set(map(tuple, jobs.document_token_counts(spark, tiny_dir).collect()))
        == expected
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_file("word_bpe_49k.json"))
