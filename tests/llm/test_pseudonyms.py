"""Pseudonymisation preserves format, validity and linkability. All PII and keys here are fake."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from formcast.llm import jobs
from formcast.llm.feistel import Permutation
from formcast.llm.pseudonyms import derive_corpus_key, pseudonymise, pseudonymise_text
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_doc,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import configured, collect_sorted_rows

KEY = b"made up for the test"
FORWARD = Permutation(KEY)
BACKWARD = Permutation(KEY, reverse=True)
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "219-09-9999": "ssn",
    "192.0.2.44": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "03/04/1999": "date",
    "25/12/1999": "date",
    "31.01.2001": "date",
    "12-03-1999": "date",
    "25-12-1999": "date",
    "Ann.Other_77@mail.example.com": "email",
}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def pseudonymize(value, permutation=FORWARD):
    return pseudonymise_text(value, permutation)[0]


@pytest.mark.parametrize("bound", [2, 3, 10, 97, 1_000])
def test_numbers_are_permuted_without_fixed_points(bound):
    permuted = [FORWARD.number("test", value, bound) for value in range(bound)]
    assert sorted(permuted) == list(range(bound))
    assert all(output != value for value, output in enumerate(permuted))
    assert [BACKWARD.number("test", output, bound) for output in permuted] == list(
        range(bound)
    )


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonymisation_is_format_preserving_and_reversible(value):
    text = f"née ({value}), or {value}."
    pseudonymised, spans = pseudonymise_text(text, FORWARD)
    assert [(pii_type, text[start:end]) for pii_type, start, end in spans] == [
        (PII_SAMPLES[value], value)
    ] * 2
    assert value not in pseudonymised and shape(pseudonymised) == shape(text)
    assert pseudonymise_text(pseudonymised, BACKWARD) == (text, spans)
    assert pseudonymize(text, Permutation(b"another made-up key")) != pseudonymised


def test_pseudonyms_are_valid_and_consistent_across_formats():
    card = pseudonymize("4111111111111111")
    assert (
        passes_luhn(card)
        and pseudonymize("4111-1111-1111-1111").replace("-", "") == card
    )
    assert ipaddress.ip_address(pseudonymize("203.0.113.255"))
    iban = pseudonymize("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    phones = ["+1 (202) 555-0143", "202-555-0143", "+12025550143"]
    assert len({re.sub(r"\D", "", pseudonymize(phone))[-10:] for phone in phones}) == 1
    date_formats = {
        "3/4/1999": "%m/%d/%Y",
        "04.03.1999": "%d.%m.%Y",
        "March 4, 1999": "%B %d, %Y",
        "4 March 1999": "%d %B %Y",
        "04 March 1999": "%d %B %Y",
        "Mar. 4 1999": "%b. %d %Y",
        "4 Mar 1999": "%d %b %Y",
        "04-Mar-1999": "%d-%b-%Y",
        "03-04-1999": "%m-%d-%Y",
        "1999-03-04T10:30": "%Y-%m-%dT10:30",
    }
    dates = {
        datetime.strptime(pseudonymize(value), fmt).date()
        for value, fmt in date_formats.items()
    }
    assert dates == {date.fromisoformat(pseudonymize("1999-03-04"))}


def test_dates_with_ordinal_suffixes_round_trip():
    ordinals = "1st 2nd 3rd 4th 11th 12th 13th 21st 22nd 23rd 30th 31st".split()
    for value in (f"March {ordinal}, 1999" for ordinal in ordinals):
        assert (
            pseudonymize(value) != value
            and pseudonymize(pseudonymize(value), BACKWARD) == value
        )


def test_adjacent_values_get_separate_spans():
    for first in PII_SAMPLES:
        for second in PII_SAMPLES:
            _, spans = pseudonymise_text(f"{first} {second}", FORWARD)
            assert [end - start for _, start, end in spans] == [len(first), len(second)]


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("since 2024 ", "4111 1111 1111 1111", ""),
        ("order 0007-", "4111-1111-1111-1111", " 123"),
        ("", "BE68 5390 0754 7034", " 2024"),
        ("", "BE68 5390 0754 7034", " SEPA 250 EUR"),
        ("", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "."),
        ("call ", "(202) 555 0143", " 2 times"),
    ],
)
def test_adjacent_tokens_do_not_prevent_detection(before, value, after):
    pseudonymised, [(_, start, end)] = pseudonymise_text(
        before + value + after, FORWARD
    )
    assert (
        pseudonymised == before + pseudonymize(value) + after
        and value not in pseudonymised
    )
    assert pseudonymize(pseudonymised[start:end], BACKWARD) == value


def test_values_that_fail_validation_are_unchanged():
    text = """4111111111111112 GB83WEST12345698765432 666-12-3456 256.1.1.1 1.2.3.4.5 01.2.3.4
        2023-02-29 13/13/2001 1066-10-14 x4111111111111111 version 3.12 @home 1,000,000 +12"""
    assert pseudonymise_text(text, FORWARD) == (text, [])


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_documents() + [
        make_doc(n, f"{generate_text(n, 30_000)} {' and '.join(PII_SAMPLES)}")
        for n in (1, 2)
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    pseudonymised_df = pseudonymise(docs_df, KEY)
    assert [row["n_replaced"] for row in records(pseudonymised_df)] == [0] * (
        len(rows) - 2
    ) + [17, 17]
    restored_df = pseudonymise(pseudonymised_df, KEY, reverse=True)
    assert [row["text"] for row in records(restored_df)] == [
        row["text"] for row in rows
    ]
    assert_extra_columns_preserved(pseudonymised_df, {"spans"})
    assert pseudonymise(docs_df.limit(0), derive_corpus_key(docs_df.limit(0))).isEmpty()
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymise(docs_df, b"short")


def test_job_replaces_all_pii_and_nothing_else(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = records(jobs.pseudonymised_documents(spark, sample_dir))
    assert len(actual) == len(texts) and sum(row["n_replaced"] for row in actual) > 20
    for row in actual:
        text = texts[row["doc_id"]]
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+|\b\d{16}\b", text
        )
        pii_values = [
            value for value in pii_values if not value.isdigit() or passes_luhn(value)
        ]
        assert [
            text[span["start"] : span["end"]] for span in row["spans"]
        ] == pii_values
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or row["text"] == text


def test_key_is_read_from_config_or_derived_from_corpus(spark, tiny_dir):
    docs_df = jobs.read(spark, tiny_dir, "documents").select("doc_id", "text")
    assert (
        derive_corpus_key(docs_df)
        == derive_corpus_key(docs_df.repartition(3))
        != derive_corpus_key(docs_df.offset(1))
    )
    with configured(spark, {jobs.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        assert collect_sorted_rows(
            jobs.pseudonymised_documents(spark, tiny_dir)
        ) == collect_sorted_rows(pseudonymise(docs_df, KEY))
