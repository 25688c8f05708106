"""Synthetic test corpora and pure Python reference implementations of shared operator logic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formcast.llm.rows import BROADCAST_BYTES_SETTING

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Force shuffle joins, as if the corpus were too large for any broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Column names that collide with the operators' own columns or need quoting.
CLASHING_NAMES = (
    """row _row _ROW_ _salt _fields _file _first _metadata _key _piece _home _stratum
    node root count size KEPT score n_tokens shard slot position epoch tolerance severity spans
    containment stratum quality item digest original a.b c`d""".split()
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(n_words))


def replace_words(text, seed, n_words):
    """Return ``text`` with ``n_words`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_words):
        tokens[index] = _word(rng.randrange(10**6, 10**7))
    return " ".join(tokens)


def _word(number):
    return "".join("aeioubdgkt"[int(digit)] for digit in str(number))


def words(text, lower=False):
    text = (text or "").translate(_LOWER_CASE) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def runs(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def make_doc(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and long texts, duplicate rows and IDs."""
    return [
        make_doc(-1, None),
        make_doc(-2, ""),
        make_doc(-3, " \t\r\n\x0b\x0c "),
        make_doc(-4, "One"),
        make_doc(-5, "one\n"),
        make_doc(
            -6,
            "ÉCOLE école no\N{NO-BREAK SPACE}break \x1c \x00 \N{GRINNING FACE} 漢字 "
            * 4,
        ),
        make_doc(-7, generate_text("long", 60_000)),
        make_doc(-8, generate_text("unlabelled", 40), lang=None, source=None),
        make_doc(-9, generate_text("twice", 40)),
        make_doc(-9, generate_text("twice", 40)),
        make_doc(-9, generate_text("same id", 40)),
        make_doc(None, generate_text("no id", 40)),
        make_doc(None, generate_text("no id", 40)),
        make_doc(None, None, None, None),
        make_doc(2**63 - 1, generate_text("twice", 40)),
        make_doc(-(2**63), generate_text("least", 30)),
    ]


def documents(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df):
    escaped_names = (name.replace("`", "``") for name in CLASHING_NAMES)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in escaped_names))


def assert_extra_columns_preserved(df, replaced_columns):
    """Assert that each extra column appears once, unchanged unless in ``replaced_columns``."""
    names = [name.lower() for name in df.columns]
    assert len(set(names)) == len(names)
    for row in records(df):
        assert all(
            row[n] == "extra"
            for n in CLASHING_NAMES
            if n.lower() not in replaced_columns
        )
        assert all(row[name] != "extra" for name in replaced_columns)


def records(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def write_corpus(data_dir, n_files=1, **tables):
    """Write each Arrow table as ``n_files`` consecutive Parquet files and return ``data_dir``."""
    for name, table in tables.items():
        Path(data_dir, f"{name}.parquet").mkdir(parents=True)
        rows_per_file = len(table) // n_files + 1
        for part in range(n_files):
            path = Path(data_dir, f"{name}.parquet", f"part-{part}.parquet")
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
    return str(data_dir)


def read_sample_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
