"""Column expressions for splitting text into words and n-grams."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of non-whitespace characters. In Spark, whitespace is [ \t\n\x0B\f\r].
WORD_PATTERN = r"\S+"


def text_or_empty(col_name: str) -> Column:
    """Return the text column ``col_name`` with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return an array of the words in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def map_ngrams(words: Column, n: int, ngram_fn: Callable[..., Column]) -> Column:
    """Return ``ngram_fn(*ngram)`` for each n-gram in order; empty for fewer than ``n`` words."""

    def transform_ngrams(words: Column) -> Column:
        # Slicing inside a lambda would copy the whole array for every n-gram.
        def transform_ngram_at(_: Column, start: Column) -> Column:
            return ngram_fn(*(words[start + offset] for offset in range(n)))

        ngram_count = F.greatest(F.size(words) - n + 1, F.lit(0))
        return F.transform(F.slice(words, 1, ngram_count), transform_ngram_at)

    return let(words, transform_ngrams)


def spelled(*words: Column) -> Column:
    """Join words with spaces into a string that uniquely identifies the sequence."""
    return F.concat_ws(" ", *words)
