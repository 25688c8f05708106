"""Exact token counts for a byte-level BPE vocabulary, using vectorised merges.

The distinct pre-tokens of a batch are concatenated into one array of symbols. In each iteration,
every pre-token applies its lowest-ranked merge wherever that pair occurs. A pre-token with no
merges left is removed from the array, and its remaining symbols are its tokens.
"""

import json
import re
import unicodedata
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from formcast.llm.arrays import lengths_to_offsets, sum_runs, iter_text_slices
from formcast.llm.words import text_or_empty

# The pattern that byte-level BPE tokenizers use to split text into pre-tokens.
_PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAYBE_ALPHANUMERIC = regex.compile(r"[\p{L}\p{N}\p{Cn}]")
# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_MERGE = np.iinfo(np.int32).max
_MAX_VOCABULARY_BYTES = 256 * 2**20


class Vocabulary(NamedTuple):
    """BPE merge rules as arrays: sorted ID ``pairs``, their ``ranks``, and each rank's merged ID."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE from a ``tokenizers`` JSON file, rejecting other tokenizer types."""
        if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor.")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE.")
        ids = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        ).T
        creation_ranks = np.full(max(ids.values()) + 1, -1)
        creation_ranks[merged] = ranks = np.arange(len(merges), dtype=np.int32)
        if np.any(np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks):
            raise ValueError(
                f"{path} has a merge that ranks before those that make its parts."
            )
        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        code_points = {byte: 256 + i for i, byte in enumerate(non_printable_bytes)}
        byte_ids = np.array(
            [ids[chr(code_points.get(byte, byte))] for byte in range(256)], np.int32
        )
        pairs = _pack_pair(left, right)
        order = np.argsort(pairs)
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        return cls(
            byte_ids,
            pairs[order],
            ranks[order],
            merged.astype(np.int32),
            tuple(special_tokens),
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        special_pattern = re.compile(
            "|".join(map(re.escape, self.special_tokens)) or "(?!)"
        )
        n_special, n_pre_tokens = np.zeros((2, len(texts)), np.int64)
        pre_tokens = []
        for i, text in enumerate(texts):
            segments = special_pattern.split(text)
            start = len(pre_tokens)
            pre_tokens.extend(chain.from_iterable(map(_pre_tokenize, segments)))
            n_special[i], n_pre_tokens[i] = len(segments) - 1, len(pre_tokens) - start
        encoded = (
            pa.array(pre_tokens, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        distinct = encoded.dictionary.to_pylist()
        symbols = self.byte_ids[np.frombuffer(b"".join(distinct), np.uint8)]
        counts = self._survivors(symbols, np.fromiter(map(len, distinct), np.int64))
        return n_special + sum_runs(counts[encoded.indices.to_numpy()], n_pre_tokens)

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges and return the number of symbols remaining in each sequence."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # The rank of merging each symbol with the next.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            ranks[merge_positions], keep_mask[merge_positions + 1] = -1, False
            lengths = lengths - np.diff(np.searchsorted(merge_positions, offsets))
            counts[active] = lengths
            active = active[min_ranks != _NO_MERGE]
            lengths = lengths[min_ranks != _NO_MERGE]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            updated_positions = np.flatnonzero(ranks == -1)
            for idx in (updated_positions - 1, updated_positions):
                ranks[idx] = self._rank(
                    symbols[idx], symbols.take(idx + 1, mode="wrap")
                )
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        idx = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[idx] == pairs, self.ranks[idx], _NO_MERGE)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, matching the ``tokenizers`` library.

    No start or end tokens are added, and the text is not truncated. A special token in the text
    counts as one token. Null or empty text has 0 tokens. Counting is per row and needs no shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        counts = np.zeros(len(texts), np.int64)
        for span in iter_text_slices(texts):
            counts[span] = local_vocab.count(texts[span].to_pylist())
        return pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty("text")))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    )


def _pre_tokenize(text: str) -> list[str]:
    """Split ``text`` into pre-tokens.

    Libraries disagree on which newer Unicode characters are letters, so text containing them is
    delegated to the ``tokenizers`` library.
    """
    if not text.isascii() and any(map(_is_recent_letter, set(text))):
        pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]
    return _PRE_TOKEN_PATTERN.findall(text)


def _is_recent_letter(char: str) -> bool:
    return unicodedata.ucd_3_2_0.category(char) == "Cn" and bool(
        _MAYBE_ALPHANUMERIC.match(char)
    )


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (e.g. a repeated symbol), leftmost first."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]
