"""Shingle sets, b-bit MinHash signatures, and index keys for Hamming distance search.

The distance between two signatures is the number of symbols in which they differ. When split into
m chunks, two signatures at a distance below m * (e + 1) have a chunk with at most e mismatches, by
the pigeonhole principle (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
2012). Each chunk produces one key for every way of omitting e symbols, so all such pairs share a key.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from formcast.llm.arrays import (
    extend,
    hash_words,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    spans,
)

# Shingles per batch, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts with ``width``-word shingles at ``percent`` Jaccard similarity.

    A signature has ``chunks`` times ``chunk_length`` symbols of ``bits`` bits, and each chunk
    tolerates ``errors`` mismatches. The defaults cover 63 mismatches in 192 symbols, which a pair
    at exactly 80% similarity exceeds with probability 1 in 100,000. A lower ``percent`` requires
    shorter chunks or a higher ``errors``.
    """

    width: int = 5
    percent: int = 80
    bits: int = 8
    chunks: int = 32
    chunk_length: int = 6
    errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.bits <= 8 and 0 <= self.errors < self.chunk_length):
            raise ValueError("bits must be 1 to 8, and errors fewer than chunk_length.")
        if min(self.width, self.chunks) < 1 or not 0 < self.percent <= 100:
            raise ValueError("width and chunks must be positive, and percent 1 to 100.")
        if self.radius < self.length * (1 - self.percent / 100) * (1 - 2**-self.bits):
            raise ValueError(f"These chunks would miss most pairs at {self.percent}%.")

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        word_hashes, lengths = hash_words(texts)
        offsets = lengths_to_offsets(lengths)
        ends, hashes = np.repeat(offsets[1:], lengths), word_hashes
        for shift in range(1, self.width):
            in_bounds = np.arange(shift, len(word_hashes) + shift) < ends
            hashes = np.where(
                in_bounds, extend(hashes, np.roll(word_hashes, -shift)), hashes
            )
        counts = np.maximum(lengths - self.width + 1, lengths > 0)
        sorted_shingles = (
            np.sort(hashes[start : start + n]) for start, n in zip(offsets, counts)
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. All sets must be non-empty."""
        hash_seeds = extend(
            np.arange(1, self.length + 1, dtype=np.uint64), np.uint64(self.seed)
        )
        multipliers = hash_seeds.astype(np.uint32) | np.uint32(1)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        min_hashes = np.empty((self.length, len(shingle_sets)), np.uint32)
        for span in spans(sizes, _CACHED_SHINGLES):
            shingles = np.concatenate(shingle_sets[span]).astype(np.uint32) | np.uint32(
                1
            )
            starts = lengths_to_offsets(sizes[span])[:-1]
            for hash_idx, multiplier in enumerate(multipliers):
                min_hashes[hash_idx, span] = np.minimum.reduceat(
                    shingles * multiplier, starts
                )
        symbols = mix64(min_hashes.T + hash_seeds) >> np.uint64(64 - self.bits)
        return symbols.astype(np.uint8, order="C")

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature: one per chunk and choice of omitted symbols."""
        chunks = signatures.reshape(len(signatures), self.chunks, self.chunk_length)
        position_subsets = combinations(
            range(self.chunk_length), self.chunk_length - self.errors
        )
        keys = []
        for subset_idx, positions in enumerate(position_subsets):
            key = np.arange(self.chunks, dtype=np.uint64) + np.uint64(
                1 + subset_idx * self.chunks
            )
            for position in positions:
                key = extend(key, chunks[:, :, position])
            keys.append(key)
        return np.hstack(keys).view(np.int64)

    def unpacked(self, signatures: pa.Array) -> np.ndarray:
        """Decode a column of binary signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.length
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Hamming distances between signatures."""
    return (left != right).sum(axis=-1, dtype=np.int32)
