"""Log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models").

Each count is quantized to a *level*, its bit length. A key with level n is inserted as n events,
(key, 1) to (key, n). A lookup probes successive events until the first miss. Levels are never
underestimated, and each level of overestimation requires an additional false positive.
"""

import math
from collections.abc import Iterator

import numpy as np

from formcast.llm.arrays import extend


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to their bit length: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.int8)


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, (1.5 * np.exp2(levels, dtype=np.float64) - 1) / 2, 0.0)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_event: int
) -> np.ndarray:
    """Build a bit-packed Bloom filter storing the quantized counts of distinct ``keys``."""
    levels = quantize_counts(counts)
    bits = np.zeros(
        8 * (int(levels.sum(dtype=np.int64)) * bits_per_event // 8 + 8), bool
    )
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for bit_indices in _places(keys, level, len(bits), bits_per_event):
            bits[bit_indices] = True
    return np.packbits(bits, bitorder="little")


def probe_levels(
    packed_bits: np.ndarray, keys: np.ndarray, bits_per_event: int
) -> np.ndarray:
    """Look up each key's level in the filter."""
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    level = 0
    while len(active_indices) and level < 64:
        level += 1
        is_member = np.ones(len(active_indices), np.uint8)
        for bit_indices in _places(
            keys[active_indices], level, 8 * len(packed_bits), bits_per_event
        ):
            is_member &= packed_bits[bit_indices >> 3] >> (bit_indices & 7).astype(
                np.uint8
            )
        active_indices = active_indices[is_member.view(bool)]
        levels[active_indices] = level
    return levels


def _places(
    keys: np.ndarray, level: int, n_bits: int, bits_per_event: int
) -> Iterator[np.ndarray]:
    """Yield the bit indices of the (key, level) events, using double hashing."""
    event_hashes = extend(keys.astype(np.uint64), np.uint64(level))
    shift = np.uint64(32)
    stride = event_hashes << shift | event_hashes >> shift
    for _ in range(max(1, round(bits_per_event * math.log(2)))):
        yield ((event_hashes >> shift) * np.uint64(n_bits) >> shift).view(np.int64)
        event_hashes = event_hashes + stride
