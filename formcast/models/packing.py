"""Bit-pack the bin indices of several features into one small integer word.

Aggregating by word builds a joint histogram of those features, which is then marginalized to get
each feature's histogram. This takes about a third as many scans as aggregating each feature.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from formcast.models.trees import find_leaf_indices

# Maximum bits per word, so that its joint histogram fits in the per-core CPU cache.
_WORD_BITS = 14
# Below this row count, marginalizing a joint histogram costs more than the scans it saves.
_FEWEST_ROWS_BY_WORD = 3_000
# Rows per scan batch, so that their weights stay in the CPU cache across words.
_SWEEP_ROWS = 2**15
# Narrow features (up to this many bits) are flags and small counts; many rows match on all of them.
_NARROW_BITS = 4
# Minimum average run length at which pre-aggregating runs of equal words is worthwhile.
_SHORTEST_RUNS = 6


class Packing(NamedTuple):
    """Bit-packing layout: the word index, bit offset and bit width of each feature.

    Each feature occupies ``2**width`` histogram bins, beginning at its offset in ``starts``.
    """

    words: list[int]
    shifts: list[int]
    widths: list[int]
    starts: list[int]

    @classmethod
    def of(cls, bin_counts: Sequence[int], n_rows: int) -> "Packing":
        """Assign features to words using first-fit decreasing by bit width."""
        widths = [(count - 1).bit_length() for count in bin_counts]
        words = list(range(len(widths)))
        shifts = [0] * len(widths)
        used = []
        if n_rows >= _FEWEST_ROWS_BY_WORD:
            for feature, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
                candidates = (
                    word for word, bits in enumerate(used) if bits + width <= _WORD_BITS
                )
                if (word := next(candidates, len(used))) == len(used):
                    used.append(0)
                words[feature], shifts[feature] = word, used[word]
                used[word] += width
        return cls(
            words, shifts, widths, np.cumsum([0, *(1 << n for n in widths)]).tolist()
        )

    @property
    def n_wide(self) -> int:
        """Number of words preceding those that contain only narrow features."""
        wide = (
            word for word, width in zip(self.words, self.widths) if width > _NARROW_BITS
        )
        return max(wide, default=-1) + 1

    def pack(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-feature arrays of bin indices into one array per word."""
        max_value = max(
            (1 << shift + width) - 1 for shift, width in zip(self.shifts, self.widths)
        )
        packed = np.zeros(
            (max(self.words) + 1, len(bins[0])), np.min_scalar_type(max_value)
        )
        for word, shift, column in zip(self.words, self.shifts, bins):
            packed[word] |= column.astype(packed.dtype) << shift
        return packed

    def exceeds(self, packed: np.ndarray, feature: int, cut: int) -> np.ndarray:
        """Return a mask of the rows whose bin index for ``feature`` is greater than ``cut``."""
        shift = self.shifts[feature]
        bitmask = (1 << self.widths[feature]) - 1
        return (packed[self.words[feature]] & (bitmask << shift)) > (cut << shift)

    def leaves(
        self, packed: np.ndarray, features: Sequence[int], cuts: Sequence[int]
    ) -> np.ndarray:
        """Return each row's leaf index. Bins up to and including a split's cut go left."""
        goes_right = [
            self.exceeds(packed, feature, cut) for feature, cut in zip(features, cuts)
        ]
        return find_leaf_indices(goes_right, packed.shape[1])

    def histogram(self, packed: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the per-row ``weights`` by feature and bin.

        If rows are sorted by their narrow words, runs of equal words are pre-aggregated.
        """
        sums = np.zeros(self.starts[-1], weights.dtype)
        if len(weights) < _FEWEST_ROWS_BY_WORD:
            bins = packed[self.words]
            if any(self.shifts):
                bins >>= np.array(self.shifts, bins.dtype)[:, None]
                bins &= (np.diff(self.starts) - 1).astype(bins.dtype)[:, None]
            cells = bins + np.array(self.starts[:-1])[:, None]
            np.add.at(sums, cells.ravel(), np.tile(weights, len(cells)))
            return sums
        word_widths = np.bincount(self.words, self.widths).astype(int)
        cells = [np.zeros(1 << width, sums.dtype) for width in word_widths]
        wide, narrow = np.split(packed, [self.n_wide])
        if len(narrow) and len(
            runs := _find_run_starts(narrow)
        ) * _SHORTEST_RUNS <= len(weights):
            _sweep(
                cells[len(wide) :],
                narrow.take(runs, axis=1),
                np.add.reduceat(weights, runs),
            )
            packed = wide
        _sweep(cells, packed, weights)
        for feature in sorted(
            range(len(self.words)), key=self.shifts.__getitem__, reverse=True
        ):
            word = self.words[feature]
            by_bin = cells[word].reshape(1 << self.widths[feature], -1)
            sums[self.starts[feature] : self.starts[feature + 1]] = by_bin.sum(axis=1)
            cells[word] = by_bin.sum(axis=0)
        return sums


def _find_run_starts(words: np.ndarray) -> np.ndarray:
    return np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0)).nonzero()[0]


def _sweep(
    histograms: Sequence[np.ndarray], words: np.ndarray, weights: np.ndarray
) -> None:
    for start in range(0, len(weights), _SWEEP_ROWS):
        batch = slice(start, start + _SWEEP_ROWS)
        for histogram, column in zip(histograms, words[:, batch]):
            np.add.at(histogram, column.astype(np.intp), weights[batch])
