"""Histogram-based stochastic gradient boosting with squared error loss (Friedman, 2002).

Rows are processed in place. Each pass returns histograms, whose size is independent of the row
count, and these are used to split one tree level. The last level's histograms also give the leaf
values. Each tree is fitted to the residuals of all earlier trees, using its own subsample of the
rows.
"""

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

import numpy as np

from formcast.models import blocks
from formcast.models.blocks import RESOLUTION, BinnedTree, Block, HistogramRequest
from formcast.models.packing import Packing
from formcast.models.trees import Trees

# Persisting residuals costs about as much as reapplying a tree to them for this many passes.
_PASSES_PER_UPDATE = 3


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. The defaults are those of the points model.

    ``subsample`` is the probability that a row is sampled for a given tree, and ``bins`` is
    the maximum number of bins per feature.
    """

    trees: int = 300
    depth: int = 3
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42
    bins: int = 128

    def __post_init__(self):
        if min(self.trees, self.learning_rate) <= 0:
            raise ValueError("trees and learning_rate must be positive.")
        if not (1 <= self.depth <= 8 and 2 <= self.bins <= 255):
            raise ValueError("depth must be from 1 to 8, and bins from 2 to 255.")
        if not 0 < self.subsample <= 1:
            raise ValueError("subsample must be above 0, and 1 at most.")


class TrainingRows(Protocol):
    """Storage-agnostic access to the blocks of training rows for models keyed by integer ID."""

    def total(
        self,
        map_func: Callable[[Block], dict[int, Any]],
        reduce_func: Callable = operator.add,
    ) -> dict[int, Any]:
        """Apply ``map_func`` to every block and reduce the results by model, in one pass."""

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace each block with the result of ``transform``."""


def fit_boosted_trees(
    rows: TrainingRows,
    settings: Mapping[int, BoostingConfig],
    passes_per_update: int | None = None,
    ignored: Collection[tuple[int, int]] = (),
) -> dict[int, Trees]:
    """Fit several models together, using no more passes than the largest one needs.

    Models without training rows are omitted. Each model gets the same bins as if fitted alone; rows
    are binned once, on the union of all models' edges. ``passes_per_update`` sets how often
    finished trees are applied to the stored residuals, which affects performance but not results.
    ``ignored`` lists (model, feature) pairs excluded from splitting; each gets a single bin.
    """
    stats = rows.total(blocks.take_census, blocks.merge_censuses)
    bases = {
        n: float(_round_to_resolution(label_sum / n_rows))
        for n, (n_rows, label_sum, _) in stats.items()
    }
    edges = {
        n: [
            _compute_bin_edges(
                *feature_stats, 1 if (n, feature) in ignored else settings[n].bins
            )
            for feature, feature_stats in enumerate(value_counts)
        ]
        for n, (_, _, value_counts) in stats.items()
    }
    shared_edges = [
        np.unique(np.concatenate(feature_edges))
        for feature_edges in zip(*edges.values())
    ]
    max_rows = max((n_rows for n_rows, _, _ in stats.values()), default=0)
    packing = Packing.of(list(map(len, shared_edges)), max_rows)
    ensembles = {n: _Ensemble(settings[n], edges[n], shared_edges) for n in stats}
    first_bins = {
        n: ensemble.first_bins(packing.starts) for n, ensemble in ensembles.items()
    }

    rows.update(
        partial(blocks.binned, edges=shared_edges, bases=bases, packing=packing)
    )
    n_applied, passes = dict.fromkeys(ensembles, 0), 0
    while active := {
        n: ensemble for n, ensemble in ensembles.items() if ensemble.is_growing
    }:
        pending = {
            n: ensemble.binned_trees[n_applied[n] :] for n, ensemble in active.items()
        }
        scheduled = _select_models_for_pass(active)
        if passes >= (passes_per_update or _PASSES_PER_UPDATE) and any(
            pending[n] for n in scheduled
        ):
            rows.update(partial(blocks.advanced, trees=pending, packing=packing))
            n_applied = {
                n: len(ensemble.binned_trees) for n, ensemble in active.items()
            }
            pending, passes = dict.fromkeys(active, ()), 0
        requests = {n: ensemble.question() for n, ensemble in scheduled.items()}
        layout = {"packing": packing, "first_bins": first_bins}
        sums = rows.total(
            partial(blocks.histograms, trees=pending, questions=requests, **layout)
        )
        for n, ensemble in scheduled.items():
            ensemble.split_level(sums[n])
        passes += 1
    return {n: ensemble.trees(bases[n]) for n, ensemble in ensembles.items()}


def get_subsample_params(settings: BoostingConfig) -> list[tuple[int, int]]:
    """Return each tree's odd multiplier and threshold for hash-based row subsampling."""
    random_ints = np.random.default_rng(settings.seed).integers(
        2**63, size=settings.trees
    )
    threshold = max(int(settings.subsample * 2**64) - 1, 0)
    return [(2 * value + 1, threshold) for value in random_ints.tolist()]


class _Ensemble:
    """A model's training state between passes: its finished trees and the tree in progress.

    A ``slot`` indexes the concatenated bins of all features and denotes the split after that bin.
    """

    def __init__(
        self,
        settings: BoostingConfig,
        edges: list[np.ndarray],
        shared_edges: list[np.ndarray],
    ):
        self._settings = settings
        self._draws = get_subsample_params(settings)
        self._feature_of_slot = np.repeat(np.arange(len(edges)), list(map(len, edges)))
        self._threshold_of_slot = np.concatenate(edges)
        self._cut_of_slot = np.concatenate(
            list(map(np.searchsorted, shared_edges, edges))
        )
        self.binned_trees: list[BinnedTree] = []
        self._finished = []
        self._slots = []
        self._wanted = [0]
        self._sums = None

    @property
    def is_growing(self) -> bool:
        return len(self._finished) < self._settings.trees

    @property
    def level(self) -> int:
        return len(self._slots).bit_length()

    @property
    def passes_left(self) -> int:
        return (
            self._settings.trees - len(self._finished)
        ) * self._settings.depth - self.level

    def first_bins(self, starts: Sequence[int]) -> np.ndarray:
        """Return the index of the first shared bin in each of this model's bins."""
        ends = np.take(starts, self._feature_of_slot) + self._cut_of_slot + 1
        return np.append(0, ends[:-1]).astype(np.min_scalar_type(ends[-1]))

    def question(self) -> HistogramRequest:
        """Request histograms for the smaller children only; siblings are derived by subtraction."""
        return *self._draws[len(self._finished)], *self._splits(), self._wanted

    def split_level(self, histograms: np.ndarray) -> None:
        if self._slots:
            is_left = np.remainder(self._wanted, 2)[:, None] == 0
            left = np.where(is_left, histograms, self._sums - histograms)
            histograms = np.stack([left, self._sums - left], axis=1).reshape(
                2 * len(left), -1
            )
        best_slots, child_sums = _best_splits(histograms, self._feature_of_slot)
        right_is_smaller = child_sums[:, 1].real < child_sums[:, 0].real
        self._slots, self._sums = self._slots + best_slots.tolist(), histograms
        self._wanted = (2 * np.arange(len(best_slots)) + right_is_smaller).tolist()
        if child_sums.size == 2**self._settings.depth:
            self._end_tree(child_sums.ravel())

    def trees(self, base_score: float) -> Trees:
        slots, sizes, leaf_values = map(np.array, zip(*self._finished))
        values, gains = _compute_node_stats(
            sizes, leaf_values, self._settings.learning_rate
        )
        features = self._feature_of_slot[slots]
        thresholds = self._threshold_of_slot[slots]
        return Trees(base_score, features, thresholds, values, gains)

    def _end_tree(self, leaf_sums: np.ndarray) -> None:
        values = _round_to_resolution(
            self._settings.learning_rate
            * leaf_sums.imag
            / np.maximum(leaf_sums.real, 1)
        )
        self._finished.append((self._slots, leaf_sums.real, values))
        self.binned_trees.append((*self._splits(), values.tolist()))
        self._slots, self._wanted = [], [0]

    def _splits(self) -> tuple[list[int], list[int]]:
        return (
            self._feature_of_slot[self._slots].tolist(),
            self._cut_of_slot[self._slots].tolist(),
        )


def _select_models_for_pass(active: Mapping[int, _Ensemble]) -> Mapping[int, _Ensemble]:
    """Select models for the next pass. Those with fewer passes left wait for deeper trees to end.

    The models then start their next trees together and share a single residual update.
    """
    if not any(ensemble.level for ensemble in active.values()):
        return active
    max_passes = max(ensemble.passes_left for ensemble in active.values())
    return {
        n: model
        for n, model in active.items()
        if model.level or model.passes_left == max_passes
    }


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Compute upper edges of roughly equal-frequency bins, midway between adjacent values."""
    edges = (values[:-1] + values[1:]) / 2
    if len(values) > bins:
        quantile = (np.cumsum(counts) - counts / 2) * bins // counts.sum()
        edges = edges[np.diff(quantile) > 0]
    return np.append(edges, np.inf).astype(values.dtype)


def _best_splits(
    sums: np.ndarray, feature_of_slot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain slot and the sums of its left and right children.

    A node with no gain gets the last slot, which sends every row left.
    """
    total = sums[:, feature_of_slot == 0].sum(axis=1, keepdims=True)
    # The cumulative sum includes the node's total once for each preceding feature.
    left = sums.cumsum(axis=1) - total * feature_of_slot
    right = total - left
    n_pairs = left.real * right.real
    scaled_diff = left.imag * right.real - right.imag * left.real
    gain = np.where(n_pairs > 0, scaled_diff**2, 0) / np.maximum(n_pairs, 1)
    best_slots = np.where(
        gain.any(axis=1), gain.argmax(axis=1), len(feature_of_slot) - 1
    )
    nodes = np.arange(len(sums))
    return best_slots, np.stack(
        [left[nodes, best_slots], right[nodes, best_slots]], axis=1
    )


def _compute_node_stats(
    sizes: np.ndarray, leaf_values: np.ndarray, learning_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's mean value and each split's reduction in squared error."""
    values, gains = [leaf_values], []
    while sizes.shape[1] > 1:
        left = values[0][:, ::2]
        right = values[0][:, 1::2]
        n_right = sizes[:, 1::2]
        sizes = sizes[:, ::2] + n_right
        right_fraction = n_right / np.maximum(sizes, 1)
        values.insert(0, left + right_fraction * (right - left))
        gains.insert(
            0, sizes * right_fraction * (1 - right_fraction) * (right - left) ** 2
        )
    return np.hstack(values), np.hstack(gains) * (2 / learning_rate - 1)


def _round_to_resolution(value: np.ndarray | float) -> np.ndarray:
    return np.round(value / RESOLUTION) * RESOLUTION
