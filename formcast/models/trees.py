"""Fixed-depth regression trees stored as arrays.

Nodes are numbered in level order, so the children of node ``n`` are ``2n + 1`` and ``2n + 2``. A
row goes to the right child if its value exceeds the threshold. A node with no useful split has a
threshold that no value exceeds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def leaves_of(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's 0-based leaf index in one tree. ``columns`` holds one array per feature."""
    split_masks = [
        columns[feature] > threshold for feature, threshold in zip(features, thresholds)
    ]
    return find_leaf_indices(split_masks, columns.shape[1])


def find_leaf_indices(split_masks: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Return each row's leaf index, given a mask per node of the rows that would go right."""
    leaf_indices = np.zeros(n_rows, np.uint8)
    path = []
    for level in range(len(split_masks).bit_length()):
        masks = split_masks[(1 << level) - 1 : (2 << level) - 1]
        for went_right in reversed(path):
            # Bitwise equivalent of ``np.where(went_right, b, a)``, but many times faster.
            masks = [
                a ^ (went_right & (a ^ b)) for a, b in zip(masks[::2], masks[1::2])
            ]
        path += masks
        leaf_indices += leaf_indices
        leaf_indices += path[-1].view(np.uint8)
    return leaf_indices


class Trees(NamedTuple):
    """A fitted ensemble. Every array has one row per tree.

    ``values`` is each node's contribution to a prediction (the average for internal nodes).
    ``gains`` is the reduction in squared error from each split.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    def first(self, n_trees: int) -> "Trees":
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        return Trees(self.base, *(array[:n_trees] for array in self[1:]))

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        return self.predict_after(columns, [len(self.values)])[0]

    def predict_after(
        self, columns: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Return staged predictions per tree count and row. Each tree is traversed only once."""
        total, start, predictions = np.full(columns.shape[1], self.base), 0, {}
        for count in sorted(tree_counts):
            for features, thresholds, values, _ in zip(
                *(array[start:count] for array in self[1:])
            ):
                total += values[len(features) :].take(
                    leaves_of(columns, features, thresholds)
                )
            predictions[count], start = total.copy(), count
        return np.array([predictions[count] for count in tree_counts])

    def changes_if_rolled(self, columns: np.ndarray) -> np.ndarray:
        """Return the prediction change per feature and row when using the previous row's value.

        Each tree is re-evaluated only for the features that it splits on.
        """
        deltas = np.zeros(columns.shape)
        n_rows = columns.shape[1]
        for features, thresholds, values in zip(
            self.features, self.thresholds, self.values
        ):
            split_masks = [
                columns[feature] > threshold
                for feature, threshold in zip(features, thresholds)
            ]
            leaf_values = values[len(features) :]
            baseline = leaf_values.take(find_leaf_indices(split_masks, n_rows))
            for feature in set(features):
                rolled = [
                    np.roll(mask, 1) if f == feature else mask
                    for f, mask in zip(features, split_masks)
                ]
                deltas[feature] += (
                    leaf_values.take(find_leaf_indices(rolled, n_rows)) - baseline
                )
        return deltas

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return, per row and feature, how much that feature's splits add to the prediction."""
        attributions = np.zeros(columns.shape)
        for features, thresholds, values in zip(
            self.features, self.thresholds, self.values
        ):
            path_attributions = np.zeros((len(values), len(columns)))
            for node in range(1, len(values)):
                parent = (node - 1) // 2
                path_attributions[node] = path_attributions[parent]
                path_attributions[node, features[parent]] += (
                    values[node] - values[parent]
                )
            leaves = leaves_of(columns, features, thresholds).astype(np.intp)
            for feature in set(features):
                attributions[feature] += path_attributions[
                    len(features) :, feature
                ].take(leaves)
        return attributions.T
