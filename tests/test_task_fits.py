"""Check that single-task training, used for typical league sizes, avoids repeated tree traversals."""

import numpy as np

from formcast.models.blocks import build_block
from formcast.models.boosting import BoostingConfig, fit_boosted_trees
from formcast.models.packing import Packing
from formcast.models.passes import TaskRows


def test_caching_residuals_traverses_each_tree_once_without_changing_model(monkeypatch):
    rng = np.random.default_rng(6)
    config = BoostingConfig(trees=20)
    traversed_tree_sizes = []
    columns = rng.random((4, 300))
    random_draws = rng.integers(-(2**63), 2**63, 300)
    block = build_block(
        columns, random_draws, {0: np.round(9 * columns[0] * columns[1])}
    )
    expected = fit_boosted_trees(TaskRows(block), {0: config})[0]
    original_leaves = Packing.leaves

    def spy_leaves(packing, packed, features, thresholds):
        traversed_tree_sizes.append(len(features))
        return original_leaves(packing, packed, features, thresholds)

    monkeypatch.setattr(Packing, "leaves", spy_leaves)
    actual = fit_boosted_trees(TaskRows(block), {0: config}, config.depth)[0]
    assert traversed_tree_sizes.count(2**config.depth - 1) == config.trees - 1
    for actual_field, expected_field in zip(actual, expected):
        np.testing.assert_array_equal(actual_field, expected_field)
