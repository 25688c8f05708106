"""Tests that prediction deltas from permuting a feature exactly match rescoring the rows."""

import numpy as np

from formcast.models.blocks import build_block
from formcast.models.boosting import BoostingConfig, fit_boosted_trees
from formcast.models.passes import TaskRows


def test_deltas_from_trees_using_permuted_feature_match_full_rescoring():
    rng = np.random.default_rng(5)
    columns = rng.integers(9, size=(12, 400)).astype(np.float32)
    columns[3] = 1
    labels = columns[0] * columns[1] + rng.integers(9, size=400)
    block = build_block(columns, rng.integers(-(2**63), 2**63, 400), {0: labels})
    trees = fit_boosted_trees(TaskRows(block), {0: BoostingConfig()})[0]
    deltas = trees.changes_if_rolled(columns)
    assert deltas[0].any() and not deltas[3].any()
    for feature, delta in enumerate(deltas):
        permuted = columns.copy()
        permuted[feature] = np.roll(columns[feature], 1)
        np.testing.assert_array_equal(
            trees.predict(columns) + delta, trees.predict(permuted)
        )
