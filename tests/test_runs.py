"""Check that pre-aggregating rows by low-cardinality features leaves histograms unchanged."""

import numpy as np

from formcast.models import blocks, packing
from formcast.models.packing import Packing
from tests.test_pass_costs import spy_on

CARDINALITIES = [100, 3, 100, 2, 5]


def test_low_cardinality_features_are_scanned_once_per_combination(monkeypatch):
    rng, num_rows = np.random.default_rng(5), 9_000
    columns = np.array(
        [rng.integers(cardinality, size=num_rows) for cardinality in CARDINALITIES]
    )
    targets = rng.integers(-3, 20, num_rows)
    layout = Packing.of(CARDINALITIES, num_rows)
    block = blocks.build_block(columns * 1.0, np.arange(num_rows), {0: targets * 1.0})
    packed, row_indices, models = blocks.binned(
        block, list(map(np.arange, CARDINALITIES)), {0: 0}, layout
    )
    np.testing.assert_array_equal(
        models[0][2] * blocks.RESOLUTION, targets[row_indices]
    )

    sweep_calls = spy_on(monkeypatch, packing, "_sweep")
    bins_per_feature = np.diff(layout.starts)
    expected = [
        np.bincount(column, targets, num_bins)
        for column, num_bins in zip(columns, bins_per_feature)
    ]
    np.testing.assert_array_equal(
        layout.histogram(packed, targets[row_indices]), np.concatenate(expected)
    )
    assert [words.shape for _, words, _ in sweep_calls] == [
        (1, 3 * 2 * 5),
        (1, num_rows),
    ]
