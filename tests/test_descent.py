"""Test that tree traversal splits row sets in place."""

import tracemalloc

import numpy as np

from panelcast.models.descent import RowSets
from panelcast.models.trees import nodes_reached, route_rows

N_ROWS, DEPTH = 40_001, 8


def test_traversal_uses_about_one_bit_per_row_per_split():
    rng = np.random.default_rng(12)
    bins = rng.integers(16, size=(16, N_ROWS), dtype=np.uint8)
    (feature, threshold), row_sets = rng.integers(
        16, size=(2, 2**DEPTH - 1)
    ), RowSets(bins)
    tracemalloc.start()
    try:
        actual = nodes_reached(bins, feature, threshold, DEPTH, row_sets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = route_rows(
        bins.T, feature, threshold, np.zeros(N_ROWS, int), range(DEPTH)
    )
    np.testing.assert_array_equal(actual, expected)
    assert peak_bytes < 1.25 * N_ROWS * 2**DEPTH / 8
