"""Test that forest histograms match row-by-row aggregation without storing a node ID per row."""

import numpy as np
import pytest

from panelcast.models import forest_trees
from panelcast.models.descent import RowSets
from panelcast.models.forest_trees import Trees

N_ROWS, WIDTH = 500, 64


@pytest.fixture
def bag():
    rng = np.random.default_rng(6)
    bins = rng.integers(WIDTH, size=(5, N_ROWS), dtype=np.uint8)
    return bins, rng.lognormal(5, 2, N_ROWS), rng.poisson(1, N_ROWS).astype(np.uint8)


def test_leaf_indices_use_one_byte_per_row(bag):
    children = np.array([[1, 2], [1, 1], [2, 2]])
    stump = Trees(
        1, 1, np.array([3, 0, 0]), np.array([20, 0, 0]), children, np.zeros(3)
    )
    leaves, leaf_indices = stump.leaves(0, RowSets(bag[0]))
    assert leaf_indices.nbytes == N_ROWS
    np.testing.assert_array_equal(leaves[leaf_indices], np.where(bag[0][3] > 20, 2, 1))


@pytest.mark.parametrize("lines", [[0], [-1, 0], [2, 0, -1, 1], [1, 1, 0, -1]])
def test_active_leaf_moments_match_row_by_row_aggregation(bag, lines):
    bins, target, weights = bag
    lines, leaf_indices = np.array(lines, np.int32), (
        np.arange(N_ROWS) % len(lines)
    ).astype(np.uint8)
    features = np.array([[4, 0], [1, 4], [2, 3]])[: lines.max() + 1]
    expected = np.zeros((3, *features.shape, WIDTH))
    for row in np.flatnonzero(lines[leaf_indices] >= 0):
        node = lines[leaf_indices[row]]
        total = weights[row] * target[row]
        for slot, feature in enumerate(features[node]):
            expected[:, node, slot, bins[feature, row]] += (
                weights[row],
                total,
                total * target[row],
            )
    actual = forest_trees._count(bag, leaf_indices, lines, features, WIDTH)
    np.testing.assert_array_equal(
        forest_trees._merge_histograms([actual], expected.shape[1:]), expected
    )
