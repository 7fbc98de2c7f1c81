"""Block histograms are exact and avoid redundant aggregation for the largest nodes."""

from types import SimpleNamespace

import numpy as np
import pytest

from panelcast.models.bundles import FeatureBundles
from panelcast.models.descent import RowSets
from panelcast.models.trees import BoostingSettings, Ensemble, nodes_reached, route_rows

N_BINS = np.array([64, 63, 7, 2, 1, 12, 256, 16, 40, 64])
N_ROWS = 5000


@pytest.fixture
def block():
    """Return binned features, row seeds and residuals with a few large outliers."""
    rng = np.random.default_rng(11)
    bins = rng.integers(N_BINS[:, None], size=(len(N_BINS), N_ROWS)).astype(np.uint8)
    outliers = (bins[0] == 63) * 9e6 + (bins[1] == 0) * 7e6 + (bins[6] > 252) * 5e6
    seeds = rng.integers(2**64, size=N_ROWS, dtype=np.uint64)
    return bins, seeds, outliers + rng.normal(0, 1e3, N_ROWS)


def compute_reference_histograms(frontier, bins, seeds, residuals):
    histograms = []
    for tree, depth in enumerate(frontier.depth):
        root = np.zeros(N_ROWS, int)
        nodes = route_rows(
            bins.T, frontier.feature[tree], frontier.cut[tree], root, range(depth)
        )
        if 2**depth < frontier.leaf.shape[1]:
            weights = (np.rint(residuals) + 1j) * (
                frontier.scrambler[tree] * seeds <= frontier.sample_limit
            )
            histogram = np.zeros((2**depth, N_BINS.sum()), complex)
            for column, offset in zip(bins, frontier.starts):
                np.add.at(histogram, (nodes, offset + column), weights)
            histograms.append(histogram.ravel())
        residuals = (
            residuals - frontier.leaf[tree, nodes * (frontier.leaf.shape[1] >> depth)]
        )
    return np.concatenate(histograms)


@pytest.mark.parametrize(("max_depth", "head_start"), [(1, 1), (4, 1), (4, 4), (9, 2)])
def test_histograms_match_reference_when_models_share_a_block(
    block, max_depth, head_start
):
    bundles = FeatureBundles(*block[:2], N_BINS)
    for row_sample in (1, 0.8, 0.3):
        ensemble = Ensemble(
            BoostingSettings(5, max_depth, 0.5, row_sample), N_BINS, head_start
        )
        for step in range(ensemble.n_steps):
            frontier = ensemble.front(slice(ensemble.n_started(step)), step)
            histograms = frontier.histograms(*block, bundles)
            np.testing.assert_array_equal(
                histograms, compute_reference_histograms(frontier, *block)
            )
            ensemble.split(step, histograms)


def test_largest_nodes_are_not_aggregated_per_feature_and_tree(block, monkeypatch):
    add_at, update_sizes = np.add.at, []

    def spy_add_at(array, indices, weights):
        update_sizes.append(len(indices))
        add_at(array, indices, weights)

    ensemble = Ensemble(
        BoostingSettings(n_trees=12, feature_sample=1), N_BINS, head_start=1
    )
    for step in range(ensemble.n_steps):
        frontier = ensemble.front(slice(ensemble.n_started(step)), step)
        with monkeypatch.context() as patch:
            patch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
            histograms = frontier.histograms(*block)
        ensemble.split(step, histograms)
    assert sum(update_sizes) < 12 * 4 * len(N_BINS) * N_ROWS / 3


def test_dependent_features_are_aggregated_as_one_bundle(block, monkeypatch):
    bins, seeds, residuals = block
    month = bins[5]
    bins[2], bins[3] = month % 7, month > 8
    residuals = residuals + 1e7 * (bins[9] > 40)
    ensemble = Ensemble(
        BoostingSettings(1, 2, row_sample=1, feature_sample=1), N_BINS, head_start=1
    )
    ensemble.split(0, ensemble.front(slice(1), 0).histograms(bins, seeds, residuals))
    frontier = ensemble.front(slice(1), 1)
    add_at = np.add.at
    update_sizes = []

    def spy_add_at(array, indices, weights):
        update_sizes.append(len(weights))
        add_at(array, indices, weights)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
        histograms = frontier.histograms(bins, seeds, residuals)
    np.testing.assert_array_equal(
        histograms, compute_reference_histograms(frontier, bins, seeds, residuals)
    )
    assert update_sizes.count(np.count_nonzero(bins[9] > 40)) == len(N_BINS) - 3


def test_each_split_condition_is_evaluated_once_per_block(monkeypatch):
    rng = np.random.default_rng(2)
    packbits = np.packbits
    mask_sizes = []
    bins = rng.integers(4, size=(3, 1001), dtype=np.uint8)
    monkeypatch.setattr(
        np, "packbits", lambda mask: mask_sizes.append(len(mask)) or packbits(mask)
    )
    row_sets = RowSets(bins)
    for feature, cut in zip(
        rng.integers(3, size=(20, 63)), rng.choice([0, 1, 2, 255], (20, 63))
    ):
        expected = route_rows(bins.T, feature, cut, np.zeros(1001, int), range(6))
        np.testing.assert_array_equal(
            nodes_reached(bins, feature, cut, 6, row_sets), expected
        )
    assert mask_sizes == [1001] * 3 * 4
