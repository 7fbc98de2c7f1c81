"""Test that scoring on binned features (threshold ranks) matches scoring on raw values."""

import numpy as np
import pytest

from panelcast.models import boosted_model
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.trees import BoostingSettings, nodes_reached, route_rows


@pytest.mark.parametrize(("n_thresholds", "n_bytes"), [(63, 1), (256, 2), (900, 2)])
def test_scoring_on_compact_bins_matches_raw_values(monkeypatch, n_thresholds, n_bytes):
    rng, shape = np.random.default_rng(13), (200, 63)
    thresholds = np.append(np.arange(n_thresholds - 1) - 9.0, np.inf)
    splits = rng.integers(3, size=shape), rng.choice(thresholds, shape), np.zeros(shape)
    leaves = rng.random((200, 64))
    model = BoostedModel(tuple("abcd"), 5.0, BoostingSettings(200, 6), *splits, leaves)
    values = rng.choice([*thresholds, *thresholds + 0.5], (600, 4))
    values[:90] = rng.choice([np.nan, np.inf, -np.inf, -0.0, 7], (90, 4))
    item_sizes = set()

    def record_item_size(bins, *args):
        item_sizes.add(bins.itemsize)
        return nodes_reached(bins, *args)

    monkeypatch.setattr(boosted_model, "nodes_reached", record_item_size)
    expected = np.full(600, 5.0)
    trees = zip(
        model.stages(values), model.feature, model.threshold, leaves, strict=True
    )
    for stage, feature, threshold, leaf in trees:
        expected += leaf[
            route_rows(values, feature, threshold, np.zeros(600, int), range(6))
        ]
        np.testing.assert_array_equal(stage, expected)
    assert item_sizes == {n_bytes}
    assert model.predict(values[:0]).shape == (0,)
