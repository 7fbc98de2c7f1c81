"""Learners fitted together share the aggregation that computes training data distributions."""

from panelcast.models import binning
from panelcast.models.boosting import Boosting
from panelcast.models.forest import RandomForest
from panelcast.models.trees import BoostingSettings
from panelcast.operators.evaluation import fit_models, predict
from panelcast.operators.splits import get_training_rows


def test_learners_with_same_columns_share_one_aggregation(seasonal, monkeypatch):
    learners = {
        "forest": RandomForest(n_trees=3, max_depth=2),
        "boosted": Boosting(
            settings=BoostingSettings(n_trees=2, max_depth=2), max_bins=16
        ),
        "narrow": RandomForest(("revenue_lag1",), n_trees=3, max_depth=1),
    }
    exact_sum, sum_calls = binning.exact_sum, []
    monkeypatch.setattr(
        binning, "exact_sum", lambda col: sum_calls.append(col) or exact_sum(col)
    )
    models = fit_models(learners, seasonal)
    assert len(sum_calls) == 2
    for name, learner in learners.items():
        standalone = learner.fit(get_training_rows(seasonal))
        assert (
            predict(models[name], seasonal).collect()
            == predict(standalone, seasonal).collect()
        )
    assert len(sum_calls) == 2 + 3
