"""Tree models score rows in full blocks, even when Spark's Arrow batches are small."""

import numpy as np
import pytest

from panelcast.models import boosted_model, forest_trees
from panelcast.models.boosting import Boosting
from panelcast.models.descent import RowSets
from panelcast.models.forest import RandomForest
from panelcast.models.trees import BoostingSettings
from tests.sessions import configured


@pytest.mark.parametrize(
    ("learner", "module"),
    [
        (Boosting(settings=BoostingSettings(n_trees=3, max_depth=2)), boosted_model),
        (RandomForest(n_trees=3, max_depth=2), forest_trees),
    ],
)
def test_small_batches_are_combined_for_scoring(
    spark, seasonal, monkeypatch, learner, module
):
    model = learner.fit(seasonal)
    df = seasonal.coalesce(1)
    expected = model.transform(df).collect()
    n_blocks = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        module, "RowSets", lambda bins: n_blocks.add(1) or RowSets(bins)
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert model.transform(df).collect() == expected
        assert n_blocks.value == 1
        monkeypatch.setattr("panelcast.models.binning.SCORING_ROWS", 48)
        assert model.transform(df).collect() == expected
        assert n_blocks.value == 1 + np.ceil(len(expected) / 48)
