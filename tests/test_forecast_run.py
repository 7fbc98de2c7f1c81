"""End-to-end tests for the forecast job and CLI commands."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from panelcast.cli import main
from panelcast.config import ForecastConfig
from panelcast.jobs.forecast_run import CandidateLearners, read_forecast, run_forecast
from panelcast.models.boosting import Boosting
from panelcast.models.forest import RandomForest
from panelcast.models.ridge import Ridge
from panelcast.models.trees import BoostingSettings
from panelcast.operators.forecasting import future_features, get_latest_per_series
from panelcast.operators.splits import get_training_rows
from panelcast.storage import Store
from panelcast.storage.scratch import get_shared_directory
from tests.by_hand import ridge_by_least_squares, rmse
from tests.comparing import QUERIES
from tests.samples import make_df, make_seasonal_orders
from tests.sessions import stopping_at_commit

EXPECTED_ROW_COUNTS = {
    "panel_profile": 1,
    "split_summary": 2,
    "metrics": 6,
    "scorecard": 3,
    "boosting_scores": 128,
    "boosting_settings": 1,
    "top_features": 12,
    "test_pairs": 42,
    "timeline": 174 + 2 * 42,
    "forecast": 18,
    "forecast_matrix": 6,
    "forecast_totals": 3,
}


def test_failed_run_preserves_last_committed_outputs(spark, tmp_path):
    orders = make_df(spark, "retail_orders", make_seasonal_orders())
    fast_learners = replace(
        CandidateLearners.standard(),
        forest=RandomForest(n_trees=5),
        candidates=[BoostingSettings(n_trees=5)],
        fold_by_time=True,
    )

    def run(horizon):
        config = ForecastConfig(keys=("store_id", "category"), horizon=horizon)
        run_forecast(orders, Store(spark, tmp_path), config, fast_learners)

    def count_output_rows():
        store = Store(spark, tmp_path)
        return read_forecast(store).count(), store.read("forecast_totals").count()

    run(horizon=1)
    with stopping_at_commit(1):
        run(horizon=2)
    assert count_output_rows() == (6, 1)
    run(horizon=2)
    assert count_output_rows() == (12, 2)


@pytest.mark.parametrize(
    ("winner", "ridge", "settings"),
    [
        ("ridge", Ridge(), BoostingSettings(n_trees=1)),
        (
            "boosted_trees",
            Ridge(penalty=1e6),
            BoostingSettings(n_trees=8, learning_rate=0.5),
        ),
    ],
)
def test_publishes_best_model_forecast_and_cleans_up_scratch_tables(
    spark, seasonal, tmp_path, winner, ridge, settings
):
    shared_dir = Path(get_shared_directory(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("panelcast-*"))
    store = Store(spark, tmp_path)
    learners = CandidateLearners(
        ridge, RandomForest(n_trees=1, max_depth=1), Boosting(), [settings]
    )
    run_forecast(
        make_df(spark, "retail_orders", make_seasonal_orders()),
        store,
        contenders=learners,
    )
    assert set(shared_dir.glob("panelcast-*")) == paths_before

    future = (
        future_features(get_latest_per_series(seasonal))
        .orderBy("category", "horizon")
        .toPandas()
    )
    if winner == "ridge":
        expected = ridge_by_least_squares(get_training_rows(seasonal).toPandas())[1](
            future
        )
    else:
        model = Boosting(settings=settings).fit(get_training_rows(seasonal))
        expected = model.predict(future[list(model.features)].to_numpy(float))
    published = read_forecast(store).orderBy("category", "horizon").toPandas()
    assert set(published.model) == {winner}
    np.testing.assert_allclose(published.forecast, expected, rtol=0, atol=0.00501)


def test_query_and_list_commands(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    store_path = str(tmp_path / "kept")
    main(
        [
            "query",
            "ridge_predictions",
            small_dir,
            "--output",
            output_path,
            "--store",
            store_path,
        ]
    )
    assert "prediction" in spark.read.parquet(output_path).columns
    assert Store(spark, store_path).tables == ["ridge_model"]
    with pytest.raises(SystemExit, match="does not take --store"):
        main(["query", "split_summary", small_dir, "--store", store_path])
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
