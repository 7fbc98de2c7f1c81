"""Tests for holdout accuracy and consistency across tree model queries, using full settings."""

from datetime import date

import numpy as np
import pytest

from panelcast.config import DEFAULT
from panelcast.jobs.forecast_run import CandidateLearners
from panelcast.operators.evaluation import errors_by
from panelcast.operators.splits import get_training_rows
from tests.by_hand import rmse, split_train_test
from tests.comparing import QUERIES
from tests.samples import make_edge_case_orders, order, write_tables

pytestmark = pytest.mark.usefixtures("shared_fits")

KEY_COLUMNS = ["category", "period"]


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    cache = {}

    def run_query(name):
        if name not in cache:
            cache[name] = QUERIES[name](spark, medium_dir).toPandas()
        return cache[name]

    return run_query


@pytest.mark.parametrize("name", ["random_forest", "boosted_trees"])
def test_trees_outperform_mean_baseline_on_both_splits(result, name):
    scored = result(name).merge(
        result("build_features"), on=[*KEY_COLUMNS, "revenue"], validate="1:1"
    )
    assert len(scored) == len(result("build_features"))
    train, test = split_train_test(scored)
    metrics = result("compare_models").set_index(["model", "split"])
    for split, split_pdf in {"train": train, "test": test}.items():
        split_rmse = rmse(split_pdf.revenue, split_pdf.prediction)
        assert set(split_pdf.split) == {split}
        assert split_rmse < 0.8 * rmse(split_pdf.revenue, train.revenue.mean())
        assert metrics.rmse[name, split] == pytest.approx(split_rmse, rel=1e-9)


@pytest.mark.parametrize("name", ["random_forest", "boosted_trees"])
def test_trees_fit_edge_case_orders_without_test_set_leakage(
    spark, tmp_path_factory, name
):
    def score_orders(orders):
        data_dir = write_tables(
            tmp_path_factory.mktemp("orders"), {"retail_orders": orders}
        )
        return split_train_test(
            QUERIES[name](spark, data_dir).toPandas().sort_values(KEY_COLUMNS)
        )

    orders = make_edge_case_orders()
    train, test = score_orders(orders)
    assert rmse(test.revenue, test.prediction) < rmse(
        test.revenue, train.revenue.mean()
    )
    rescored_train, _ = score_orders([*orders, order("Café", date(2024, 7, 1), 1e6)])
    assert rescored_train.prediction.tolist() == train.prediction.tolist()


def test_all_reports_use_model_with_lowest_test_rmse(result):
    metrics = result("compare_models")
    scored = result("actual_vs_predicted")
    best = metrics[metrics.split == "test"].sort_values("rmse").iloc[0]
    assert metrics[metrics.is_winner].model.tolist() == [best.model] * 2
    assert set(scored.model) == set(result("forecast").model) == {best.model}
    assert result("best_model").model.tolist() == [best.model]
    assert rmse(scored.revenue, scored.prediction) == pytest.approx(best.rmse, rel=1e-9)
    assert set(scored.axis_max) == {
        1.05 * max(scored.revenue.max(), scored.prediction.max())
    }
    assert len(result("forecast")) == 3 * result("build_features").category.nunique()


def test_forecast_matches_best_model_predictions(spark, medium_dir, result):
    forecast = result("forecast")
    learner = CandidateLearners.standard().by_name()[forecast.model[0]]
    model = learner.fit(get_training_rows(QUERIES["build_features"](spark, medium_dir)))
    scored = model.transform(QUERIES["future_features"](spark, medium_dir)).toPandas()
    joined = scored.merge(forecast, "outer", on=["category", "horizon"])
    assert ((joined.forecast - joined.prediction).abs() < 0.00501).all()


def test_base_value_and_contributions_sum_to_forecast(result):
    explanations, (train, _) = result("forecast_explanations"), split_train_test(
        result("boosted_trees")
    )
    future = result("future_features").set_index(["category", "horizon"]).sort_index()
    wide = explanations.pivot(index=["category", "horizon"], columns="feature")
    features = list(DEFAULT.features)
    np.testing.assert_array_equal(wide.feature_value[features], future[features])
    np.testing.assert_allclose(explanations.base_value, train.prediction.mean())
    reconstructed = wide.contribution.sum(axis=1) + explanations.base_value[0]
    np.testing.assert_allclose(reconstructed, wide.forecast.max(axis=1), atol=1e-6)
    assert wide.contribution.abs().mean().idxmax().startswith(("revenue_", "orders_"))


def test_feature_importances_are_normalized_and_ranked(result):
    ranking = result("feature_importance").sort_values("importance_rank")
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance.is_monotonic_decreasing and ranking.importance.min() >= 0
    assert ranking.is_top.tolist() == [True] * 12 + [False] * 5
    assert "history" in ranking.family[:3].tolist()
    assert sorted(result("top_features").feature) == sorted(ranking.feature[:12])
    families = result("feature_family").set_index("family").importance.to_dict()
    assert families == pytest.approx(
        ranking.groupby("family").importance.sum().to_dict()
    )
