"""Queries that compare teams' revenue plans with the forecast and derive seller targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.ridge import Ridge
from panelcast.operators import planning, sellers
from panelcast.operators.splits import get_holdout_rows
from panelcast.plans.inputs import (
    retail_orders,
    load_retail_panel,
    build_ridge_forecasts,
    fit_and_score,
)
from panelcast.sources.tables import read_table
from panelcast.storage import materialize


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, MAE, R-squared and MAPE of each team's plans per category."""
    return planning.compute_plan_accuracy(
        _load_current_plans(spark, data_dir), load_retail_panel(spark, data_dir)
    )


def plan_vs_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plan errors with ridge model errors per team and test month."""
    test_predictions = get_holdout_rows(fit_and_score(Ridge(), spark, data_dir))
    return planning.compare_plan_and_model_errors(
        _load_current_plans(spark, data_dir), test_predictions
    )


def forecast_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's current plan to the forecast and compute the gap between them."""
    return planning.compute_plan_gaps(
        _load_current_plans(spark, data_dir), build_ridge_forecasts(spark, data_dir)
    )


def seller_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate category forecasts to monthly seller targets in proportion to recent sales."""
    forecasts = materialize(build_ridge_forecasts(spark, data_dir), "forecasts")
    return sellers.seller_targets(forecasts, retail_orders(spark, data_dir))


def _load_current_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.current_plans(read_table(spark, data_dir, "revenue_plans"))
