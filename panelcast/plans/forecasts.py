"""Queries that forecast the next three months and format the results for planners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import ForecastConfig
from panelcast.models.base import PREDICTION
from panelcast.models.boosting import Boosting
from panelcast.models.explanations import explain
from panelcast.models.ridge import Ridge
from panelcast.operators import cold_start, forecasting, purchasing, reports
from panelcast.operators.features import add_features, build_features
from panelcast.operators.forecasting import fit_and_forecast, format_forecast_output
from panelcast.operators.panel import fill_gaps, build_monthly_panel
from panelcast.operators.smoothing import forecast_holt_winters
from panelcast.operators.splits import get_holdout_rows, get_training_rows
from panelcast.plans.inputs import (
    open_store,
    retail_orders,
    load_retail_panel,
    build_ridge_forecasts,
    materialize_retail_features,
)
from panelcast.plans.panel import lineitem_monthly_panel
from panelcast.sources.tables import read_table
from panelcast.storage import materialize

PER_STORE = ForecastConfig(keys=("store_id", "category"))
# Hold out the last seven complete months of the warehouse data.
WAREHOUSE = ForecastConfig(cutoff=date(2001, 1, 1))


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per category with the ridge baseline."""
    return format_forecast_output(build_ridge_forecasts(spark, data_dir))


def forecast_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the forecast as a category-by-month matrix and return it in long format."""
    store = open_store(spark, output_dir, "matrix")
    matrix = reports.forecast_matrix(build_ridge_forecasts(spark, data_dir))
    store.commit(replace={"forecast_matrix": matrix})
    return reports.unpivot_forecast_matrix(store.read("forecast_matrix"))


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the category forecasts per month and format the totals as currency."""
    return reports.forecast_totals(build_ridge_forecasts(spark, data_dir))


def approx_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with 80% prediction intervals based on the ridge model's test errors."""
    features = materialize_retail_features(spark, data_dir)
    model = Ridge().fit(get_training_rows(features))
    forecasts = format_forecast_output(forecasting.forecast(model, features))
    return forecasting.add_error_bands(
        forecasts, model.transform(get_holdout_rows(features))
    )


def store_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months per store and category with a single pooled ridge model."""
    panel = build_monthly_panel(retail_orders(spark, data_dir), PER_STORE.keys)
    return format_forecast_output(
        fit_and_forecast(Ridge(), build_features(panel, PER_STORE), PER_STORE)
    )


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up store forecasts by territory, department and chain so that all levels reconcile."""
    return reports.forecast_rollup(
        store_category_forecast(spark, data_dir),
        read_table(spark, data_dir, "retail_stores"),
        read_table(spark, data_dir, "category_catalog"),
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months, feeding each ridge prediction into the next month's features."""
    panel = materialize(load_retail_panel(spark, data_dir), "panel")
    model = Ridge().fit(get_training_rows(build_features(panel)))
    origins = forecasting.get_latest_per_series(
        forecasting.add_revenue_history(add_features(panel))
    )
    return forecasting.recursive_forecast(model, origins)


def smoothing_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months per category with Holt-Winters smoothing as a univariate baseline."""
    return forecast_holt_winters(fill_gaps(load_retail_panel(spark, data_dir)))


def lineitem_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per part type from the warehouse tables."""
    features = build_features(lineitem_monthly_panel(spark, data_dir), WAREHOUSE)
    return format_forecast_output(fit_and_forecast(Ridge(), features, WAREHOUSE))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months from department seasonality for categories with too little history."""
    feature_panel = add_features(load_retail_panel(spark, data_dir))
    return cold_start.cold_start_forecast(
        feature_panel, read_table(spark, data_dir, "category_catalog")
    )


def purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ridge forecast into purchase quantities and budgets at recent prices."""
    forecasts = build_ridge_forecasts(spark, data_dir)
    return purchasing.build_purchase_plan(forecasts, retail_orders(spark, data_dir))


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-feature contributions to each boosted-tree forecast."""
    features = materialize_retail_features(spark, data_dir)
    train = get_training_rows(features)
    future_features = forecasting.future_features(
        forecasting.get_latest_per_series(features)
    )
    contributions = explain(Boosting().fit(train), train, future_features)
    return contributions.withColumnRenamed(PREDICTION, "forecast").select(
        "category",
        "horizon",
        "feature",
        "feature_value",
        "contribution",
        "base_value",
        "forecast",
    )
