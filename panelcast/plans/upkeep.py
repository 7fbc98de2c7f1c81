"""Queries that incrementally update a stored table in batches and return its contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.feature_table import FeatureTable
from panelcast.jobs.forecast_history import ForecastHistory, ForecastVintages
from panelcast.jobs.model_registry import ModelRegistry
from panelcast.jobs.order_repair import BRIDGE, repair_orders
from panelcast.jobs.order_table import OrderTable
from panelcast.jobs.panel_table import PanelTable, split_loads_by_arrival
from panelcast.models.ridge import Ridge
from panelcast.plans.inputs import (
    open_store,
    load_retail_features,
    retail_orders,
    load_retail_panel,
)
from panelcast.sources.tables import read_table

# Cutoff dates for incremental loads, also used as forecast run dates.
MONTH_STARTS = (date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1))
# Run dates whose forecasts are stored as separate vintages.
VINTAGE_DATES = (*(date(2024, month, 1) for month in range(6, 11)), *MONTH_STARTS)


def upsert_monthly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert four loads of new and late orders into the stored monthly panel."""
    table = PanelTable(open_store(spark, output_dir, "panel"))
    for load_number, load_df in split_loads_by_arrival(
        retail_orders(spark, data_dir), MONTH_STARTS
    ).items():
        table.upsert(load_df, load_number)
    return table.read().drop("last_received_at")


def merge_order_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed of corrections and cancellations into a stored copy of the orders."""
    table = OrderTable(open_store(spark, output_dir, "orders"))
    table.create(retail_orders(spark, data_dir))
    table.merge(read_table(spark, data_dir, "order_corrections"))
    return table.read()


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored features for corrected months and the later months that depend on them."""
    table = FeatureTable(open_store(spark, output_dir, "feature-table"))
    orders = retail_orders(spark, data_dir)
    table.create(orders)
    table.refresh(orders, read_table(spark, data_dir, "order_corrections"))
    return table.read()


def upsert_forecast_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest forecast per category and month after three point-in-time runs."""
    history = ForecastHistory(open_store(spark, output_dir, "forecast-history"))
    history.run(retail_orders(spark, data_dir), MONTH_STARTS, Ridge())
    return history.read()


def forecast_vintage_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute bias and error per horizon for eight monthly forecast vintages against actuals."""
    vintages = ForecastVintages(open_store(spark, output_dir, "forecast-vintages"))
    vintages.run(retail_orders(spark, data_dir), VINTAGE_DATES, Ridge())
    return vintages.accuracy(load_retail_panel(spark, data_dir))


def model_promotion_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the monthly champion/challenger promotion decisions for retrained ridge models."""
    registry = ModelRegistry(open_store(spark, output_dir, "model-registry"))
    registry.update(load_retail_features(spark, data_dir))
    return registry.decisions()


def clean_orders_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the revenue impact of each step: deduplication, corrections and spelling fixes."""
    store = open_store(spark, output_dir, "clean-orders")
    tables = ("retail_orders", "order_corrections", "category_catalog")
    repair_orders(*(read_table(spark, data_dir, name) for name in tables), store)
    return store.read(BRIDGE)
