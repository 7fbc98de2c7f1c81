"""Queries that run a stream over all available input and return the table it maintains.

With the same ``output_dir``, a later call resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.order_table import OrderTable
from panelcast.jobs.panel_table import PanelTable
from panelcast.models.ridge import RIDGE_TABLE, Ridge, load_ridge, save_ridge
from panelcast.operators.splits import get_training_rows
from panelcast.plans.inputs import open_store, load_retail_features
from panelcast.sources.tables import read_table, stream_table
from panelcast.streaming.attainment import start_attainment_stream, read_attainment
from panelcast.streaming.forecasts import start_forecast_stream, get_forecast_table
from panelcast.streaming.late_orders import (
    start_late_orders_stream,
    read_late_orders,
    aggregate_restatements,
)
from panelcast.streaming.orders import start_corrections_stream, start_panel_stream


def stream_monthly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly panel from the order stream and return it."""
    store = open_store(spark, output_dir, "panel-stream")
    start_panel_stream(
        stream_table(spark, data_dir, "retail_orders"), store
    ).awaitTermination()
    return PanelTable(store).read().drop("first_load", "last_load")


def stream_order_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest state of each corrected order. Changes may arrive out of order."""
    store = open_store(spark, output_dir, "corrections-stream")
    start_corrections_stream(
        stream_table(spark, data_dir, "order_corrections"), store
    ).awaitTermination()
    return OrderTable(store).corrected_orders().drop("store_id", "seller_id")


def stream_late_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the revenue restatements caused by orders that arrive after month end."""
    store_path = open_store(spark, output_dir, "late-stream").path
    start_late_orders_stream(
        stream_table(spark, data_dir, "retail_orders"), store_path
    ).awaitTermination()
    return aggregate_restatements(read_late_orders(spark, store_path))


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each category's forecast with a saved ridge model as its orders arrive."""
    store = open_store(spark, output_dir, "forecast-stream")
    if RIDGE_TABLE not in store.tables:
        save_ridge(
            Ridge().fit(get_training_rows(load_retail_features(spark, data_dir))), store
        )
    orders = stream_table(spark, data_dir, "retail_orders")
    start_forecast_stream(orders, load_ridge(store), store).awaitTermination()
    return get_forecast_table(store).read()


def stream_plan_attainment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return revenue against each team's monthly plan, updated from the order stream."""
    store = open_store(spark, output_dir, "attainment-stream")
    orders = stream_table(spark, data_dir, "retail_orders")
    plans = read_table(spark, data_dir, "revenue_plans")
    start_attainment_stream(orders, plans, store).awaitTermination()
    return read_attainment(store)
