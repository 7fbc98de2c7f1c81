"""Queries on order records and their monthly aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import panel, profiles, quality, sellers, sketches
from panelcast.operators.features import add_features
from panelcast.plans.inputs import retail_orders, load_retail_panel
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import convert_line_items_to_orders

# The warehouse's orders end on this day, so only the months before it are complete.
WAREHOUSE_END = date(2001, 8, 1)


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, order count, mean ticket/margin and quantity per category, sorted."""
    return panel.sort_panel(load_retail_panel(spark, data_dir))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the panel's date range and its size before and after feature engineering."""
    return profiles.panel_profile(
        panel.aggregate_totals_with_invalid(retail_orders(spark, data_dir))
    )


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series with its date range, gaps and forecast origin."""
    return profiles.summarize_series(add_features(load_retail_panel(spark, data_dir)))


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order records that aggregation would silently skip, double-count or misattribute."""
    catalog = read_table(spark, data_dir, "category_catalog")
    return quality.check_order_quality(retail_orders(spark, data_dir), catalog)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category spellings not in the catalog, with canonical names and affected revenue."""
    catalog = read_table(spark, data_dir, "category_catalog")
    return quality.find_unmatched_categories(retail_orders(spark, data_dir), catalog)


def gap_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the missing months in each series and add calendar-month lags."""
    return panel.add_calendar_lags(panel.fill_gaps(load_retail_panel(spark, data_dir)))


def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active seller count and the top seller's share per category and month."""
    return sellers.seller_features(retail_orders(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and sellers per category and year, alongside the raw count."""
    return sketches.estimate_distinct_orders(retail_orders(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket quartiles per category and month (more robust to outliers than the mean)."""
    return sketches.estimate_ticket_quartiles(retail_orders(spark, data_dir))


def lineitem_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly panel per part type from the warehouse's line items, orders and parts."""
    tables = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    return panel.build_monthly_panel(
        convert_line_items_to_orders(*tables, before=WAREHOUSE_END)
    )
