"""Order records from a normalised warehouse of line items, orders and parts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.amounts import finite

# The warehouse has no cost data, so margin is assumed to be this percentage minus the discount.
LIST_MARGIN_PCT = 40


def convert_line_items_to_orders(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame, before: date
) -> DataFrame:
    """Return one order record per line item ordered before a date, with part type as category."""
    order_dates = orders.filter(F.col("o_orderdate") < F.lit(before)).select(
        F.col("o_orderkey").alias("l_orderkey"),
        F.col("o_orderdate").cast("date").alias("order_date"),
    )
    part_categories = part.filter(F.col("p_type").isNotNull()).select(
        F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("category")
    )
    items = lineitem.select(
        "l_orderkey",
        "l_partkey",
        _to_hundredths(F.col("l_extendedprice")).alias("price_cents"),
        _to_hundredths(F.col("l_discount")).alias("discount_pct"),
        finite(F.col("l_quantity")).cast("bigint").alias("quantity"),
    )
    # Revenue in whole ten-thousandths, so half-cent ties are exact when rounding the ticket.
    scaled_revenue = F.col("price_cents") * (100 - F.col("discount_pct"))
    ticket_cents = F.floor(
        F.try_divide(scaled_revenue, F.col("quantity") * 100.0) + 0.5
    )
    return (
        items.join(order_dates, "l_orderkey")
        .join(part_categories, "l_partkey")
        .select(
            F.col("l_orderkey").alias("order_id"),
            "order_date",
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            "category",
            (scaled_revenue / 10_000).alias("net_revenue"),
            (ticket_cents / 100).alias("ticket"),
            (LIST_MARGIN_PCT - F.col("discount_pct")).alias("margin_pct"),
            "quantity",
        )
    )


def _to_hundredths(value: Column) -> Column:
    """Convert a value to whole hundredths, rounding half away from zero."""
    return F.rint(F.round(finite(value), 2) * 100)
