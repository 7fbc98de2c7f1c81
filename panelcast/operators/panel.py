"""The monthly panel: one row per series and booking month.

This aggregation is the only step that scans every order. It is a hash aggregate with partial sums
before the shuffle, so even a series with a third of all orders causes no skew. All downstream
steps process at most one row per series and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.functions.amounts import exact_sum, finite
from panelcast.functions.periods import is_valid_month, make_period, month_index

_SUM_COLUMNS = ("revenue", "ticket_sum", "margin_sum")
_COUNT_COLUMNS = ("n_records", "n_orders", "n_tickets", "n_margins", "total_quantity")


def series_window(keys: Sequence[str] = DEFAULT.keys) -> WindowSpec:
    """Return a window partitioned by series and ordered by period."""
    return Window.partitionBy(*keys).orderBy("period")


def is_valid_record(keys: Sequence[str] = DEFAULT.keys) -> Column:
    """Check whether a record has non-null series keys and a valid booking month."""
    condition = is_valid_month(F.col("order_year"), F.col("order_month"))
    for key in keys:
        condition &= F.col(key).isNotNull()
    return condition


def add_period(records: DataFrame) -> DataFrame:
    """Add the booking month as ``period``. The order date is not used."""
    return records.withColumn(
        "period", make_period(F.col("order_year"), F.col("order_month"))
    )


def usable(records: DataFrame, keys: Sequence[str] = DEFAULT.keys) -> DataFrame:
    """Keep the records that are valid for the panel and add their ``period``."""
    return add_period(records.filter(is_valid_record(keys)))


def aggregate_monthly_totals(
    orders: DataFrame, keys: Sequence[str] = DEFAULT.keys, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate valid orders by series and month into sums and counts, additive across loads."""
    return _totals(orders.filter(is_valid_record(keys)), keys, extra)


def aggregate_totals_with_invalid(
    orders: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Compute monthly totals, plus one row with null keys and period for all invalid records."""
    is_valid = is_valid_record(keys)
    group_cols = (*keys, "order_year", "order_month")
    return _totals(
        orders.withColumns({c: F.when(is_valid, F.col(c)) for c in group_cols}), keys
    )


def aggregate_totals_with_invalid_per_series(
    orders: DataFrame, keys: Sequence[str] = DEFAULT.keys, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute monthly totals, plus one null-period row per series for its invalid records."""
    month_cols = {
        c: F.when(is_valid_record(keys), F.col(c))
        for c in ("order_year", "order_month")
    }
    return _totals(orders.withColumns(month_cols), keys, extra)


def build_totals_aggregates(over: str = "") -> list[Column]:
    """Build aggregates that sum :func:`aggregate_monthly_totals` rows by group or SQL window."""
    over_clause = f" OVER ({over})" if over else ""
    return [
        *(exact_sum(name, over).alias(name) for name in _SUM_COLUMNS),
        *(F.expr(f"sum({name}){over_clause}").alias(name) for name in _COUNT_COLUMNS),
    ]


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate all sums and counts, so that adding the result retracts the given totals."""
    return totals.withColumns(
        {name: -F.col(name) for name in (*_SUM_COLUMNS, *_COUNT_COLUMNS)}
    )


def convert_totals_to_panel(
    totals: DataFrame, keys: Sequence[str] = DEFAULT.keys, extra: Sequence[str] = ()
) -> DataFrame:
    """Convert sums and counts into the panel's measures."""
    return totals.select(
        *keys,
        "period",
        "revenue",
        "n_orders",
        F.try_divide("ticket_sum", "n_tickets").alias("avg_ticket"),
        F.try_divide("margin_sum", "n_margins").alias("avg_margin"),
        "total_quantity",
        *extra,
    )


def build_monthly_panel(
    orders: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Compute revenue, order count, mean ticket, mean margin and quantity per series and booking month.

    Records and order ids are not deduplicated, the means are unweighted, and NaN or infinite
    measures are ignored like nulls. A month without records has no row.
    """
    return convert_totals_to_panel(aggregate_monthly_totals(orders, keys), keys)


def sort_panel(panel: DataFrame, keys: Sequence[str] = DEFAULT.keys) -> DataFrame:
    """Sort by series, then period. Only needed for output; window functions do their own sort."""
    return panel.orderBy(*keys, "period")


def fill_gaps(panel: DataFrame, keys: Sequence[str] = DEFAULT.keys) -> DataFrame:
    """Add a row of zeros, flagged ``is_filled``, for each missing month within a series."""
    month = month_index(F.col("period"))
    n_missing = F.coalesce(
        F.lead(month).over(series_window(keys)) - month - 1, F.lit(0)
    )
    is_filled = F.col("offset") > 0
    return (
        panel.withColumn("n_missing", n_missing)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "n_missing")))
        .select(
            *keys,
            F.add_months("period", F.col("offset")).alias("period"),
            F.when(is_filled, 0).otherwise(F.col("revenue")).alias("revenue"),
            F.when(is_filled, 0).otherwise(F.col("n_orders")).alias("n_orders"),
            is_filled.alias("is_filled"),
        )
    )


def add_calendar_lags(
    filled_panel: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Add revenue lags of one and twelve calendar months to a gap-filled panel."""
    window = series_window(keys)
    return filled_panel.withColumns(
        {
            "revenue_prev_month": F.lag("revenue", 1).over(window),
            "revenue_prev_year": F.lag("revenue", 12).over(window),
        }
    )


def _totals(
    orders: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    totals = orders.groupBy(*keys, "order_year", "order_month").agg(
        F.count("*").alias("n_records"),
        exact_sum("net_revenue").alias("revenue"),
        F.count("order_id").alias("n_orders"),
        exact_sum("ticket").alias("ticket_sum"),
        F.count(finite(F.col("ticket"))).alias("n_tickets"),
        exact_sum("margin_pct").alias("margin_sum"),
        F.count(finite(F.col("margin_pct"))).alias("n_margins"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
        *extra,
    )
    return add_period(totals).drop("order_year", "order_month")
