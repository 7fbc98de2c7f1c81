"""Convert revenue forecasts into purchase quantities and budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.functions.amounts import finite, is_finite
from panelcast.operators.panel import usable

LOOKBACK_MONTHS = 12


def build_purchase_plan(
    forecasts: DataFrame, orders: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Convert forecasts to ``units`` and ``purchase_budget``, treating negative forecasts as zero.

    Unit price and margin come from each series' sales in the twelve months up to the forecast
    origin, excluding returns and free items. Sales are pre-aggregated by month before the join.
    """
    keys = list(keys)
    amount = F.col("net_revenue")
    margin = finite(F.col("margin_pct"))
    measures = {
        "sales": amount,
        "items": F.col("quantity"),
        "rated_sales": F.when(margin.isNotNull(), amount),
        "weighted_margin": margin * amount,
    }
    monthly_sales = (
        usable(orders, keys)
        .filter(is_finite(amount) & (amount > 0) & (F.col("quantity") > 0))
        .groupBy(*keys, F.col("period").alias("sold_in"))
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    in_lookback = F.col("sold_in").between(
        F.add_months("origin", 1 - LOOKBACK_MONTHS), F.col("origin")
    )
    totals = {name: F.sum(F.when(in_lookback, F.col(name))) for name in measures}
    priced_forecasts = (
        forecasts.join(monthly_sales, keys, "left")
        .groupBy(*keys, "horizon", "period_label", "forecast")
        .agg(
            (totals["sales"] / totals["items"]).alias("unit_price"),
            (totals["weighted_margin"] / totals["rated_sales"]).alias("margin_pct"),
        )
    )
    demand = F.greatest("forecast", F.lit(0.0))
    return priced_forecasts.withColumns(
        {
            "units": F.try_divide(demand, "unit_price"),
            "purchase_budget": demand * (1 - F.col("margin_pct") / 100),
        }
    )
