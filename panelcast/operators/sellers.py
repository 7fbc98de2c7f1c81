"""Seller covariates and allocation of forecasts to sellers as sales targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.functions.amounts import is_finite
from panelcast.operators.panel import series_window, usable
from panelcast.storage import materialize


def seller_features(orders: DataFrame, keys: Sequence[str] = DEFAULT.keys) -> DataFrame:
    """Compute the active seller count and the top seller's order share per series and month."""
    per_seller = (
        usable(orders, keys)
        .groupBy(*keys, "period", "seller_id")
        .agg(F.count("seller_id").alias("n_sales"))
    )
    top_seller = F.min(F.struct((-F.col("n_sales")).alias("rank"), "seller_id"))
    per_month = per_seller.groupBy(*keys, "period").agg(
        F.count("seller_id").alias("n_sellers"),
        top_seller["seller_id"].alias("top_seller_id"),
        F.try_divide(F.max("n_sales"), F.sum("n_sales")).alias("top_seller_share"),
    )
    window = series_window(keys)
    return per_month.withColumns(
        {
            "sellers_lag1": F.lag("n_sellers").over(window),
            "top_share_lag1": F.lag("top_seller_share").over(window),
        }
    )


def seller_targets(
    forecasts: DataFrame, orders: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Allocate each forecast to sellers in proportion to positive sales in its ``origin`` month.

    Series totals use a second aggregation instead of a window over sellers. Both sides of the join
    back are materialized first, so Spark can split the skewed partition of a series with many
    sellers.
    """
    keys, amount = list(keys), F.col("net_revenue")
    origins = forecasts.select(*keys, F.col("origin").alias("period"))
    sales = materialize(
        usable(orders, keys)
        .filter(F.col("seller_id").isNotNull() & is_finite(amount) & (amount > 0))
        .groupBy(*keys, "period", "seller_id")
        .agg(F.sum(amount).alias("sales"))
        .join(origins, [*keys, "period"], "left_semi"),
        "seller-sales",
    )
    series_totals = sales.groupBy(keys).agg(F.sum("sales").alias("basis"))
    return (
        sales.join(
            materialize(forecasts.join(series_totals, keys), "forecast-bases"), keys
        )
        .groupBy("seller_id", "period_label")
        .agg(
            F.count("*").alias("n_categories"),
            F.sum(F.col("sales") / F.col("basis") * F.col("forecast")).alias("target"),
        )
    )
