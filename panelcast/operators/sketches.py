"""Approximate order metrics from mergeable sketches, whose size does not grow with group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.functions.amounts import finite
from panelcast.operators.panel import usable

# 2**13 HLL registers give a standard error near 1%. Small groups use a sparse, near-exact mode.
_REGISTER_BITS = 13
# The rank error of each quartile is at most 1/500 of the group's row count.
_QUARTILE_ACCURACY = 500
_QUARTILES = {"ticket_p25": 0.25, "ticket_p50": 0.5, "ticket_p75": 0.75}


def estimate_distinct_orders(
    orders: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Count orders as the panel does and estimate distinct orders and sellers per series-year."""
    return (
        usable(orders, keys)
        .groupBy(*keys, "order_year")
        .agg(
            F.count("order_id").alias("n_orders"),
            _estimate_distinct(F.col("order_id")).alias("approx_orders"),
            _estimate_distinct(F.col("seller_id")).alias("approx_sellers"),
        )
    )


def estimate_ticket_quartiles(
    orders: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Count finite ticket values and estimate their quartiles per series and month."""
    ticket = finite(F.col("ticket"))
    quartiles = F.percentile_approx(
        ticket, list(_QUARTILES.values()), _QUARTILE_ACCURACY
    )
    return (
        usable(orders, keys)
        .groupBy(*keys, "period")
        .agg(
            F.count(ticket).alias("n_tickets"),
            *(quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)),
        )
    )


def _estimate_distinct(value: Column) -> Column:
    # The HLL sketch ignores empty strings, so hash the values to make sure empty IDs are counted.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _REGISTER_BITS))
