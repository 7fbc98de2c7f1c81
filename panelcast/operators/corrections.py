"""Order corrections. Each one upserts an entire order as a single record, or deletes it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.operators.latest import get_latest_per_key
from panelcast.operators.panel import aggregate_monthly_totals, negate_totals
from panelcast.storage import materialize

UPSERT, DELETE = "upsert", "delete"

# For each order, the correction that sorts last by these columns takes precedence.
PRECEDENCE = ("corrected_at", "correction_id")

ORDER_VALUES = (
    "order_date",
    "order_year",
    "order_month",
    "category",
    "net_revenue",
    "ticket",
    "margin_pct",
    "quantity",
    "store_id",
    "seller_id",
)


def deciding_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per order, with null order values for deletes."""
    valid = corrections.filter(F.col("change_kind").isin(UPSERT, DELETE))
    is_deleted = F.col("change_kind") == DELETE
    return get_latest_per_key(valid, ["order_id"], PRECEDENCE).select(
        "order_id",
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in ORDER_VALUES),
        "correction_id",
        "corrected_at",
        is_deleted.alias("is_deleted"),
    )


def filter_newer_corrections(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the corrections that are newer than any already applied to the same order."""
    version = F.struct(*PRECEDENCE)
    previous = applied.select(
        F.col("order_id").alias("applied_to"), version.alias("applied_rank")
    )
    is_stale = (F.col("order_id") == F.col("applied_to")) & (
        version <= F.col("applied_rank")
    )
    return latest.join(previous, is_stale, "left_anti")


def compute_totals_delta(
    orders: DataFrame, corrections: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Return delta rows that apply the corrections when added to the orders' monthly totals."""
    # Materialize so Spark knows the corrections' size and can split a skewed order id in the join.
    latest = materialize(deciding_corrections(corrections), "deciding-corrections")
    removed = aggregate_monthly_totals(
        orders.join(latest, "order_id", "left_semi"), keys
    )
    added = aggregate_monthly_totals(latest.filter(~F.col("is_deleted")), keys)
    return added.unionByName(negate_totals(removed))
