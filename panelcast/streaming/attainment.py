"""Streaming aggregation of revenue against each team's monthly plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.amounts import exact_sum
from panelcast.operators.panel import usable
from panelcast.operators.planning import (
    PLAN_KEYS,
    add_attainment,
    current_plans,
    join_plans_with_actuals,
)
from panelcast.storage import KeyedTable, Step, Store, materialize
from panelcast.streaming.runner import for_each_batch


def start_attainment_stream(
    orders: DataFrame,
    plans: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's revenue to the matching plans. The plans are treated as static.

    Each batch is aggregated by category and month before the join, so a hot category contributes
    only one row per month and cannot skew it.
    """
    current_plans_df = materialize(current_plans(plans), "current-plans")
    agg_exprs = [
        F.max("planned_revenue").alias("planned_revenue"),
        F.sum("n_records").alias("n_records"),
        exact_sum("revenue").alias("revenue"),
    ]

    def process_batch(batch: DataFrame, step: Step) -> None:
        _get_attainment_table(store).accumulate(
            join_plans_with_actuals(current_plans_df, batch), agg_exprs, step
        )

    amounts = usable(orders).select("category", "period", "net_revenue")
    return for_each_batch(amounts, store, "attainment", process_batch, trigger_interval)


def read_attainment(store: Store) -> DataFrame:
    """Return revenue to date and attainment percentage for each plan that has orders."""
    return add_attainment(_get_attainment_table(store).read())


def _get_attainment_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "attainment", PLAN_KEYS, month_key="period")
