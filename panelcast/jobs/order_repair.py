"""Order repair job: deduplicate records, apply corrections and fix misspelled categories."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.amounts import exact_sum
from panelcast.operators.corrections import ORDER_VALUES, deciding_corrections
from panelcast.operators.panel import (
    is_valid_record,
    build_monthly_panel,
    aggregate_totals_with_invalid_per_series,
    usable,
)
from panelcast.operators.quality import count_duplicates, find_unmatched_categories
from panelcast.storage import Store, materialize, scratch_scope

CLEAN_ORDERS = "clean_orders"
SET_ASIDE = "set_aside"
CLEAN_PANEL = "clean_panel"
BRIDGE = "bridge"

_RECORD_COLUMNS = ["order_id", *ORDER_VALUES]
_GROUP_KEYS = ["category", "period"]
_DUPLICATE_REASON = "repeated_record"
_REVENUE_COLUMNS = ("raw_revenue", "distinct_revenue", "corrected_revenue", "revenue")
_CHANGE_COLUMNS = ("repeat_change", "correction_change", "spelling_change")


@scratch_scope()
def repair_orders(
    orders: DataFrame, corrections: DataFrame, catalog: DataFrame, store: Store
) -> None:
    """Repair the orders and write four tables in a single commit.

    The tables hold the clean, valid records; the quarantined records, each with its ``reason`` and
    copy count; the clean monthly panel; and a bridge reconciling raw revenue with clean revenue.
    """
    latest_corrections = materialize(
        deciding_corrections(corrections), "deciding-corrections"
    )
    ledger = materialize(_build_ledger(orders, latest_corrections), "ledger")
    interim = materialize(_compute_interim_revenues(ledger), "interim-revenues")

    # The totals cover every category, so checking their spellings avoids rescanning the records.
    sales = interim.withColumnRenamed("corrected_revenue", "net_revenue")
    category_map = (
        find_unmatched_categories(sales, catalog)
        .select("category", "listed_category")
        .dropna()
    )
    category_map = materialize(category_map, "spellings")
    matched = ledger.filter("is_current").join(category_map, "category", "left")
    clean = matched.withColumn("category", _canonical_category()).select(
        _RECORD_COLUMNS
    )
    panel = materialize(build_monthly_panel(clean), "clean-panel")

    store.commit(
        replace={
            CLEAN_ORDERS: usable(clean),
            SET_ASIDE: _build_quarantine(ledger, category_map),
            CLEAN_PANEL: panel,
            BRIDGE: _build_revenue_bridge(build_monthly_panel(orders), interim, panel),
        }
    )


def _build_ledger(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every distinct record from before or after the corrections are applied.

    ``copies`` counts its occurrences in ``orders``, so it is 0 for a record from a correction.
    ``is_current`` flags the records still in effect after the corrections.
    """
    has_id = F.col("order_id").isNotNull()
    corrected_ids = corrections.select("order_id", F.lit(True).alias("is_corrected"))
    deduplicated = (
        count_duplicates(orders.filter(has_id))
        .join(corrected_ids, "order_id", "left")
        .select(
            *_RECORD_COLUMNS,
            "copies",
            F.col("is_corrected").isNull().alias("is_current"),
        )
    )
    # Without an order id, duplicates are indistinguishable from separate, identical sales.
    without_id = orders.filter(~has_id).select(*_RECORD_COLUMNS, F.lit(1), F.lit(True))
    upserts = corrections.filter(~F.col("is_deleted")).select(
        *_RECORD_COLUMNS, F.lit(0), F.lit(True)
    )
    return deduplicated.union(without_id).union(upserts)


def _compute_interim_revenues(ledger: DataFrame) -> DataFrame:
    """Sum monthly revenue before and after corrections. Invalid records get a null ``period``."""
    amounts = {
        "distinct_revenue": F.when(F.col("copies") > 0, F.col("net_revenue")),
        "corrected_revenue": F.when(F.col("is_current"), F.col("net_revenue")),
    }
    sums = [exact_sum(name).alias(name) for name in amounts]
    totals = aggregate_totals_with_invalid_per_series(
        ledger.withColumns(amounts), extra=sums
    )
    return totals.select(*_GROUP_KEYS, *amounts)


def _build_quarantine(ledger: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return duplicates as received and invalid records as repaired. A record can be both."""
    has_duplicates = F.col("copies") > 1
    is_invalid = F.col("is_current") & ~F.coalesce(is_valid_record(), F.lit(False))
    invalid_reason = F.when(F.col("category").isNull(), "null_category").otherwise(
        "bad_period"
    )
    reasons = F.array_compact(
        F.array(
            F.when(has_duplicates, _DUPLICATE_REASON),
            F.when(is_invalid, invalid_reason),
        )
    )
    is_duplicate = F.col("reason") == _DUPLICATE_REASON
    return (
        ledger.filter(has_duplicates | is_invalid)
        .join(category_map, "category", "left")
        .withColumn("reason", F.explode(reasons))
        .withColumn(
            "category",
            F.when(is_duplicate, F.col("category")).otherwise(_canonical_category()),
        )
        .withColumn("copies", F.when(is_duplicate, F.col("copies") - 1).otherwise(1))
        .select(*_RECORD_COLUMNS, "copies", "reason")
    )


def _build_revenue_bridge(
    raw: DataFrame, interim: DataFrame, clean: DataFrame
) -> DataFrame:
    """Return raw revenue and the change from each repair stage, per category and month."""
    stacked = (
        raw.select(*_GROUP_KEYS, F.col("revenue").alias("raw_revenue"))
        .unionByName(
            interim.filter(F.col("period").isNotNull()), allowMissingColumns=True
        )
        .unionByName(
            clean.select(*_GROUP_KEYS, "revenue", "n_orders"), allowMissingColumns=True
        )
    )
    revenues = [F.coalesce(F.sum(name), F.lit(0)) for name in _REVENUE_COLUMNS]
    changes = (after - before for before, after in pairwise(revenues))
    return stacked.groupBy(_GROUP_KEYS).agg(
        revenues[0].alias("raw_revenue"),
        *(change.alias(name) for name, change in zip(_CHANGE_COLUMNS, changes)),
        revenues[-1].alias("revenue"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
        F.sum("n_orders").isNotNull().alias("in_panel"),
    )


def _canonical_category() -> Column:
    return F.coalesce("listed_category", "category")
