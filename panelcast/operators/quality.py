"""Data quality checks for order records.

They detect records that the monthly aggregation would silently drop, double-count or misattribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.amounts import exact_sum, finite
from panelcast.functions.periods import make_period, to_period


def check_order_quality(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count and percentage of failing records for each quality check.

    Orders are scanned once. Duplicates are counted with a partial aggregate, and the catalog is
    joined only after aggregating to one row per category.
    """
    distinct_orders = count_duplicates(orders)
    occurrences = F.col("copies")
    failure_counts = {
        name: F.when(failed, occurrences) for name, failed in _record_checks().items()
    }
    failure_counts["repeated_record"] = F.when(
        F.col("order_id").isNotNull(), occurrences - 1
    )
    per_category = distinct_orders.groupBy("category").agg(
        F.sum(occurrences).alias("n_records"),
        *(F.sum(count).alias(name) for name, count in failure_counts.items()),
    )

    catalog_categories = catalog.select("category", F.lit(True).alias("is_listed"))
    is_unmatched = F.col("category").isNotNull() & F.col("is_listed").isNull()
    checks = [*failure_counts, "unlisted_category"]
    return (
        per_category.join(catalog_categories, "category", "left")
        .withColumn("unlisted_category", F.when(is_unmatched, F.col("n_records")))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["n_records", *checks]
            )
        )
        .unpivot("n_records", checks, "check_name", "n_failed")
        .select(
            "check_name",
            "n_failed",
            F.try_divide(F.col("n_failed") * 100.0, "n_records").alias("failed_pct"),
        )
    )


def count_duplicates(orders: DataFrame) -> DataFrame:
    """Count occurrences of each distinct record as ``copies``, ignoring ``received_at``."""
    dedup_keys = [
        name for name in orders.columns if name not in ("received_at", "note")
    ]
    # Notes can be very long, so group by their hash to avoid shuffling the full text.
    return orders.groupBy(*dedup_keys, F.unhex(F.sha2("note", 256))).agg(
        F.count("*").alias("copies")
    )


def find_unmatched_categories(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return order categories missing from the catalog, each with its canonical catalog name.

    The monthly aggregation treats each spelling as a separate series, so this revenue is missing
    from the history of ``listed_category``. Matching ignores case, accents, Unicode normalization
    form and surrounding spaces. ``listed_category`` is null unless exactly one name matches.
    """
    normalized_key = F.collate(F.trim("category"), "UNICODE_CI_AI").alias("folded")
    catalog_lookup = catalog.groupBy(normalized_key).agg(
        F.when(F.count("*") == 1, F.min("category")).alias("listed_category")
    )
    return (
        orders.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("n_records"), exact_sum("net_revenue").alias("revenue"))
        .join(catalog, "category", "left_anti")
        .select("*", normalized_key)
        .join(catalog_lookup, "folded", "left")
        .select("category", "listed_category", "n_records", "revenue")
    )


def _record_checks() -> dict[str, Column]:
    period = make_period(F.col("order_year"), F.col("order_month"))
    return {
        "null_category": F.col("category").isNull(),
        "null_order_id": F.col("order_id").isNull(),
        "bad_period": period.isNull(),
        "missing_revenue": finite(F.col("net_revenue")).isNull(),
        "missing_ticket": finite(F.col("ticket")).isNull(),
        "missing_margin": finite(F.col("margin_pct")).isNull(),
        "date_mismatch": to_period(F.col("order_date")) != period,
    }
