"""Summary statistics on the available history and how much of it is usable for modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.functions.amounts import exact_sum
from panelcast.functions.periods import month_index
from panelcast.operators.features import add_features, is_complete
from panelcast.operators.panel import convert_totals_to_panel, series_window
from panelcast.operators.splits import split_label


def panel_profile(totals: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Summarize the size and date range of the panel and feature table in one row.

    ``totals`` is the output of ``aggregate_totals_with_invalid``.
    """
    per_series = (
        add_features(
            convert_totals_to_panel(totals, config.keys, extra=["n_records"]), config
        )
        .groupBy(*config.keys)
        .agg(
            F.sum("n_records").alias("n_records"),
            *_period_range_aggregates(),
            _count_complete(),
        )
    )
    is_valid_series = F.col("n_months") > 0
    return per_series.agg(
        _sum_counts("n_records").alias("n_records"),
        _sum_counts(F.when(is_valid_series, F.col("n_records"))).alias(
            "n_usable_records"
        ),
        _sum_counts("n_months").alias("n_panel_rows"),
        F.count_if(is_valid_series).alias("n_categories"),
        F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
        _sum_counts("n_feature_rows").alias("n_feature_rows"),
        F.count_if(F.col("n_feature_rows") > 0).alias("n_feature_categories"),
    )


def summarize_series(
    feature_panel: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Summarize each series' date range, gaps and forecast origin, if it has one."""
    month = month_index(F.col("period"))
    gap = F.coalesce(month - F.lag(month).over(series_window(keys)) - 1, F.lit(0))
    return (
        feature_panel.withColumn("gap", gap.cast("bigint"))
        .groupBy(*keys)
        .agg(
            *_period_range_aggregates(),
            F.sum("gap").alias("n_missing_months"),
            F.max("gap").alias("longest_gap"),
            _count_complete(),
            F.max(F.when(is_complete(), F.col("period"))).alias("forecast_origin"),
        )
    )


def split_summary(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Summarize the size, date range and mean revenue of the training and test sets."""
    return features.groupBy(split_label(config.cutoff)).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("category").alias("n_categories"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        (exact_sum(TARGET) / F.count("*")).alias("mean_revenue"),
    )


def _period_range_aggregates() -> list[Column]:
    return [
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("period").alias("n_months"),
    ]


def _count_complete() -> Column:
    return F.count_if(is_complete()).alias("n_feature_rows")


def _sum_counts(counts: Column | str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
