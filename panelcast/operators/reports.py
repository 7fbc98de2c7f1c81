"""Reporting tables for planners: forecasts by month and rollup level, and model performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, R2_GUIDELINE, TARGET, ForecastConfig
from panelcast.functions.amounts import exact_sum, to_thousands
from panelcast.functions.labels import feature_family, money_label, thousands_label
from panelcast.models.base import PREDICTION, NullModel
from panelcast.models.boosted_model import BoostedModel
from panelcast.operators.splits import TEST, get_holdout_rows
from panelcast.session import create_local_df

TOP_FEATURES = 12
TIMELINE_SERIES = 6
AXIS_HEADROOM = 1.05
UNASSIGNED, EVERY = "unassigned", "*"

ROLLUP_LEVELS = {
    "territory_department": ("territory", "department"),
    "territory": ("territory",),
    "department": ("department",),
    "chain": (),
}


def forecast_matrix(
    forecasts: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Pivot forecasts to one row per series and one column per month, in ascending month order.

    Missing forecasts are null. Values are never summed: duplicate forecasts for a series and month
    raise an error when the result is evaluated.
    """
    # Labels are calendar months, so there are few enough to collect to the driver.
    labels = sorted(
        row[0] for row in forecasts.select("period_label").distinct().collect()
    )
    error_message = F.concat_ws(
        " ", F.lit("more than one forecast for"), *keys, "period_label"
    )
    unique_forecast = F.when(F.count("*") == 1, F.max("forecast")).otherwise(
        F.raise_error(error_message)
    )
    validated = forecasts.groupBy(*keys, "period_label").agg(
        unique_forecast.alias("forecast")
    )
    return validated.groupBy(*keys).pivot("period_label", labels).agg(F.max("forecast"))


def unpivot_forecast_matrix(
    matrix: DataFrame, keys: Sequence[str] = DEFAULT.keys
) -> DataFrame:
    """Unpivot a forecast matrix to long format, keeping nulls and each column's position."""
    labels = [name for name in matrix.columns if name not in keys]
    values = F.posexplode(F.array(*labels).cast("array<double>")).alias(
        "position", "forecast"
    )
    return matrix.select(*keys, values).select(
        *keys,
        F.lit(labels).cast("array<string>")[F.col("position")].alias("period_label"),
        (F.col("position") + 1).alias("column_no"),
        "forecast",
    )


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Sum the rounded forecasts and count the series for each month."""
    return (
        forecasts.groupBy("period_label")
        .agg(F.count("*").alias("n_categories"), exact_sum("forecast").alias("total"))
        .withColumn("total_label", money_label(F.col("total")))
    )


def forecast_rollup(
    forecasts: DataFrame, stores: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Roll up store-category forecasts to every planning level in a single aggregation."""
    enriched_forecasts = (
        forecasts.join(stores.select("store_id", "territory"), "store_id", "left")
        .join(catalog.select("category", "department"), "category", "left")
        .fillna(UNASSIGNED, ["territory", "department"])
    )
    grouping_sets = [[*columns, "period_label"] for columns in ROLLUP_LEVELS.values()]
    # ROLLUP_LEVELS is ordered by this grouping ID.
    grouping_id = F.grouping("territory") * 2 + F.grouping("department")
    return (
        enriched_forecasts.groupingSets(
            grouping_sets, "territory", "department", "period_label"
        )
        .agg(
            F.lit(list(ROLLUP_LEVELS))[grouping_id].alias("rollup_level"),
            F.count("*").alias("n_series"),
            exact_sum("forecast").alias("total"),
        )
        .fillna(EVERY, ["territory", "department"])
        .select(
            "rollup_level",
            "territory",
            "department",
            "period_label",
            "n_series",
            "total",
        )
    )


def scorecard(metrics: DataFrame, r2_threshold: float = R2_GUIDELINE) -> DataFrame:
    """Report each model's test RMSE in thousands and whether its R-squared meets the threshold."""
    return metrics.filter(F.col("split") == TEST).select(
        "model",
        "n_rows",
        to_thousands(F.col("rmse")).alias("rmse_k"),
        thousands_label(F.col("rmse")).alias("rmse_label"),
        "r2",
        F.coalesce(F.col("r2") >= r2_threshold, F.lit(False)).alias("meets_guide"),
        F.col("is_winner").alias("is_best"),
    )


def rank_feature_importances(
    spark: SparkSession, model: BoostedModel | NullModel, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Rank a boosted model's features by descending importance, with family and a top-N flag."""
    importances = {} if isinstance(model, NullModel) else model.importances()
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank, rank <= top_n)
        for rank, name in enumerate(ranked, 1)
    ]
    importance_df = create_local_df(
        spark,
        rows,
        "feature string, importance double, importance_rank int, is_top boolean",
    )
    family = feature_family(F.col("feature")).alias("family")
    return importance_df.select(
        "feature", family, "importance", "importance_rank", "is_top"
    )


def actual_vs_predicted(
    predictions: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Return one model's test actuals and predictions, with a shared scatter plot axis limit."""
    test_rows = get_holdout_rows(predictions, config.cutoff)
    max_value = test_rows.agg(F.max(F.greatest(TARGET, PREDICTION))).scalar()
    axis_max = (max_value * AXIS_HEADROOM).alias("axis_max")
    return test_rows.select(*config.row_keys, TARGET, PREDICTION, "model", axis_max)


def get_first_series_keys(
    df: DataFrame, config: ForecastConfig = DEFAULT, n_series: int = TIMELINE_SERIES
) -> DataFrame:
    """Return the keys of the first ``n_series`` series with test rows, in code point order."""
    test_keys = get_holdout_rows(df, config.cutoff).select(*config.keys).distinct()
    return test_keys.orderBy(*config.keys).limit(n_series)


def series_timeline(
    predictions: DataFrame,
    config: ForecastConfig = DEFAULT,
    n_series: int = TIMELINE_SERIES,
) -> DataFrame:
    """Return training history, test actuals and test predictions, in thousands.

    Only the first ``n_series`` series with test rows are included.
    """
    selected_keys = F.broadcast(get_first_series_keys(predictions, config, n_series))
    segments = F.when(
        F.col("split") == TEST,
        F.create_map(F.lit("actual"), TARGET, F.lit("predicted"), PREDICTION),
    ).otherwise(F.create_map(F.lit("history"), TARGET))
    return (
        predictions.join(selected_keys, list(config.keys), "left_semi")
        .select(*config.row_keys, F.explode(segments).alias("segment", "amount"))
        .withColumns(
            {"amount_k": to_thousands(F.col("amount")), "cutoff": F.lit(config.cutoff)}
        )
        .drop("amount")
    )
