"""Cold-start forecasts for categories with too little history for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import TARGET
from panelcast.functions.amounts import exact_sum
from panelcast.operators.features import is_complete
from panelcast.operators.forecasting import expand_horizon
from panelcast.operators.reports import UNASSIGNED
from panelcast.storage import materialize

RECENT_ROWS = 3
# Minimum for both the numerator and the denominator of a seasonal index.
_MIN_TOTAL = 1e-4


def cold_start_forecast(feature_panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Forecast categories with no complete ``add_features`` row as base level times seasonal index.

    The seasonal index comes from established categories in the same department: their revenue in a
    calendar month divided by their trailing twelve-month mean. The base level is the category's own
    recent revenue, seasonally adjusted.
    """
    departments = catalog.select("category", "department")
    complete_flag = is_complete().alias("is_complete")
    monthly = feature_panel.select(
        "category", "period", TARGET, "revenue_ma12", complete_flag
    )
    enriched = monthly.join(departments, "category", "left").fillna(
        UNASSIGNED, ["department"]
    )
    monthly = materialize(enriched, "months-by-department")

    month = F.month("period").alias("month")
    actual = exact_sum(TARGET)
    trend = F.sum("revenue_ma12")
    index = F.when(F.least(actual, trend) >= _MIN_TOTAL, actual / trend).alias(
        "season_index"
    )
    seasonality = monthly.filter("is_complete").groupBy("department", month).agg(index)

    def add_season_index(df: DataFrame) -> DataFrame:
        joined = df.select("*", month).join(
            seasonality, ["department", "month"], "left"
        )
        return joined.fillna(1.0, ["season_index"])

    recency = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("period"))
    )
    is_modelled = F.bool_or("is_complete").over(Window.partitionBy("category"))
    flagged = monthly.withColumn("is_basis", (recency <= RECENT_ROWS) & ~is_modelled)
    base_levels = (
        add_season_index(flagged.filter("is_basis"))
        .groupBy("category", "department")
        .agg(
            F.max("period").alias("period"),
            (actual / F.sum("season_index")).alias("base_level"),
        )
    )
    forecast = (F.col("base_level") * F.col("season_index")).alias("forecast")
    return add_season_index(expand_horizon(base_levels)).select(
        "category",
        "horizon",
        "period",
        "department",
        "base_level",
        "season_index",
        forecast,
    )
