"""Compare planned revenue with actual revenue and model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import ERROR_GOAL_PCT, TARGET
from panelcast.functions.amounts import exact_sum, is_finite
from panelcast.functions.metrics import error_metrics, mae, mape, percentage_error
from panelcast.functions.periods import to_period
from panelcast.operators.latest import get_latest_per_key

PLAN_KEYS = ("team", "category", "period")
_PLAN_JOIN_KEYS = ["category", "period"]


def current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest valid plan per team, category and month, breaking ties by highest ID."""
    valid_plans = (
        plans.dropna(subset=["team", "category", "plan_month"])
        .filter(is_finite(F.col("planned_revenue")))
        .withColumn("period", to_period(F.col("plan_month")))
    )
    latest_plans = get_latest_per_key(
        valid_plans, PLAN_KEYS, ["submitted_at", "plan_id"]
    )
    return latest_plans.select(*PLAN_KEYS, "plan_id", "planned_revenue")


def compute_plan_accuracy(latest_plans: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute error metrics of planned against actual revenue per team and category."""
    return (
        latest_plans.join(panel, _PLAN_JOIN_KEYS)
        .groupBy("team", "category")
        .agg(*error_metrics(F.col(TARGET), F.col("planned_revenue")))
    )


def compare_plan_and_model_errors(
    latest_plans: DataFrame, predictions: DataFrame, goal_pct: float = ERROR_GOAL_PCT
) -> DataFrame:
    """Compare plan and model errors on the same categories, per team and month."""
    actual = F.col(TARGET)
    estimates = {"plan": F.col("planned_revenue"), "model": F.col("prediction")}.items()
    return (
        latest_plans.join(predictions, _PLAN_JOIN_KEYS)
        .groupBy("team", "period")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                mape(actual, estimate).alias(f"{source}_mape")
                for source, estimate in estimates
            ),
            *(
                mae(actual, estimate).alias(f"{source}_mae")
                for source, estimate in estimates
            ),
            *(
                F.count_if(percentage_error(actual, estimate) <= goal_pct).alias(
                    f"n_{source}_on_goal"
                )
                for source, estimate in estimates
            ),
        )
    )


def compute_plan_gaps(latest_plans: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join plans to forecasts; ``gap`` is positive when the plan exceeds the forecast."""
    return latest_plans.join(forecasts, _PLAN_JOIN_KEYS).select(
        "team",
        "category",
        "period_label",
        "plan_id",
        "planned_revenue",
        "forecast",
        (F.col("planned_revenue") - F.col("forecast")).alias("gap"),
    )


def join_plans_with_actuals(
    latest_plans: DataFrame, valid_orders: DataFrame
) -> DataFrame:
    """Join plans to the record count and revenue of valid orders per category and month."""
    actuals = valid_orders.groupBy(_PLAN_JOIN_KEYS).agg(
        F.count("*").alias("n_records"), exact_sum("net_revenue").alias(TARGET)
    )
    return actuals.join(latest_plans, _PLAN_JOIN_KEYS).select(
        *PLAN_KEYS, "planned_revenue", "n_records", TARGET
    )


def add_attainment(plans_with_actuals: DataFrame) -> DataFrame:
    """Add actual revenue as a percentage of planned revenue; null unless the plan is positive."""
    plan = F.col("planned_revenue")
    return plans_with_actuals.withColumn(
        "attainment_pct", F.when(plan > 0, F.col(TARGET) * 100 / plan)
    )
