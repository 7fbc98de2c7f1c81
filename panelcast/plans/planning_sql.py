"""DuckDB reference SQL for the queries in :mod:`.planning`."""

from panelcast.plans.inputs_sql import (
    CURRENT_PLANS_CTE,
    FORECASTS_CTE,
    PANEL_CTE,
    SCORED_CTE,
    error_metrics_sql,
)

REGRESSION_METRICS = f"""{PANEL_CTE}, {CURRENT_PLANS_CTE}
SELECT team, category, {error_metrics_sql("planned_revenue")}
FROM plans JOIN panel USING (category, period) GROUP BY team, category"""

PLAN_VS_MODEL_ERROR = f"""{SCORED_CTE}, {CURRENT_PLANS_CTE},
    pairs AS (
        SELECT team, period, abs(revenue - planned_revenue) AS plan_error,
            abs(revenue - prediction) AS model_error, nullif(abs(revenue + 1), 0) AS base
        FROM plans JOIN scored USING (category, period) WHERE split = 'test')
SELECT team, period, count(*) AS n_rows,
    CASE WHEN count(base) = n_rows THEN 100 * avg(plan_error / base) END AS plan_mape,
    CASE WHEN count(base) = n_rows THEN 100 * avg(model_error / base) END AS model_mape,
    avg(plan_error) AS plan_mae, avg(model_error) AS model_mae,
    count(*) FILTER (100 * (plan_error / base) <= 8) AS n_plan_on_goal,
    count(*) FILTER (100 * (model_error / base) <= 8) AS n_model_on_goal
FROM pairs GROUP BY team, period"""

FORECAST_VS_PLAN = f"""{FORECASTS_CTE}, {CURRENT_PLANS_CTE}
SELECT team, category, period_label, plan_id, planned_revenue, forecast,
    planned_revenue - forecast AS gap
FROM plans JOIN forecasts USING (category, period)"""

SELLER_TARGETS = f"""{FORECASTS_CTE},
    shares AS (
        SELECT category, period AS origin, seller_id,
            sum(net_revenue) / sum(sum(net_revenue)) OVER (PARTITION BY category, period) AS share
        FROM usable WHERE seller_id IS NOT NULL AND isfinite(net_revenue) AND net_revenue > 0
        GROUP BY category, period, seller_id)
SELECT seller_id, period_label, count(*) AS n_categories, sum(share * forecast) AS target
FROM forecasts JOIN shares USING (category, origin) GROUP BY ALL"""
