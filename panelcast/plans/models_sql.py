"""DuckDB reference SQL for the ridge queries in :mod:`.models`."""

from panelcast.plans.inputs_sql import (
    CUTOFF,
    FEATURE_NAMES,
    FEATURES_CTE,
    PREDICTION,
    SCORED_CTE,
    STACKED_CTE,
    error_metrics_sql,
    build_ridge_cte,
)

RIDGE_COEFFICIENTS = f"""{SCORED_CTE}
SELECT {FEATURE_NAMES}[i] AS feature, mean AS feature_mean, scale AS feature_scale, weight
FROM solution WHERE weight IS NOT NULL
UNION ALL SELECT 'intercept', NULL, NULL, intercept FROM models"""

RIDGE_PREDICTIONS = (
    f"{SCORED_CTE} SELECT category, period, split, revenue, prediction FROM scored"
)

EVALUATE_MODEL = f"{SCORED_CTE} SELECT 'ridge' AS model, split, {error_metrics_sql()} FROM scored GROUP BY split"

PER_SERIES_RIDGE = f"""{FEATURES_CTE},
    {build_ridge_cte(f"SELECT category AS fit, 10 AS penalty, * FROM features WHERE period < {CUTOFF}")}
SELECT category, period, n_train, features.revenue, {PREDICTION} AS prediction,
    pooled.prediction AS pooled_prediction
FROM features JOIN models ON fit = category
JOIN ({RIDGE_PREDICTIONS}) pooled USING (category, period)
WHERE split = 'test'"""

SERIES_TIMELINE = f"""{SCORED_CTE},
    segments AS (
        SELECT category, period, if(split = 'test', 'actual', 'history') AS segment, revenue
        FROM scored
        UNION ALL SELECT category, period, 'predicted', prediction FROM scored WHERE split = 'test')
SELECT category, period, segment, revenue / 1000 AS amount_k, {CUTOFF} AS cutoff FROM segments
WHERE category IN (SELECT DISTINCT category FROM scored WHERE split = 'test' ORDER BY 1 LIMIT 6)"""

MODEL_SCORECARD = f"""{STACKED_CTE}
SELECT model, n_rows, rmse / 1000 AS rmse_k, printf('R$%.1fk', rmse_k) AS rmse_label, r2,
    coalesce(r2 >= 0.8, false) AS meets_guide,
    row_number() OVER (ORDER BY rmse, place) = 1 AS is_best
FROM (SELECT model, place, {error_metrics_sql()} FROM stacked WHERE split = 'test' GROUP BY model, place)"""

BEST_MODEL_PER_SERIES = f"""{STACKED_CTE},
    near_best AS (
        SELECT category, model, place, {error_metrics_sql()} FROM stacked WHERE split = 'test'
        GROUP BY category, model, place
        QUALIFY rmse <= min(rmse) OVER (PARTITION BY category) + 1e-6)
SELECT category, n_rows, model, rmse, mae, mape, coalesce(mape <= 8, false) AS meets_goal
FROM near_best QUALIFY place = min(place) OVER (PARTITION BY category)"""
