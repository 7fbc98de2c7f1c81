"""DuckDB SQL equivalents of the ridge queries in :mod:`.tuning`."""

from panelcast.plans.features_sql import TIME_FOLDS_CTE
from panelcast.plans.inputs_sql import (
    CUTOFF,
    FEATURES_CTE,
    PREDICTION,
    SCORED_CTE,
    error_metrics_sql,
    build_future_cte,
    build_ridge_cte,
)

RIDGE_PENALTY_SEARCH = f"""{TIME_FOLDS_CTE},
    trials AS (
        SELECT *, 4 * candidate + fold AS fit,
            [0.1, 1, 10, 100, 1000][candidate + 1]::DOUBLE AS penalty
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS candidate FROM members)),
    {build_ridge_cte("FROM trials WHERE fold_role = 'train'")},
    scores AS (
        SELECT candidate, fold, penalty, n_train, count(*) AS n_validation,
            sqrt(avg((revenue - ({PREDICTION})) ^ 2)) AS rmse,
            avg(rmse) OVER (PARTITION BY candidate) AS mean_rmse
        FROM trials JOIN models USING (fit) WHERE fold_role = 'validation'
        GROUP BY candidate, fold, penalty, n_train)
SELECT *, rank() OVER (ORDER BY mean_rmse, candidate) = 1 AS is_best FROM scores"""

_BACKTEST_TRAINING_SQL = f"""
    SELECT fit, 10 AS penalty, features.*
    FROM (SELECT DISTINCT period AS fit FROM features WHERE period >= {CUTOFF})
    JOIN features ON period < fit"""

ROLLING_ORIGIN_BACKTEST = f"""{FEATURES_CTE}, {build_ridge_cte(_BACKTEST_TRAINING_SQL)}
SELECT period, n_train, {error_metrics_sql(f"({PREDICTION})")}
FROM features JOIN models ON fit = period GROUP BY period, n_train"""

HORIZON_BACKTEST = f"""{SCORED_CTE}, {build_future_cte("FROM features WHERE period >= DATE '2024-05-01'")}
SELECT horizon, {error_metrics_sql(f"({PREDICTION})")}
FROM future JOIN panel USING (category, period) JOIN models ON fit = 0 GROUP BY horizon"""
