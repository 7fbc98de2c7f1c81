"""DuckDB SQL equivalents of the queries in :mod:`.upkeep`."""

from panelcast.plans.features_sql import BUILD_FEATURES
from panelcast.plans.inputs_sql import (
    CORRECTED_ORDERS_CTE,
    CUTOFF,
    FEATURES_CTE,
    PANEL_CTE,
    PREDICTION,
    error_metrics_sql,
    build_features_cte,
    build_forecasts_cte,
    build_panel_cte,
    build_ridge_cte,
)
from panelcast.plans.panel_sql import CATEGORY_SPELLINGS, MONTHLY_PANEL

_MONTH_STARTS = "[DATE '2024-11-01', DATE '2024-12-01', DATE '2025-01-01']"

UPSERT_MONTHLY_PANEL = f"""{PANEL_CTE},
    loads AS (
        SELECT category, period,
            1 + len(list_filter({_MONTH_STARTS}, lambda day: day <= received_at))::INT AS load_no
        FROM usable)
SELECT panel.*, min(load_no) AS first_load, max(load_no) AS last_load
FROM panel JOIN loads USING (category, period) GROUP BY ALL"""

MERGE_ORDER_CORRECTIONS = f"WITH {CORRECTED_ORDERS_CTE} SELECT * FROM corrected"

REFRESH_FEATURE_TABLE = f"""WITH {CORRECTED_ORDERS_CTE}, {build_panel_cte("corrected")}, {build_features_cte()}
SELECT features.*, earlier.revenue IS NULL AS is_new
FROM features LEFT JOIN ({BUILD_FEATURES}) earlier USING (category, period)"""

_RUN_KEYS = "run_date, category"


def _build_forecast_runs_cte(dates: str) -> str:
    """Build the ``forecasts`` CTE with one forecast run per date in the SQL list ``dates``."""
    return f"""WITH RECURSIVE
    known AS (
        FROM (SELECT *, unnest({dates}) AS run_date FROM retail_orders)
        WHERE received_at < run_date
            AND (order_year, order_month) < (year(run_date), month(run_date))),
    {build_panel_cte("known", _RUN_KEYS)}, {build_features_cte(_RUN_KEYS)},
    {build_ridge_cte(f"SELECT run_date AS fit, 10 AS penalty, * FROM features WHERE period < {CUTOFF}")},
    {build_forecasts_cte(_RUN_KEYS, fit="run_date")}"""


UPSERT_FORECAST_HISTORY = f"""{_build_forecast_runs_cte(_MONTH_STARTS)}
SELECT category, period_label, arg_max(f.forecast, f.run_date) AS forecast,
    arg_max(horizon, f.run_date) AS horizon, max(f.run_date) AS run_date,
    arg_min(f.forecast, f.run_date) AS first_forecast, count(*)::INT AS n_runs
FROM forecasts f GROUP BY category, period_label"""

_VINTAGE_DATES = (
    f"list_transform(range(8), lambda n: ({CUTOFF} + to_months(n::INT))::DATE)"
)

FORECAST_VINTAGE_ACCURACY = f"""{_build_forecast_runs_cte(_VINTAGE_DATES)},
    measured AS (
        SELECT run_date, horizon, avg(forecast - revenue) AS bias, {error_metrics_sql("forecast")}
        FROM forecasts JOIN ({MONTHLY_PANEL}) USING (category, period) GROUP BY run_date, horizon)
SELECT run_date, horizon, n_forecasts, coalesce(n_rows, 0) AS n_rows, bias, rmse, mae, r2, mape
FROM (SELECT run_date, horizon, count(*) AS n_forecasts FROM forecasts GROUP BY ALL)
LEFT JOIN measured USING (run_date, horizon)"""

_VERSION_TRAINING_SQL = (
    "SELECT fit, 10 AS penalty, features.* FROM versions JOIN features ON period < fit"
)

MODEL_PROMOTION_RUN = f"""{FEATURES_CTE},
    versions AS (SELECT DISTINCT greatest(period, {CUTOFF}) AS fit FROM features),
    {build_ridge_cte(_VERSION_TRAINING_SQL)},
    trials AS MATERIALIZED (
        SELECT fit, period, count(*) AS n_rows, sqrt(avg((revenue - ({PREDICTION})) ^ 2)) AS rmse,
            dense_rank() OVER (ORDER BY period) AS turn
        FROM features JOIN models ON fit <= period WHERE period > {CUTOFF} GROUP BY fit, period),
    champions AS (
        SELECT 1 AS turn, {CUTOFF} AS fit
        UNION ALL
        SELECT c.turn + 1, if(rival.rmse < own.rmse - 1e-6, rival.fit, own.fit)
        FROM champions c JOIN trials own USING (turn, fit)
        JOIN trials rival ON rival.period = own.period AND rival.fit = own.period)
SELECT own.period, own.fit AS champion_version, own.n_rows, own.rmse AS champion_rmse,
    rival.rmse AS challenger_rmse, rival.rmse < own.rmse - 1e-6 AS is_promoted
FROM champions JOIN trials own USING (turn, fit)
JOIN trials rival ON rival.period = own.period AND rival.fit = own.period"""


def _replace_orders_source(orders_table: str, statement: str) -> str:
    """Wrap a SQL statement so that it reads ``orders_table`` instead of ``retail_orders``."""
    return f"(WITH retail_orders AS (FROM {orders_table}) FROM ({statement}))"


CLEAN_ORDERS_RUN = f"""WITH
    single AS (
        SELECT DISTINCT * EXCLUDE (received_at) FROM retail_orders WHERE order_id IS NOT NULL
        UNION ALL SELECT * EXCLUDE (received_at) FROM retail_orders WHERE order_id IS NULL),
    merged AS {_replace_orders_source("single", MERGE_ORDER_CORRECTIONS)},
    respelt AS (
        SELECT merged.* REPLACE (coalesce(listed_category, merged.category) AS category)
        FROM merged LEFT JOIN {_replace_orders_source("merged", CATEGORY_SPELLINGS)} s
            ON s.category = merged.category)
SELECT category, period, coalesce(a.revenue, 0) AS raw_revenue,
    coalesce(b.revenue, 0) - coalesce(a.revenue, 0) AS repeat_change,
    coalesce(c.revenue, 0) - coalesce(b.revenue, 0) AS correction_change,
    coalesce(d.revenue, 0) - coalesce(c.revenue, 0) AS spelling_change,
    coalesce(d.revenue, 0) AS revenue, coalesce(d.n_orders, 0) AS n_orders,
    d.revenue IS NOT NULL AS in_panel
FROM ({MONTHLY_PANEL}) a
FULL JOIN {_replace_orders_source("single", MONTHLY_PANEL)} b USING (category, period)
FULL JOIN {_replace_orders_source("merged", MONTHLY_PANEL)} c USING (category, period)
FULL JOIN {_replace_orders_source("respelt", MONTHLY_PANEL)} d USING (category, period)"""
