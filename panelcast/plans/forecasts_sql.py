"""DuckDB reference SQL for the queries in :mod:`.forecasts`."""

from panelcast.plans.inputs_sql import (
    FEATURES_CTE,
    FORECASTS_CTE,
    decimal_sum,
    build_features_cte,
    build_forecasts_cte,
    build_panel_cte,
    build_pooled_ridge_cte,
)
from panelcast.plans.panel_sql import LINEITEM_PANEL_CTE

RIDGE_FORECAST = (
    f"{FORECASTS_CTE} SELECT category, horizon, period_label, forecast FROM forecasts"
)

FORECAST_PIVOT = f"""{FORECASTS_CTE},
    labels AS (SELECT list(DISTINCT period_label ORDER BY period_label) FROM forecasts),
    cells AS (
        SELECT category, unnest((FROM labels)) AS period_label
        FROM (SELECT DISTINCT category FROM forecasts))
SELECT category, period_label, (dense_rank() OVER (ORDER BY period_label))::INT AS column_no,
    forecast
FROM cells LEFT JOIN forecasts USING (category, period_label)"""

FORECAST_TOTALS = f"""{FORECASTS_CTE}
SELECT period_label, count(*) AS n_categories, {decimal_sum("forecast")} AS total,
    format('R$ {{:,.2f}}', total) AS total_label
FROM forecasts GROUP BY period_label"""

_STORE_CATEGORY_KEYS = "store_id, category"
_STORE_FORECASTS_CTE = f"""WITH RECURSIVE {build_panel_cte("retail_orders", _STORE_CATEGORY_KEYS)}, {build_features_cte(_STORE_CATEGORY_KEYS)},
    {build_pooled_ridge_cte()}, {build_forecasts_cte(_STORE_CATEGORY_KEYS)}"""

STORE_CATEGORY_FORECAST = f"""{_STORE_FORECASTS_CTE}
SELECT store_id, category, horizon, period_label, forecast FROM forecasts"""

_ROLLUP_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{level}', {territory}, {department}, period_label, forecast FROM placed"
    for level, territory, department in [
        ("territory_department", "territory", "department"),
        ("territory", "territory", "'*'"),
        ("department", "'*'", "department"),
        ("chain", "'*'", "'*'"),
    ]
)

FORECAST_ROLLUP = f"""{_STORE_FORECASTS_CTE},
    placed AS (
        SELECT coalesce(territory, 'unassigned') AS territory,
            coalesce(department, 'unassigned') AS department, period_label, forecast
        FROM forecasts LEFT JOIN retail_stores USING (store_id)
        LEFT JOIN category_catalog USING (category))
SELECT * EXCLUDE (forecast), count(*) AS n_series, {decimal_sum("forecast")} AS total
FROM ({_ROLLUP_LEVELS_SQL}) levels(rollup_level, territory, department, period_label, forecast) GROUP BY ALL"""

LINEITEM_FORECAST = f"""{LINEITEM_PANEL_CTE}, {build_features_cte()}, {build_pooled_ridge_cte("DATE '2001-01-01'")},
    {build_forecasts_cte()}
SELECT category, horizon, period_label, forecast FROM forecasts"""

COLD_START_FORECAST = f"""{FEATURES_CTE},
    placed AS (
        SELECT DISTINCT category, coalesce(department, 'unassigned') AS department
        FROM panel LEFT JOIN category_catalog USING (category)),
    seasons AS (
        SELECT department, month_of_year, sum(revenue) / sum(revenue_ma12) AS ratio
        FROM features JOIN placed USING (category) GROUP BY department, month_of_year
        HAVING least(sum(revenue), sum(revenue_ma12)) >= 0.0001),
    recent AS (
        SELECT *, month(period) AS month_of_year
        FROM panel ANTI JOIN features USING (category) JOIN placed USING (category)
        QUALIFY row_number() OVER (PARTITION BY category ORDER BY period DESC) <= 3),
    levels AS (
        SELECT category, department, max(period) AS origin,
            sum(revenue) / sum(coalesce(ratio, 1)) AS base_level
        FROM recent LEFT JOIN seasons USING (department, month_of_year) GROUP BY ALL),
    ahead AS (
        SELECT *, (origin + to_months(horizon))::DATE AS period, month(period) AS month_of_year
        FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM levels))
SELECT category, horizon, period, department, base_level, coalesce(ratio, 1) AS season_index,
    base_level * season_index AS forecast
FROM ahead LEFT JOIN seasons USING (department, month_of_year)"""

PURCHASE_PLAN = f"""{FORECASTS_CTE},
    priced AS (
        SELECT f.category, horizon, period_label, forecast,
            sum(net_revenue) / sum(quantity) AS unit_price,
            sum(net_revenue * u.margin_pct) FILTER (isfinite(u.margin_pct))
                / sum(net_revenue) FILTER (isfinite(u.margin_pct)) AS margin_pct
        FROM forecasts f LEFT JOIN (
            FROM usable WHERE isfinite(net_revenue) AND net_revenue > 0 AND quantity > 0) u
            ON u.category = f.category AND date_diff('month', u.period, origin) BETWEEN 0 AND 11
        GROUP BY f.category, horizon, period_label, forecast)
SELECT *, greatest(forecast, 0) / unit_price AS units,
    greatest(forecast, 0) * (1 - margin_pct / 100) AS purchase_budget
FROM priced"""
