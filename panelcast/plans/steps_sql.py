"""DuckDB reference SQL for the queries in :mod:`.steps`."""

from panelcast.plans.inputs_sql import (
    CUTOFF,
    FEATURE_LIST,
    FEATURES_CTE,
    FORECASTS_CTE,
    PANEL_CTE,
    SCORED_CTE,
    SPLIT,
    STACKED_CTE,
    VALID_MONTH,
    error_metrics_sql,
    latest_rows_sql,
    build_panel_cte,
)

_SELECT_REVENUE = f"{FEATURES_CTE} SELECT category, period, revenue"
_SELECT_PREDICTIONS = (
    f"{SCORED_CTE} SELECT category, period, split, revenue, prediction"
)

MAKE_PERIOD = f"""
SELECT order_year, order_month,
    CASE WHEN {VALID_MONTH} THEN make_date(order_year, order_month, 1) END AS period,
    count(*) AS n_records
FROM retail_orders GROUP BY order_year, order_month"""

SORT_PANEL = f"""WITH {build_panel_cte("retail_orders", "store_id, category")}
SELECT * FROM panel ORDER BY store_id, category, period"""

CALENDAR_PARTS = (
    f"{_SELECT_REVENUE}, month_of_year, quarter(period)::INT AS quarter FROM featured"
)

CYCLICAL_MONTH = f"{_SELECT_REVENUE}, month_sin, month_cos FROM featured"

SEASON_FLAGS = f"{_SELECT_REVENUE}, is_q4, is_nov_dec FROM featured"

PERIOD_LABEL = (
    f"{_SELECT_REVENUE}, strftime(period, '%Y-%m') AS period_label FROM panel"
)

MONEY_LABELS = f"""{_SELECT_REVENUE}, revenue / 1000 AS revenue_k,
    format('R$ {{:,.2f}}', revenue) AS revenue_label,
    'R$' || if(revenue < 0, '-', '') || round(abs(revenue_k)::DECIMAL(30, 5), 1) || 'k'
        AS revenue_k_label
FROM panel"""

ROUND_VALUES = f"""{PANEL_CTE}
SELECT * REPLACE (
    round_even(avg_ticket * 100, 0) / 100 AS avg_ticket,
    round_even(avg_margin * 100, 0) / 100 AS avg_margin)
FROM panel"""

DROP_INCOMPLETE = (
    f"{FEATURES_CTE} SELECT * FROM panel SEMI JOIN features USING (category, period)"
)

TEMPORAL_SPLIT = (
    f"{FEATURES_CTE} SELECT category, period, {SPLIT} AS split, revenue FROM features"
)

FEATURE_MATRIX = f"""{_SELECT_REVENUE}, unnest(range(17))::INT AS position,
    unnest([{FEATURE_LIST}]::DOUBLE[]) AS value
FROM features"""

RIDGE = f"{_SELECT_PREDICTIONS}, revenue - prediction AS residual FROM scored"

TAG_ROWS = f"{_SELECT_PREDICTIONS}, 'ridge' AS model FROM scored WHERE split = 'test'"

STACK_RESULTS = f"{STACKED_CTE} SELECT * EXCLUDE (place) FROM stacked"

FILTER_EQUALS = f"""{STACKED_CTE}
SELECT model, split, {error_metrics_sql()} FROM stacked WHERE split = 'test' GROUP BY model, split"""

FIRST_SERIES = f"""{FEATURES_CTE}
SELECT DISTINCT category FROM features WHERE period >= {CUTOFF} ORDER BY category LIMIT 6"""

LATEST_PER_SERIES = f"{FEATURES_CTE} SELECT * {latest_rows_sql()}"

EXPAND_HORIZON = f"{FORECASTS_CTE} SELECT category, origin, horizon, period FROM future"

PREDICT = f"{FORECASTS_CTE} SELECT category, horizon, period, prediction FROM forecasts"
