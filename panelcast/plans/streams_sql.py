"""DuckDB SQL for the results of the streams in :mod:`.streams` after all input is processed."""

from panelcast.plans.forecasts_sql import RIDGE_FORECAST
from panelcast.plans.inputs_sql import (
    CORRECTED_ORDERS_CTE,
    CURRENT_PLANS_CTE,
    PANEL_CTE,
    decimal_sum,
)

STREAM_MONTHLY_PANEL = f"""{PANEL_CTE}
SELECT panel.*, max(received_at) AS last_received_at
FROM panel JOIN usable USING (category, period) GROUP BY ALL"""

_NULL_IF_DELETED_EXPRS = ", ".join(
    f"CASE WHEN change_kind = 'upsert' THEN {name} END AS {name}"
    for name in (
        "order_date order_year order_month category net_revenue ticket margin_pct quantity"
    ).split()
)

STREAM_ORDER_CORRECTIONS = f"""WITH {CORRECTED_ORDERS_CTE}
SELECT order_id, {_NULL_IF_DELETED_EXPRS}, correction_id, corrected_at,
    change_kind = 'delete' AS is_deleted
FROM deciding"""

STREAM_LATE_ORDERS = f"""{PANEL_CTE}
SELECT category, period, date_trunc('month', received_at)::DATE AS received_month,
    count(*) AS n_late, coalesce({decimal_sum("net_revenue")}, 0) AS late_revenue
FROM usable WHERE received_month > period GROUP BY ALL"""

STREAM_FORECAST_REFRESH = RIDGE_FORECAST

STREAM_PLAN_ATTAINMENT = f"""{PANEL_CTE}, {CURRENT_PLANS_CTE},
    counts AS (SELECT category, period, count(*) AS n_records FROM usable GROUP BY ALL)
SELECT team, category, period, planned_revenue, n_records, revenue,
    CASE WHEN planned_revenue > 0 THEN 100 * revenue / planned_revenue END AS attainment_pct
FROM plans JOIN panel USING (category, period) JOIN counts USING (category, period)"""
