"""DuckDB reference SQL for the queries in :mod:`.panel`."""

from panelcast.plans.inputs_sql import (
    FEATURES_CTE,
    PANEL_CTE,
    VALID_MONTH,
    decimal_sum,
    build_panel_cte,
)

MONTHLY_PANEL = f"{PANEL_CTE} SELECT * FROM panel ORDER BY category, period"

PANEL_PROFILE = f"""{FEATURES_CTE}
SELECT (SELECT count(*) FROM retail_orders) AS n_records,
    (SELECT count(*) FROM usable) AS n_usable_records,
    count(*) AS n_panel_rows, count(DISTINCT category) AS n_categories,
    min(period) AS first_period, max(period) AS last_period,
    (SELECT count(*) FROM features) AS n_feature_rows,
    (SELECT count(DISTINCT category) FROM features) AS n_feature_categories
FROM panel"""

DISTINCT_SERIES = f"""{FEATURES_CTE},
    steps AS (
        SELECT category, period, date_diff(
            'month', lag(period) OVER (PARTITION BY category ORDER BY period), period) AS step
        FROM panel)
SELECT category, min(steps.period) AS first_period, max(steps.period) AS last_period,
    count(*) AS n_months,
    date_diff('month', first_period, last_period) + 1 - n_months AS n_missing_months,
    coalesce(max(step) - 1, 0) AS longest_gap, count(features.period) AS n_feature_rows,
    max(features.period) AS forecast_origin
FROM steps LEFT JOIN features USING (category, period) GROUP BY category"""

_QUALITY_CHECKS = {
    "null_category": "category IS NULL",
    "null_order_id": "order_id IS NULL",
    "bad_period": f"({VALID_MONTH}) IS NOT TRUE",
    "missing_revenue": "isfinite(net_revenue) IS NOT TRUE",
    "missing_ticket": "isfinite(ticket) IS NOT TRUE",
    "missing_margin": "isfinite(margin_pct) IS NOT TRUE",
    "date_mismatch": (
        f"{VALID_MONTH} AND (year(order_date) <> order_year OR month(order_date) <> order_month)"
    ),
    "unlisted_category": (
        "category IS NOT NULL AND category NOT IN (SELECT category FROM category_catalog)"
    ),
    "repeated_record": "order_id IS NOT NULL AND copy_no > 1",
}
_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_failed FROM numbered WHERE {condition}"
    for name, condition in _QUALITY_CHECKS.items()
)

ORDER_QUALITY_REPORT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_date, order_year, order_month, category, net_revenue, ticket,
            margin_pct, quantity, store_id, seller_id, note) AS copy_no
    FROM retail_orders)
SELECT *, 100 * n_failed / (SELECT nullif(count(*), 0) FROM retail_orders) AS failed_pct
FROM ({_FAILURE_COUNTS_SQL})"""

CATEGORY_SPELLINGS = f"""
WITH listed AS (
    SELECT lower(strip_accents(trim(category))) AS folded, min(category) AS listed_category
    FROM category_catalog GROUP BY folded HAVING count(*) = 1)
SELECT category, listed_category, count(*) AS n_records,
    coalesce({decimal_sum("net_revenue")}, 0) AS revenue
FROM retail_orders LEFT JOIN listed ON folded = lower(strip_accents(trim(category)))
WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_catalog)
GROUP BY ALL"""

GAP_FILLED_PANEL = f"""{PANEL_CTE},
    months AS (
        SELECT category,
            unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM panel GROUP BY category),
    filled AS (
        SELECT category, period, coalesce(panel.revenue, 0) AS revenue,
            coalesce(n_orders, 0) AS n_orders, panel.revenue IS NULL AS is_filled
        FROM months LEFT JOIN panel USING (category, period))
SELECT f.*, m.revenue AS revenue_prev_month, y.revenue AS revenue_prev_year
FROM filled f
LEFT JOIN filled m ON m.category = f.category AND m.period = f.period - INTERVAL 1 MONTH
LEFT JOIN filled y ON y.category = f.category AND y.period = f.period - INTERVAL 1 YEAR"""

SELLER_FEATURES = f"""{PANEL_CTE},
    sellers AS (
        SELECT category, period, seller_id, count(*) AS n FROM usable
        WHERE seller_id IS NOT NULL GROUP BY ALL),
    months AS (
        SELECT category, period, count(seller_id) AS n_sellers,
            first(seller_id ORDER BY n DESC, seller_id) AS top_seller_id,
            max(n) / sum(n) AS top_seller_share
        FROM panel LEFT JOIN sellers USING (category, period) GROUP BY ALL)
SELECT *, lag(n_sellers) OVER series AS sellers_lag1,
    lag(top_seller_share) OVER series AS top_share_lag1
FROM months WINDOW series AS (PARTITION BY category ORDER BY period)"""

LINEITEM_PANEL_CTE = f"""WITH RECURSIVE
    items AS (
        SELECT l_orderkey AS order_id, year(o_orderdate) AS order_year,
            month(o_orderdate) AS order_month, p_type AS category,
            try_cast(l_extendedprice::VARCHAR AS DECIMAL(14, 2)) AS price,
            try_cast(l_discount::VARCHAR AS DECIMAL(4, 2)) AS discount,
            try_cast(trunc(l_quantity) AS BIGINT) AS quantity,
            price * (1 - discount) AS amount
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
        WHERE o_orderdate < DATE '2001-08-01'),
    records AS (
        SELECT *, amount::DOUBLE AS net_revenue, (40 - 100 * discount)::DOUBLE AS margin_pct,
            floor((20000 * amount + 100 * quantity)::BIGINT / nullif(200 * quantity, 0)) / 100
                AS ticket
        FROM items),
    {build_panel_cte("records")}"""

LINEITEM_MONTHLY_PANEL = f"{LINEITEM_PANEL_CTE} SELECT * FROM panel"
