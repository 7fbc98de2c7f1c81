"""Building blocks of the DuckDB statements that restate the named queries.

They take other routes than the library on purpose: decimal sums, self-joins and Gauss-Jordan
elimination. Each block is a list of common table expressions.
"""

CUTOFF = "DATE '2024-06-01'"
SPLIT = f"CASE WHEN period < {CUTOFF} THEN 'train' ELSE 'test' END"
VALID_MONTH = "order_year BETWEEN 1900 AND 2100 AND order_month BETWEEN 1 AND 12"
CATEGORY_CODE_EXPR = "(('0x' || md5(category)[:8])::BIGINT % 100)::INT"

FEATURE_NAMES = (
    "revenue_lag1 revenue_lag2 revenue_lag3 revenue_lag6 revenue_ma3 revenue_ma6 revenue_ma12 "
    "revenue_growth_pct month_sin month_cos is_q4 is_nov_dec month_of_year ticket_lag1 margin_lag1 "
    "orders_lag1 category_code"
).split()
FEATURE_LIST = ", ".join(FEATURE_NAMES)

PREDICTION = "intercept + " + " + ".join(
    f"weights[{at}] * ({name} - means[{at}]) / scales[{at}]"
    for at, name in enumerate(FEATURE_NAMES, 1)
)


def decimal_sum(value: str, over: str = "") -> str:
    """The decimal sum of a column's finite values, as the nearest double."""
    exact = f"(CASE WHEN isfinite({value}) THEN {value} END)::VARCHAR::DECIMAL(30, 9)"
    return f"(sum({exact}) {over})::VARCHAR::DOUBLE"


def calendar(q4_months: str = "10, 11, 12") -> str:
    """The calendar features of the column ``period``."""
    return f"""
        round(sin(2 * pi() * month(period) / 12), 9) + 0.0 AS month_sin,
        round(cos(2 * pi() * month(period) / 12), 9) + 0.0 AS month_cos,
        (month(period) IN ({q4_months}))::INT AS is_q4,
        (month(period) IN (11, 12))::INT AS is_nov_dec,
        month(period)::INT AS month_of_year"""


def error_metrics_sql(estimate: str = "prediction") -> str:
    """The row count and four error measures of an estimate of ``revenue``."""
    error = f"(revenue - {estimate})"
    return f"""
        count(*) AS n_rows, sqrt(avg({error} ^ 2)) AS rmse, avg(abs({error})) AS mae,
        CASE WHEN count(*) = 1 THEN NULL
             WHEN count(DISTINCT revenue) = 1 THEN (max(abs({error})) = 0)::DOUBLE
             ELSE 1 - avg({error} ^ 2) / var_pop(revenue) END AS r2,
        if(bool_or(revenue = -1), NULL, 100 * avg(abs({error} / (revenue + 1)))) AS mape"""


def build_panel_cte(orders: str, keys: str = "category") -> str:
    """Defines ``usable`` and ``panel``."""
    present = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""
    usable AS (
        SELECT *, CASE WHEN {VALID_MONTH} THEN make_date(order_year, order_month, 1) END AS period
        FROM {orders} WHERE {present} AND {VALID_MONTH}),
    panel AS (
        SELECT {keys}, period, coalesce({decimal_sum("net_revenue")}, 0) AS revenue,
            count(order_id) AS n_orders,
            {decimal_sum("ticket")} / count(*) FILTER (isfinite(ticket)) AS avg_ticket,
            {decimal_sum("margin_pct")} / count(*) FILTER (isfinite(margin_pct)) AS avg_margin,
            coalesce(sum(quantity), 0)::BIGINT AS total_quantity
        FROM usable GROUP BY {keys}, period)"""


def build_features_cte(keys: str = "category") -> str:
    """Defines ``featured`` and ``features`` from ``panel``."""
    lags = ", ".join(
        f"lag(revenue, {k}) OVER series AS revenue_lag{k}" for k in (1, 2, 3, 6)
    )
    frames = {
        k: f"OVER (series ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)"
        for k in (3, 6, 12)
    }
    means = ", ".join(
        f"CASE WHEN n_before >= {k} THEN {decimal_sum('revenue', frame)} / {k} END AS revenue_ma{k}"
        for k, frame in frames.items()
    )
    needed = [*FEATURE_NAMES, "avg_ticket", "avg_margin"]
    return f"""
    featured AS (
        SELECT *, row_number() OVER series - 1 AS n_before, {lags}, {means},
            100 * (revenue_lag1 / nullif(revenue_lag2, 0) - 1) AS revenue_growth_pct, {calendar()},
            lag(avg_ticket) OVER series AS ticket_lag1, lag(avg_margin) OVER series AS margin_lag1,
            lag(n_orders) OVER series AS orders_lag1, {CATEGORY_CODE_EXPR} AS category_code
        FROM panel WINDOW series AS (PARTITION BY {keys} ORDER BY period)),
    features AS (
        SELECT {keys}, period, revenue, {FEATURE_LIST} FROM featured
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in needed)})"""


def build_ridge_cte(training: str) -> str:
    """Defines ``solution`` and ``models``: one per ``fit`` of the rows, with its ``penalty``."""
    target = len(FEATURE_NAMES) + 1
    return f"""
    training AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({training})),
    entries AS (
        SELECT fit, penalty, id, unnest(range(1, {target + 1})) AS i,
            unnest([{FEATURE_LIST}, revenue]::DOUBLE[]) AS x
        FROM training),
    scaling AS (
        SELECT fit, i, count(*) AS n_train, avg(x) AS mean, max(x) - min(x) >= 1e-9 AS varies,
            CASE WHEN varies AND i < {target} THEN stddev_pop(x) ELSE 1 END AS scale
        FROM entries GROUP BY fit, i),
    scaled AS (
        SELECT fit, penalty, id, i, CASE WHEN varies THEN (x - mean) / scale ELSE 0 END AS z
        FROM entries JOIN scaling USING (fit, i)),
    elimination AS (
        SELECT a.fit, 1 AS k, a.i, b.i AS j, sum(a.z * b.z) + (a.i = b.i)::INT * max(a.penalty) AS v
        FROM scaled a JOIN scaled b USING (id) WHERE a.i < {target} GROUP BY a.fit, a.i, b.i
        UNION ALL
        SELECT fit, k + 1, i, j, CASE WHEN i = k THEN v / kk ELSE v - ik * kj / kk END
        FROM (
            SELECT *, max(v) FILTER (i = k AND j = k) OVER (PARTITION BY fit) AS kk,
                max(v) FILTER (j = k) OVER (PARTITION BY fit, i) AS ik,
                max(v) FILTER (i = k) OVER (PARTITION BY fit, j) AS kj
            FROM elimination WHERE k < {target})),
    solution AS (
        SELECT scaling.*, v AS weight FROM scaling
        LEFT JOIN (FROM elimination WHERE k = {target} AND j = {target}) USING (fit, i)),
    models AS (
        SELECT fit, max(n_train) AS n_train, max(mean) FILTER (i = {target}) AS intercept,
            list(mean ORDER BY i) AS means, list(scale ORDER BY i) AS scales,
            list(weight ORDER BY i) AS weights
        FROM solution GROUP BY fit)"""


def build_pooled_ridge_cte(cutoff: str = CUTOFF) -> str:
    """The one model of all rows before a cutoff."""
    return build_ridge_cte(
        f"SELECT 0 AS fit, 10 AS penalty, * FROM features WHERE period < {cutoff}"
    )


def build_future_cte(origins: str, keys: str = "category") -> str:
    """Defines ``future``: the next three months' features of the given feature rows."""
    return f"""
    ahead AS (
        SELECT * REPLACE ((period + to_months(horizon))::DATE AS period), period AS origin
        FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM ({origins}))),
    future AS (
        SELECT {keys}, origin, horizon, period, revenue AS revenue_lag1,
            ahead.revenue_lag1 AS revenue_lag2, ahead.revenue_lag2 AS revenue_lag3,
            ahead.revenue_lag3 AS revenue_lag6, revenue_ma3, revenue_ma6, revenue_ma12,
            revenue_growth_pct, {calendar("9, 10, 11")},
            ticket_lag1, margin_lag1, orders_lag1, category_code
        FROM ahead)"""


def latest_rows_sql(keys: str = "category") -> str:
    """Selects each series' last feature row."""
    return f"FROM features QUALIFY period = max(period) OVER (PARTITION BY {keys})"


def build_forecasts_cte(keys: str = "category", fit: str = "0") -> str:
    """Defines ``forecasts`` from ``features`` and ``models``."""
    return f"""{build_future_cte(latest_rows_sql(keys), keys)},
    forecasts AS (
        SELECT {keys}, origin, period, horizon, strftime(period, '%Y-%m') AS period_label,
            {PREDICTION} AS prediction, round_even(prediction * 100, 0) / 100 + 0.0 AS forecast
        FROM future JOIN models ON fit = {fit})"""


PANEL_CTE = f"WITH RECURSIVE {build_panel_cte('retail_orders')}"
FEATURES_CTE = f"{PANEL_CTE}, {build_features_cte()}"
SCORED_CTE = f"""{FEATURES_CTE}, {build_pooled_ridge_cte()},
    scored AS (
        SELECT features.*, {SPLIT} AS split, {PREDICTION} AS prediction
        FROM features JOIN models ON fit = 0)"""
FORECASTS_CTE = f"{SCORED_CTE}, {build_forecasts_cte()}"

STACKED_CTE = f"""{SCORED_CTE},
    stacked AS (
        SELECT category, period, split, revenue, unnest([1, 2, 3, 4]) AS place,
            unnest(['ridge', 'revenue_lag1', 'revenue_ma3', 'revenue_ma12']) AS model,
            unnest([scored.prediction, revenue_lag1, revenue_ma3, revenue_ma12]) AS prediction
        FROM scored)"""

CURRENT_PLANS_CTE = """
    plans AS (
        SELECT team, category, date_trunc('month', plan_month)::DATE AS period, plan_id,
            planned_revenue
        FROM revenue_plans
        WHERE team IS NOT NULL AND category IS NOT NULL AND plan_month IS NOT NULL
            AND isfinite(planned_revenue)
        QUALIFY row_number() OVER (
            PARTITION BY team, category, period ORDER BY submitted_at DESC, plan_id DESC) = 1)"""

_ORDER_COLUMNS = """order_id, order_date, order_year, order_month, category, net_revenue, ticket,
            margin_pct, quantity, store_id, seller_id"""

CORRECTED_ORDERS_CTE = f"""
    deciding AS (
        FROM order_corrections WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) = 1),
    corrected AS (
        SELECT {_ORDER_COLUMNS}, NULL::BIGINT AS correction_id
        FROM retail_orders ANTI JOIN deciding USING (order_id)
        UNION ALL
        SELECT {_ORDER_COLUMNS}, correction_id FROM deciding WHERE change_kind = 'upsert')"""
