"""DuckDB reference SQL for the queries in :mod:`.features`."""

from panelcast.plans.inputs_sql import (
    CATEGORY_CODE_EXPR,
    CUTOFF,
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURES_CTE,
    PANEL_CTE,
    SCORED_CTE,
    SPLIT,
    calendar,
    decimal_sum,
    build_future_cte,
    latest_rows_sql,
)

BUILD_FEATURES = f"{FEATURES_CTE} SELECT * FROM features"

TARGET_LAGS = f"""{FEATURES_CTE}
SELECT category, period, revenue, revenue_lag1, revenue_lag2, revenue_lag3, revenue_lag6
FROM featured"""

TRAILING_MEANS = f"""{FEATURES_CTE}
SELECT category, period, revenue, revenue_ma3, revenue_ma6, revenue_ma12 FROM featured"""

LAGGED_GROWTH = (
    f"{FEATURES_CTE} SELECT category, period, revenue, revenue_growth_pct FROM featured"
)

COVARIATE_LAGS = f"""{FEATURES_CTE}
SELECT category, period, ticket_lag1, margin_lag1, orders_lag1 FROM featured"""

CALENDAR_FEATURES = f"""{PANEL_CTE}
SELECT category, period, strftime(period, '%Y-%m') AS period_label, month_of_year,
    quarter(period)::INT AS quarter, month_sin, month_cos, is_q4, is_nov_dec
FROM (SELECT category, period, {calendar()} FROM panel)"""

CATEGORY_CODE = f"""{PANEL_CTE}
SELECT *, count(*) OVER (PARTITION BY category_code) AS n_sharing
FROM (SELECT DISTINCT category, {CATEGORY_CODE_EXPR} AS category_code FROM usable)"""

DROPPED_ROWS_AUDIT = f"""{FEATURES_CTE}
SELECT category, period, revenue,
    CASE WHEN n_before < 12 THEN 'warm_up'
         WHEN avg_ticket IS NULL OR avg_margin IS NULL THEN 'missing_measure'
         WHEN ticket_lag1 IS NULL OR margin_lag1 IS NULL THEN 'missing_previous_measure'
         WHEN revenue_lag2 = 0 THEN 'zero_base' END AS reason
FROM featured ANTI JOIN features USING (category, period)"""

FUTURE_FEATURES = f"{FEATURES_CTE}, {build_future_cte(latest_rows_sql())} SELECT * EXCLUDE (origin) FROM future"

SPLIT_SUMMARY = f"""{FEATURES_CTE}
SELECT {SPLIT} AS split, count(*) AS n_rows, count(DISTINCT category) AS n_categories,
    min(period) AS first_period, max(period) AS last_period,
    {decimal_sum("revenue")} / count(*) AS mean_revenue
FROM features GROUP BY split"""

_SCALED_FEATURE_EXPRS = ", ".join(
    f"({name} - means[{index}]) / scales[{index}] AS {name}"
    for index, name in enumerate(FEATURE_NAMES, 1)
)

STANDARDIZE = f"""{SCORED_CTE}
SELECT category, period, split, revenue, {_SCALED_FEATURE_EXPRS} FROM scored JOIN models ON fit = 0"""

FEATURE_PROFILE = f"""{FEATURES_CTE},
    entries AS (
        SELECT period < {CUTOFF} AS is_train, revenue, unnest({FEATURE_NAMES}) AS feature,
            unnest([{FEATURE_LIST}]::DOUBLE[]) AS x
        FROM features)
SELECT feature, avg(x) FILTER (is_train) AS train_mean,
    stddev_pop(x) FILTER (is_train) AS train_std, avg(x) FILTER (NOT is_train) AS test_mean,
    (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift,
    nullif(corr(x, revenue) FILTER (is_train), 'NaN'::DOUBLE) AS correlation
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN entries USING (feature)
GROUP BY feature"""


def _build_folds_cte(position_expr: str, count_expr: str) -> str:
    return f"""{FEATURES_CTE},
    placed AS (
        SELECT *, {position_expr} - 1 AS row_pos, {count_expr} OVER () AS n
        FROM features WHERE period < {CUTOFF}),
    members AS (
        SELECT *, n - (4 - fold) * (n // 5) AS start,
            CASE WHEN row_pos < start THEN 'train' ELSE 'validation' END AS fold_role
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM placed) WHERE row_pos < start + n // 5)"""


_POSITION_FOLDS_CTE = _build_folds_cte(
    "row_number() OVER (ORDER BY category, period)", "count(*)"
)
TIME_FOLDS_CTE = _build_folds_cte(
    "dense_rank() OVER (ORDER BY period)", "count(DISTINCT period)"
)

EXPANDING_FOLDS = f"""{_POSITION_FOLDS_CTE}
SELECT fold, category, period, row_pos, fold_role FROM members"""

EXPANDING_FOLDS_BY_TIME = (
    f"{TIME_FOLDS_CTE} SELECT fold, category, period, fold_role FROM members"
)
