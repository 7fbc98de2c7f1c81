from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.config import DEFAULT, ForecastConfig
from panelcast.operators.features import add_features, build_features, get_dropped_rows
from panelcast.operators.forecasting import future_features, get_latest_per_series
from panelcast.operators.panel import build_monthly_panel
from tests.samples import make_df, month, order, make_linear_orders

START = date(2023, 7, 1)
HISTORY_FEATURES = [
    name for name in DEFAULT.features if name.startswith("revenue") or "lag" in name
]


def make_panel(spark, orders):
    return build_monthly_panel(make_df(spark, "retail_orders", orders))


def history(row):
    return [row[name] for name in HISTORY_FEATURES]


def make_orders_with_overrides(month_number, **overrides):
    """Generate 15 months of linear orders, overriding fields in the given month (1-based)."""
    period = month(START, month_number - 1)
    return [
        {**r, **overrides} if r["order_date"] == period else r
        for r in make_linear_orders("A", START, 15)
    ]


@pytest.fixture(scope="module")
def ramps(spark):
    orders = (
        make_linear_orders("A", START, 15)
        + make_linear_orders("B", date(2023, 6, 1), 13)
        + make_linear_orders("C", START, 12)
    )
    return build_features(make_panel(spark, orders))


def test_features_match_hand_computed_values(ramps):
    rows = sorted(ramps.collect())
    assert [f"{row.category}{row.period.month}" for row in rows] == [
        "A7",
        "A8",
        "A9",
        "B6",
    ]
    expected_first = [1200, 1100, 1000, 700, 1100, 950, 650, 9.090909, 22, 32, 12]
    expected_last = [1400, 1300, 1200, 900, 1300, 1150, 850, 7.692308, 24, 34, 14]
    assert history(rows[0]) == pytest.approx(expected_first)
    assert history(rows[2]) == pytest.approx(expected_last)


def test_future_rows_shift_lags_and_carry_forward_other_history_features(ramps):
    rows = sorted(future_features(get_latest_per_series(ramps)).collect())
    assert [row.period.month for row in rows] == [10, 11, 12, 7, 8, 9]
    assert [row.is_q4 for row in rows] == [1, 1, 0, 0, 0, 1]
    expected = [1500, 1400, 1300, 1200, 1300, 1150, 850, 7.692308, 24, 34, 14]
    assert all(history(row) == pytest.approx(expected) for row in rows[:3])


def test_lags_windows_horizon_and_quarter_can_be_configured(spark):
    config = ForecastConfig(
        lags=(1, 4), windows=(2,), horizon=5, future_q4_months=(10, 11, 12)
    )
    features = build_features(
        make_panel(spark, make_linear_orders("A", START, 15)), config
    )
    assert features.count() == 11
    rows = sorted(
        future_features(get_latest_per_series(features, config), config).collect()
    )
    assert [row.is_q4 for row in rows] == [1, 1, 1, 0, 0]
    assert {(r.revenue_lag1, r.revenue_lag4, r.revenue_ma2) for r in rows} == {
        (1500, 1400, 1350)
    }


def test_lags_skip_missing_months(spark):
    rows = sorted(
        build_features(
            make_panel(spark, make_orders_with_overrides(13, category=None))
        ).collect()
    )
    assert [(row.revenue, row.revenue_lag1) for row in rows] == [
        (1400, 1200),
        (1500, 1400),
    ]


@pytest.mark.parametrize(
    ("orders", "reasons"),
    [
        (
            make_orders_with_overrides(13, ticket=None),
            {1300: "missing_measure", 1400: "missing_previous_measure"},
        ),
        (make_orders_with_overrides(12, net_revenue=0.0), {1400: "zero_base"}),
        (
            make_orders_with_overrides(12, net_revenue=None)
            + [
                order("A", month(START, 11), x)
                for x in (100000000.001, 0.002, -100000000.003)
            ],
            {1400: "zero_base"},
        ),
    ],
)
def test_incomplete_rows_are_dropped_with_a_reason(spark, orders, reasons):
    panel = make_panel(spark, orders)
    dropped = sorted(get_dropped_rows(add_features(panel)).collect())
    assert [row.reason for row in dropped[:12]] == ["warm_up"] * 12
    assert {row.revenue: row.reason for row in dropped[12:]} == reasons
    retained_revenues = {row.revenue for row in build_features(panel).collect()}
    assert retained_revenues == {1300, 1400, 1500} - set(reasons)


CENTS = st.integers(-10_000, 10_000_000).map(lambda cents: cents / 100)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(CENTS, min_size=14, max_size=20), st.integers(0, 13), CENTS, st.randoms()
)
def test_features_depend_only_on_prior_rows_of_same_series(
    spark, amounts, cutoff, new_amount, rng
):
    def make_series(values):
        return [
            order("A", month(START, offset), value)
            for offset, value in enumerate(values)
        ]

    def get_features_through_cutoff(orders):
        df = add_features(make_panel(spark, orders)).filter("category = 'A'")
        return sorted(df.select("period", *DEFAULT.features).collect())[: cutoff + 1]

    altered = make_series(
        [*amounts[:cutoff], new_amount, *amounts[:cutoff:-1]]
    ) + make_linear_orders("B", START, 14)
    rng.shuffle(altered)
    assert get_features_through_cutoff(altered) == get_features_through_cutoff(
        make_series(amounts)
    )
