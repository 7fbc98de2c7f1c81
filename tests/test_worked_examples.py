"""Small test cases with hand-calculated expected values. All records are synthetic."""

import math
from datetime import date, datetime

import pytest

from panelcast.jobs.model_registry import ModelRegistry
from panelcast.jobs.order_repair import repair_orders
from panelcast.models.base import NaiveBaseline
from panelcast.models.ridge import Ridge, score_per_series
from panelcast.operators import backtests, planning, quality, reports, sellers
from panelcast.operators.cold_start import cold_start_forecast
from panelcast.operators.evaluation import select_best_per_series
from panelcast.operators.features import add_features
from panelcast.operators.panel import build_monthly_panel
from panelcast.operators.purchasing import build_purchase_plan
from panelcast.session import create_local_df
from panelcast.storage import Store
from tests.samples import make_correction, make_df, order, make_linear_orders

MAY, JUNE, JULY, AUGUST = (date(2024, month, 1) for month in (5, 6, 7, 8))
KEY_SCHEMA = "category string, period date"
LATER = datetime(2024, 9, 1)
# On n rows with x = -1 and x = 1, this penalty scales the slope by n / (n + 2).
RIDGE = Ridge(("x",), penalty=2)


def assert_rows(df, expected, columns="*"):
    actual = sorted(map(tuple, df.select(*columns.split()).collect()), key=repr)
    rounded = [
        tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in actual
    ]
    assert rounded == sorted(expected, key=repr)


def lines(spark, slopes):
    """Build two rows per category and month, at x = -1 and x = 1, with revenue = slope * x."""
    rows = [(*key, x, slope * x) for key, slope in slopes.items() for x in (-1, 1)]
    return create_local_df(spark, rows, f"{KEY_SCHEMA}, x double, revenue double")


def make_catalog(spark, **departments):
    return create_local_df(
        spark, departments.items(), "category string, department string"
    )


def forecasts(spark, **amounts):
    rows = [
        (category, MAY, JUNE, 1, "2024-06", amount)
        for category, amount in amounts.items()
    ]
    schema = (
        "category string, origin date, period date, horizon int, period_label string"
    )
    return create_local_df(spark, rows, f"{schema}, forecast double")


@pytest.fixture(scope="module")
def plans(spark):
    """Return the buying team's current June plans: 119 for category a (revised) and 199 for b."""
    submissions = [
        ("a", 500, 1),
        ("a", 119, 2),
        ("a", math.nan, 3),
        ("b", 7, 1),
        ("b", 199, 1),
    ]
    cols = (
        "plan_id",
        "team",
        "category",
        "plan_month",
        "planned_revenue",
        "submitted_at",
    )
    rows = [
        dict(
            zip(
                cols,
                (
                    i,
                    "buying",
                    category,
                    date(2024, 6, 9),
                    amount,
                    datetime(2024, 1, day),
                ),
            )
        )
        for i, (category, amount, day) in enumerate(submissions)
    ]
    return planning.current_plans(make_df(spark, "revenue_plans", rows))


def test_order_quality(spark):
    orders = [
        order("a", MAY, 1),
        order("a", MAY, 1, received_at=LATER),
        order("a", MAY, 1, note="another sale", order_date=JUNE),
        order("A", MAY, math.nan, ticket=None, order_id=None),
        order(None, MAY, None, order_month=13),
    ]
    report_df = quality.check_order_quality(
        make_df(spark, "retail_orders", orders), make_catalog(spark, a=None)
    )
    single_failure_checks = "null_category null_order_id bad_period missing_ticket date_mismatch repeated_record"
    expected = [
        (check, 1, 20.0)
        for check in [*single_failure_checks.split(), "unlisted_category"]
    ]
    assert_rows(
        report_df, [*expected, ("missing_revenue", 2, 40.0), ("missing_margin", 0, 0.0)]
    )


def test_unmatched_categories(spark):
    sales = [
        ("Café", 9),
        ("CAFE ", 1),
        ("CAFE ", 2),
        ("tea", 4),
        ("soap", 5),
        (None, 6),
    ]
    orders_df = make_df(
        spark,
        "retail_orders",
        [order(category, MAY, amount) for category, amount in sales],
    )
    unmatched_df = quality.find_unmatched_categories(
        orders_df, make_catalog(spark, Café=None, Tea=None, TEA=None)
    )
    assert_rows(
        unmatched_df,
        [("CAFE ", "Café", 2, 3.0), ("tea", None, 1, 4.0), ("soap", None, 1, 5.0)],
    )


def test_seller_features(spark):
    seller_ids = {MAY: [7, 7, 7, 3, None], JULY: [9, 4], AUGUST: [None]}
    orders = [
        order("a", month, 1, seller_id=seller_id)
        for month in seller_ids
        for seller_id in seller_ids[month]
    ]
    assert_rows(
        sellers.seller_features(make_df(spark, "retail_orders", orders)),
        [
            ("a", MAY, 2, 7, 0.75, None, None),
            ("a", JULY, 2, 4, 0.5, 2, 0.75),
            ("a", AUGUST, 0, None, None, 2, 0.5),
        ],
    )


def test_seller_targets(spark):
    sales = [
        ("a", MAY, 30, 1),
        ("a", MAY, 10, 2),
        ("a", MAY, -50, 2),
        ("a", JUNE, 99, 3),
    ]
    orders = [
        order(*sale[:3], seller_id=sale[3]) for sale in [*sales, ("b", MAY, 5, 2)]
    ]
    targets_df = sellers.seller_targets(
        forecasts(spark, a=200, b=40), make_df(spark, "retail_orders", orders)
    )
    assert_rows(targets_df, [(1, "2024-06", 1, 150.0), (2, "2024-06", 2, 50.0 + 40.0)])


def test_forecast_rollup(spark):
    rows = [
        (1, "a", "2024-06", 1.1),
        (1, "b", "2024-06", 2.2),
        (2, "a", "2024-06", 4.4),
    ]
    schema = "store_id long, category string, period_label string, forecast double"
    rollup_df = reports.forecast_rollup(
        create_local_df(spark, rows, schema),
        create_local_df(spark, [(1, "north")], "store_id long, territory string"),
        make_catalog(spark, a="food"),
    )
    expected = [
        ("territory_department", "north", "food", 1, 1.1),
        ("territory_department", "north", "unassigned", 1, 2.2),
        ("territory_department", "unassigned", "food", 1, 4.4),
        ("territory", "north", "*", 2, 3.3),
        ("territory", "unassigned", "*", 1, 4.4),
        ("department", "*", "food", 2, 5.5),
        ("department", "*", "unassigned", 1, 2.2),
        ("chain", "*", "*", 3, 7.7),
    ]
    assert_rows(rollup_df.drop("period_label"), expected)


def test_forecast_versus_plan(spark, plans):
    gaps_df = planning.compute_plan_gaps(plans, forecasts(spark, a=100, c=1))
    assert_rows(gaps_df, [("buying", "a", "2024-06", 1, 119.0, 100.0, 19.0)])


def test_plan_versus_model_error(spark, plans):
    rows = [("a", JUNE, 99, 104), ("b", JUNE, 199, 185)]
    scored_df = create_local_df(
        spark, rows, f"{KEY_SCHEMA}, revenue double, prediction double"
    )
    # The plan errors are 20% and 0%; the model errors are 5% and 7%.
    expected = [("buying", JUNE, 2, 10.0, 6.0, 10.0, 9.5, 1, 2)]
    assert_rows(planning.compare_plan_and_model_errors(plans, scored_df), expected)


def test_horizon_backtest(spark):
    # Revenue rises by 100 a month through August, so the naive forecast is 100 * horizon too low.
    panel_df = build_monthly_panel(
        make_df(spark, "retail_orders", make_linear_orders("a", date(2023, 1, 1), 20))
    )
    metrics_df = backtests.backtest_direct(
        NaiveBaseline("revenue_lag1"), add_features(panel_df)
    )
    assert_rows(
        metrics_df, [(1, 3, 100.0), (2, 2, 200.0), (3, 1, 300.0)], "horizon n_rows rmse"
    )


def test_rolling_origin_backtest(spark):
    df = lines(spark, {("a", month): 6 for month in (MAY, JUNE, JULY)})
    expected = [(JUNE, 2, 3.0, 0.75), (JULY, 4, 2.0, 0.888889)]
    assert_rows(
        backtests.backtest_rolling_origin(RIDGE, df), expected, "period n_train rmse r2"
    )


def test_per_series_ridge(spark):
    slopes = {
        ("a", MAY): 6,
        ("b", MAY): -10,
        ("a", JUNE): 1,
        ("b", JUNE): 1,
        ("new", JUNE): 1,
    }
    scored_df = score_per_series(lines(spark, slopes), RIDGE).filter("revenue = 1")
    assert_rows(
        scored_df, [("a", 2, 3.0), ("b", 2, -5.0)], "category n_train prediction"
    )


def test_best_model_per_series(spark):
    predictions = {"a": (119, 104), "b": (89, 109)}
    rows = [
        (category, *model_pred, 99)
        for category in predictions
        for model_pred in zip(("one", "other"), predictions[category])
    ]
    schema = "category string, model string, prediction double, revenue double"
    scored_df = create_local_df(spark, rows, schema)
    expected = [
        ("a", 1, "other", 5.0, 5.0, 5.0, True),
        ("b", 1, "one", 10.0, 10.0, 10.0, False),
    ]
    assert_rows(select_best_per_series(scored_df, ["one", "other"]), expected)


def test_model_promotion(spark, tmp_path):
    # The June, July and August model versions have slopes of 3, 4 and 4.5.
    df = lines(spark, {("a", MAY): 6, ("a", JUNE): 6, ("a", JULY): 6, ("a", AUGUST): 1})
    ModelRegistry(Store(spark, tmp_path)).update(df, RIDGE)
    registry = ModelRegistry(Store(spark, tmp_path))
    expected = [(JULY, JUNE, 2, 3.0, 2.0, True), (AUGUST, JULY, 2, 3.0, 3.5, False)]
    assert_rows(registry.decisions(), expected)
    assert registry.serving_version() == JULY
    assert registry.load(AUGUST).slopes == pytest.approx([4.5])


def test_purchase_plan(spark):
    orders = [
        order("a", MAY, 30, quantity=2, margin_pct=10),
        order("a", date(2023, 6, 1), 10, quantity=5, margin_pct=50),
        order("a", MAY, 10, quantity=3, margin_pct=math.nan),
        order("a", date(2023, 5, 1), 9),
        order("a", JUNE, 9),
        order("a", MAY, -9),
        order("b", MAY, 8),
    ]
    plan_df = build_purchase_plan(
        forecasts(spark, a=100, b=-1, c=7), make_df(spark, "retail_orders", orders)
    )
    expected = [
        ("a", 5.0, 20.0, 20.0, 80.0),
        ("b", 8.0, 20.0, 0.0, 0.0),
        ("c", *[None] * 4),
    ]
    assert_rows(
        plan_df, expected, "category unit_price margin_pct units purchase_budget"
    )


def test_cold_start_forecast(spark):
    # The established category's only complete row is May, with twice its twelve-month mean.
    orders = make_linear_orders("old", date(2023, 5, 1), 13) + [
        order("new", date(2024, 3, 1), 30)
    ]
    orders += [
        order("newer", MAY, 50),
        order("newer", JUNE, 10),
        order("unlisted", MAY, 8),
    ]
    features_df = add_features(
        build_monthly_panel(make_df(spark, "retail_orders", orders))
    )
    forecast_df = cold_start_forecast(
        features_df, make_catalog(spark, old="toys", new="toys", newer="toys")
    )
    amounts = {"new": (30.0, 60.0, 30.0), "newer": (20.0,) * 3, "unlisted": (8.0,) * 3}
    expected = [
        (category, *horizon_forecast)
        for category in amounts
        for horizon_forecast in enumerate(amounts[category], 1)
    ]
    assert_rows(forecast_df, expected, "category horizon forecast")


def test_order_repair(spark, tmp_path):
    orders = [
        order("Tea", MAY, 10, order_id="1"),
        order("Tea", MAY, 10, order_id="1", received_at=LATER),
        *[order("Tea", MAY, 1, order_id=None)] * 2,
        order("Tea", MAY, 20, order_id="2"),
        order("TEA ", MAY, 5, order_id="3"),
        order("Tea", MAY, 7, order_id="4", order_month=None),
    ]
    corrections_df = make_df(
        spark, "order_corrections", [make_correction(1, 1, "2", order("TEA ", MAY, 3))]
    )
    store = Store(spark, tmp_path)
    repair_orders(
        make_df(spark, "retail_orders", orders),
        corrections_df,
        make_catalog(spark, Tea=None),
        store,
    )
    expected = [
        ("Tea", MAY, 42.0, -10.0, -20.0, 8.0, 20.0, 3, True),
        ("TEA ", MAY, 5.0, 0.0, 3.0, -8.0, 0.0, 0, False),
    ]
    assert_rows(store.read("bridge"), expected)
    expected_quarantined = [("1", 1, "repeated_record"), ("4", 1, "bad_period")]
    assert_rows(store.read("set_aside"), expected_quarantined, "order_id copies reason")
    assert_rows(store.read("clean_panel"), [("Tea", MAY, 20.0, 3, 10.0, 20.0, 5)])
    assert store.read("clean_orders").count() == 5
