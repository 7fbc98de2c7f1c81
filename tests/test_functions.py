import math
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, ForecastConfig
from panelcast.functions import amounts, labels, metrics, periods
from panelcast.session import create_local_df


def evaluate(spark, column_fn, values, dtype="double"):
    df = create_local_df(spark, zip(values), f"x {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def compute_exact_sum(spark, values, n_partitions=1):
    df = create_local_df(spark, zip(values), "x double").repartition(n_partitions)
    return df.agg(amounts.exact_sum("x")).first()[0]


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, amounts.finite, values) == [1.5, None, None, None, None]


@pytest.mark.parametrize(
    "values",
    [
        [0.1, 0.2, -0.3],
        [0.004, 0.004, -0.008],
        [0.01, -0.004, -0.006],
        [1e12 + 0.01, 0.02, -1e12 - 0.03],
        [100000000.001, 0.002, -100000000.003],
        [0.3333333333, 0.3333333333, -0.6666666666],
        [1e307, -1e307],
        [-0.0],
    ],
)
def test_offsetting_amounts_sum_to_positive_zero(spark, values):
    assert repr(compute_exact_sum(spark, values)) == "0.0"


@pytest.mark.parametrize("places", [2, 5, 17])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, places):
    rng = random.Random(1)
    values = [round(rng.uniform(-1e6, 1e6), places) for _ in range(5000)]
    sums = {
        compute_exact_sum(spark, values, n_partitions) for n_partitions in (1, 3, 7)
    }
    assert sums == {float(sum(Decimal(str(value)) for value in values))}


def test_exact_sum_handles_extreme_and_missing_values(spark):
    assert compute_exact_sum(spark, [1e200, 2e200]) == pytest.approx(3e200)
    assert compute_exact_sum(spark, [1e307]) == 1e307
    assert compute_exact_sum(spark, [1e-9, 2e-9]) == 3e-9
    assert compute_exact_sum(spark, [4e-10] * 10) == 4e-9
    assert compute_exact_sum(spark, [1e-300]) == 1e-300
    assert compute_exact_sum(spark, [1e8, -99999999.999]) == 0.001
    assert compute_exact_sum(spark, [None, math.nan, math.inf]) == 0.0


def test_round_cents_rounds_half_to_even(spark):
    rounded = evaluate(spark, amounts.round_cents, [0.125, 1.005, 1.015, 2.675, -0.001])
    assert repr(rounded) == "[0.12, 1.0, 1.01, 2.68, 0.0]"


def test_make_period_returns_null_for_invalid_year_or_month(spark):
    input_years = [1900, 2101, 24, None]
    years = evaluate(
        spark, lambda x: periods.make_period(x, F.lit(2)), input_years, "int"
    )
    months = evaluate(
        spark, lambda x: periods.make_period(F.lit(2100), x), [12, 0, 13], "int"
    )
    assert years == [date(1900, 2, 1), None, None, None]
    assert months == [date(2100, 12, 1), None, None]


def test_calendar_columns_over_a_year(spark):
    df = create_local_df(
        spark, [(date(2024, month, 1),) for month in range(1, 13)], "period date"
    )
    columns = (
        df.withColumns(periods.calendar_columns(F.col("period"))).toArrow().to_pydict()
    )
    assert columns["quarter"] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert columns["is_q4"] == [0] * 9 + [1] * 3
    assert columns["is_nov_dec"] == [0] * 10 + [1] * 2
    assert repr(columns["month_sin"][2::3]) == "[1.0, 0.0, -1.0, 0.0]"
    assert repr(columns["month_cos"][2::3]) == "[0.0, -1.0, 0.0, 1.0]"


def test_category_codes_are_stable(spark):
    names = ["ECONOMY", "LARGE", "MEDIUM", "PROMO", "SMALL", "STANDARD", ""]
    assert evaluate(spark, labels.category_code, names, "string") == [
        32,
        71,
        6,
        79,
        9,
        47,
        93,
    ]


def test_money_labels(spark):
    assert evaluate(spark, labels.money_label, [1234.5, -7.0]) == [
        "R$ 1,234.50",
        "R$ -7.00",
    ]
    assert evaluate(spark, labels.thousands_label, [3210.0, 1234567.0]) == [
        "R$3.2k",
        "R$1234.6k",
    ]


def test_feature_families(spark):
    names = DEFAULT.features
    families = dict(zip(names, evaluate(spark, labels.feature_family, names, "string")))
    members = {
        family: [name for name in names if families[name] == family]
        for family in families.values()
    }
    assert members["calendar"] == ["month_sin", "month_cos", "is_q4", "month_of_year"]
    assert members["other"] == ["revenue_growth_pct", "is_nov_dec", "category_code"]
    assert len(members["history"]) == 10


@pytest.mark.parametrize(
    ("actual", "estimate", "expected"),
    [
        (
            [0, 9, 19, 99],
            [1, 7, 23, 89],
            {"rmse": 5.5, "mae": 4.25, "r2": 0.980518, "mape": 37.5},
        ),
        ([1, 1], [1, 1], {"r2": 1.0}),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 2], {"r2": 0.0}),
        ([1, 2], [2, 1], {"r2": -3.0}),
        ([3], [3], {"r2": None, "n_rows": 1}),
        ([-1, 5], [0, 5], {"mape": None, "mae": 0.5}),
    ],
)
def test_error_metrics(spark, actual, estimate, expected):
    df = create_local_df(spark, zip(actual, estimate), "y double, p double")
    metrics_row = df.agg(*metrics.error_metrics(F.col("y"), F.col("p"))).first()
    assert {name: metrics_row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    "settings", [{"keys": ("store_id",)}, {"horizon": 0}, {"lags": (0, 1)}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        ForecastConfig(**settings)
