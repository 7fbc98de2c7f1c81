"""Tests for the order repair job's scan count and edge-case output. All records are synthetic."""

import math
from collections import Counter
from datetime import date

from panelcast.jobs.order_repair import repair_orders
from panelcast.storage import Store
from tests.comparing import QUERIES
from tests.samples import make_correction, make_df, order, write_tables
from tests.sessions import count_rows_read

MAY = date(2024, 5, 1)
CATALOG = [{"category": "Tea"}]


def run_order_repair(spark, output_dir, orders, corrections):
    store = Store(spark, output_dir)
    repair_orders(
        make_df(spark, "retail_orders", orders),
        make_df(spark, "order_corrections", corrections),
        make_df(spark, "category_catalog", CATALOG),
        store,
    )
    return store


def assert_rows_equal(df, columns, expected):
    assert Counter(map(tuple, df.select(columns.split()).collect())) == Counter(
        expected
    )


def test_orders_are_scanned_at_most_seven_times(spark, tmp_path):
    orders = [order("tea", MAY, 1.0, order_id=str(i)) for i in range(1000)]
    orders += [orders[0], order("Tea", MAY, 1.0, order_id=None), order(None, MAY, 1.0)]
    tables = {
        "retail_orders": orders,
        "order_corrections": [make_correction(1, 1, "7")],
        "category_catalog": CATALOG,
    }
    data_dir = write_tables(tmp_path, tables)
    n_read = count_rows_read(
        spark, lambda: QUERIES["clean_orders_run"](spark, data_dir).collect()
    )
    assert 1 <= n_read // len(orders) <= 7


def test_record_is_quarantined_for_each_applicable_reason(spark, tmp_path):
    orders = [
        *[order("TEA", MAY, 1.0, order_id="both", order_month=13)] * 3,
        *[order("tea", MAY, 2.0, order_id="deleted", order_year=None)] * 2,
        *[order(None, MAY, 3.0, order_id=None)] * 2,
        order("Tea", MAY, 4.0, order_id="spoilt"),
    ]
    corrections = [
        make_correction(1, 1, "deleted"),
        make_correction(2, 1, "spoilt", order("Téa", MAY, 4.0, order_month=0)),
    ]
    store = run_order_repair(spark, tmp_path, orders, corrections)
    expected_quarantine = [
        ("both", "TEA", 2, "repeated_record"),
        ("both", "Tea", 1, "bad_period"),
        ("deleted", "tea", 1, "repeated_record"),
        *[(None, None, 1, "null_category")] * 2,
        ("spoilt", "Tea", 1, "bad_period"),
    ]
    assert_rows_equal(
        store.read("set_aside"), "order_id category copies reason", expected_quarantine
    )
    assert_rows_equal(
        store.read("bridge"), "*", [("Tea", MAY, 4.0, 0.0, -4.0, 0.0, 0.0, 0, False)]
    )
    assert store.read("clean_orders").isEmpty()


def test_handles_null_or_duplicate_order_ids_and_missing_amounts(spark, tmp_path):
    orders = [
        *[order("Tea", MAY, 0.1, order_id=None)] * 3,
        *(
            order("noted", MAY, 5.0, order_id="noted", note=note)
            for note in ("a", "b", None, None)
        ),
        *(order("moved", MAY, amount, order_id="moved") for amount in (1.0, 2.0)),
        *(order("blank", MAY, amount, order_id=None) for amount in (None, math.nan)),
    ]
    corrections = [make_correction(1, 1, "moved", order("new", MAY, 7.0))] * 2
    store = run_order_repair(spark, tmp_path, orders, corrections)
    expected_bridge = [
        ("Tea", MAY, 0.3, 0.0, 0.0, 0.0, 0.3, 0, True),
        ("noted", MAY, 20.0, -5.0, 0.0, 0.0, 15.0, 3, True),
        ("moved", MAY, 3.0, 0.0, -3.0, 0.0, 0.0, 0, False),
        ("new", MAY, 0.0, 0.0, 7.0, 0.0, 7.0, 1, True),
        ("blank", MAY, 0.0, 0.0, 0.0, 0.0, 0.0, 0, True),
    ]
    assert_rows_equal(store.read("bridge"), "*", expected_bridge)
    assert store.read("clean_orders").count() == 9
