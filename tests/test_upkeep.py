"""Tests for stored tables under reruns and interruptions. See test_statements for content checks."""

from datetime import date

import numpy as np
import pytest

from panelcast.config import DEFAULT
from panelcast.jobs.feature_table import FeatureTable
from panelcast.jobs.order_table import OrderTable
from panelcast.jobs.training_tables import write_training_tables
from panelcast.storage import Store
from tests.samples import make_correction, make_df, order, make_linear_orders

START = date(2023, 1, 1)


def test_older_correction_does_not_overwrite_newer_one(spark, tmp_path):
    table = OrderTable(Store(spark, tmp_path))
    orders = [
        order("a", START, 1, order_id=order_id) for order_id in ("x", "x", None, None)
    ]
    table.create(make_df(spark, "retail_orders", orders))

    def merge_and_get_amounts(correction):
        table.merge(make_df(spark, "order_corrections", [correction, correction]))
        assert table.read().filter("order_id IS NULL").count() == 2
        return [
            row.net_revenue for row in table.read().filter("order_id = 'x'").collect()
        ]

    assert merge_and_get_amounts(make_correction(5, 2, "x", order("a", START, 50))) == [
        50
    ]
    assert merge_and_get_amounts(make_correction(4, 2, "x", order("a", START, 40))) == [
        50
    ]
    assert merge_and_get_amounts(make_correction(1, 4, "x")) == []
    assert (
        merge_and_get_amounts(make_correction(9, 3, "x", order("a", START, 90))) == []
    )
    assert merge_and_get_amounts(make_correction(2, 4, "x", order("a", START, 20))) == [
        20
    ]


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = FeatureTable(store)
    orders = make_df(
        spark,
        "retail_orders",
        [r for category in "abc" for r in make_linear_orders(category, START, 15)],
    )
    table.create(orders)
    original = sorted(table.read().collect())

    def refresh_and_get_changes(corrections):
        table.refresh(orders, make_df(spark, "order_corrections", corrections))
        changes = spark.read.parquet(store.folders("features_changes")[-1]).collect()
        return sorted(
            (row.category, row.period.month, row["_removed"]) for row in changes
        )

    corrections = [make_correction(1, 1, "extra", order("a", date(2024, 2, 1), 5))]
    assert refresh_and_get_changes(corrections) == [("a", 2, False), ("a", 3, False)]
    corrections.append(make_correction(2, 2, "extra", order("b", date(2024, 4, 1), 5)))
    assert refresh_and_get_changes(corrections) == [
        ("a", 2, False),
        ("a", 3, False),
        ("b", 4, False),
    ]
    assert table.read().filter("is_new").count() == 1
    corrections.append(make_correction(3, 3, "extra"))
    assert refresh_and_get_changes(corrections) == [("b", 4, True)]
    assert sorted(table.read().collect()) == original


def test_training_tables_have_feature_vectors_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    for n_months in (24, 19):
        orders = make_df(
            spark, "retail_orders", make_linear_orders("a", START, n_months)
        )
        write_training_tables(orders, Store(spark, tmp_path))
    train, test = (
        Store(spark, tmp_path).read(name).collect() for name in ("train", "test")
    )
    assert (len(train), len(test)) == (5, 2)
    for row in train + test:
        np.testing.assert_array_equal(
            row.features, [row[name] for name in DEFAULT.features]
        )
