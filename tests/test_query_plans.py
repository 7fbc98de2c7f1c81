"""Tests for the physical plan properties that let the jobs scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.comparing import QUERIES
from tests.sessions import configured


def get_query_plan(spark, name, data_dir):
    """Return the query's physical plan with automatic broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with configured(spark, conf), redirect_stdout(io.StringIO()) as output:
        QUERIES[name](spark, data_dir).explain()
    return output.getvalue()


def test_features_use_one_pruned_scan_two_shuffles_and_one_window(spark, small_dir):
    plan = get_query_plan(spark, "build_features", small_dir)
    expected_counts = {"FileScan": 1, "Exchange": 2, "Window [": 1, "Sort [": 1}
    assert {node: plan.count(node) for node in expected_counts} == expected_counts
    assert plan.index("partial_sum") > plan.rindex("Exchange")
    assert "GreaterThanOrEqual(order_year,1900)" in plan
    assert not re.search(
        "note|received_at|order_date|quantity", plan.split("ReadSchema")[1]
    )


def test_revenue_query_prunes_unused_columns(spark, small_dir):
    read_schema = (
        "struct<order_year:int,order_month:int,category:string,net_revenue:double>"
    )
    assert read_schema in get_query_plan(spark, "trailing_means", small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "future_features",
        "gap_filled_panel",
        "distinct_series",
        "smoothing_baseline_forecast",
    ],
)
def test_per_series_steps_reuse_window_partitioning(spark, small_dir, name):
    assert get_query_plan(spark, name, small_dir).count("Exchange") == 2


def test_regression_metrics_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_query_plan(spark, "regression_metrics", small_dir)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "panel_profile",
        "order_quality_report",
        "seller_features",
        "lineitem_monthly_panel",
        "category_code",
        "expanding_folds",
        "standardize",
        "series_timeline",
        "best_model_per_series",
        "approx_forecast_intervals",
        "forecast_rollup",
        "recursive_forecast",
        "seller_targets",
        "merge_order_corrections",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_global_window(spark, small_dir, name):
    plan = get_query_plan(spark, name, small_dir)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
