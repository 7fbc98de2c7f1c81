"""Test that Spark's generated code for the features is small enough for JIT compilation."""

import re

from panelcast.operators.features import build_features
from panelcast.operators.panel import build_monthly_panel
from tests import samples
from tests.sessions import configured

JIT_METHOD_SIZE_LIMIT = 8000


def test_generated_methods_are_below_jit_size_limit(spark, capsys):
    orders = samples.make_df(spark, "retail_orders", samples.make_seasonal_orders())
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_features(build_monthly_panel(orders)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_row_level_features_are_computed_after_window(spark, capsys):
    orders = samples.make_df(spark, "retail_orders", samples.make_seasonal_orders())
    build_features(build_monthly_panel(orders)).explain()
    _, window_subplan = capsys.readouterr().out.split("Window [")
    assert not re.search("category_code|month_sin|month_of_year", window_subplan)
