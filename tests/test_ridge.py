"""Tests comparing ridge regression with local least-squares results and with MLlib."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.models.base import NaiveBaseline, NullModel
from panelcast.models.moments import compute_moments, compute_moments_by, merge_moments
from panelcast.models.ridge import Ridge, load_ridge, save_ridge
from panelcast.operators.evaluation import compare, fit_models, stack_predictions
from panelcast.operators.splits import get_training_rows
from panelcast.plans.features import build_features
from panelcast.session import create_local_df
from panelcast.storage import Store
from tests.by_hand import rmse


def test_ridge_shrinks_linear_fit_towards_mean(spark):
    points = [(x, 7.1, 10 * x) for x in range(1, 6)]
    df = create_local_df(spark, points, "x int, c double, revenue int")
    model = Ridge(features=("x", "c")).fit(df)
    predictions = [row.prediction for row in model.transform(df).collect()]
    assert predictions == pytest.approx(
        [23.333333, 26.666667, 30, 33.333333, 36.666667]
    )
    assert (model.scaling.mean[1], model.scaling.scale[1], model.weights[1]) == (
        7.1,
        1,
        0,
    )


def test_merged_group_moments_match_overall_moments(seasonal):
    columns = Ridge().columns
    values = seasonal.select(*columns).toPandas().to_numpy(float)
    moments = merge_moments(
        compute_moments_by(seasonal, F.col("period"), columns).values()
    )
    assert moments.n_rows == len(values)
    np.testing.assert_allclose(moments.mean, values.mean(0), atol=1e-12)
    np.testing.assert_allclose(
        moments.covariance, np.cov(values.T, bias=True), atol=1e-8
    )


def test_moments_are_numerically_stable_for_large_values(spark):
    df = spark.range(1000).select((F.col("id") % 2 + 1e9).alias("x"))
    assert compute_moments(df, ["x"]).std == pytest.approx([0.5])


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf")])
def test_moments_reject_null_and_non_finite_values(spark, bad):
    with pytest.raises(ValueError, match="x has null or non-finite"):
        compute_moments(create_local_df(spark, [(1.0,), (bad,)], "x double"), ["x"])


def test_ridge_matches_mllib_pipeline(seasonal):
    n_rows, target_std = (
        get_training_rows(seasonal).agg(F.count("*"), F.stddev_pop("revenue")).first()
    )
    reg_param = 10 * target_std / n_rows
    regression = LinearRegression(
        labelCol="revenue", solver="normal", regParam=reg_param
    )
    assembler = VectorAssembler(inputCols=DEFAULT.features, outputCol="features")
    learners = {
        "mllib": Pipeline(stages=[assembler, regression]),
        "mllib again": Pipeline(stages=[assembler, regression]),
        "ridge": Ridge(),
    }
    stacked = stack_predictions(fit_models(learners, seasonal), seasonal).toPandas()
    wide = stacked.pivot(
        index=["category", "period"], columns="model", values="prediction"
    )
    np.testing.assert_allclose(wide["ridge"], wide["mllib"], rtol=1e-8)


@pytest.mark.parametrize("names", [["a", "b"], ["b", "a"]])
def test_compare_selects_first_model_on_tie(seasonal, names):
    models = dict.fromkeys(names, NaiveBaseline("revenue_lag1"))
    assert compare(stack_predictions(models, seasonal), names).winner == names[0]


def test_ridge_save_load_round_trip(spark, seasonal, tmp_path):
    model = Ridge(features=DEFAULT.features[::-1]).fit(seasonal)
    save_ridge(NullModel(), Store(spark, tmp_path))
    assert load_ridge(Store(spark, tmp_path)) == NullModel()
    save_ridge(model, Store(spark, tmp_path))
    loaded = load_ridge(Store(spark, tmp_path))
    assert loaded.transform(seasonal).collect() == model.transform(seasonal).collect()
