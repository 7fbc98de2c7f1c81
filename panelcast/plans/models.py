"""Queries that fit, evaluate and report on models across all categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import TARGET
from panelcast.jobs.forecast_run import MODEL_NAMES, CandidateLearners
from panelcast.models.base import NAIVE_MODELS, PREDICTION, Learner
from panelcast.models.boosting import Boosting
from panelcast.models.forest import RandomForest
from panelcast.models.ridge import (
    Ridge,
    coefficient_table,
    load_ridge,
    save_ridge,
    score_per_series,
)
from panelcast.operators import evaluation, reports
from panelcast.operators.splits import get_holdout_rows, get_training_rows
from panelcast.plans.inputs import (
    open_store,
    load_retail_features,
    materialize_retail_features,
    fit_and_score,
)
from panelcast.storage import materialize

BASELINES = {"ridge": Ridge(), **NAIVE_MODELS}


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling parameters and coefficients of the pooled ridge baseline."""
    return coefficient_table(
        spark, Ridge().fit(get_training_rows(load_retail_features(spark, data_dir)))
    )


def ridge_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the ridge model, then score every feature row."""
    features = materialize_retail_features(spark, data_dir)
    store = open_store(spark, output_dir, "ridge")
    save_ridge(Ridge().fit(get_training_rows(features)), store)
    return evaluation.predict(load_ridge(store), features)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's RMSE, MAE, R-squared and MAPE on the training and test splits."""
    scored = fit_and_score(Ridge(), spark, data_dir)
    return evaluation.errors_by(scored, F.lit("ridge").alias("model"), "split")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with a pooled random forest."""
    return fit_and_score(RandomForest(), spark, data_dir)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with boosted trees, using the tuned hyperparameters."""
    return fit_and_score(Boosting(), spark, data_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean gain in the boosted model and label each with its family."""
    model = Boosting().fit(
        get_training_rows(materialize_retail_features(spark, data_dir))
    )
    return reports.rank_feature_importances(spark, model)


def per_series_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from both the per-category and the pooled ridge models."""
    features = materialize_retail_features(spark, data_dir)
    ridge = Ridge()
    pooled = ridge.fit(get_training_rows(features)).transform(features)
    pooled = pooled.withColumnRenamed(PREDICTION, "pooled_prediction")
    scored = score_per_series(pooled, ridge, carry=["pooled_prediction"])
    return scored.select(
        "category", "period", "n_train", TARGET, PREDICTION, "pooled_prediction"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test metrics of ridge, forest and boosted trees, flagging the best."""
    features = materialize_retail_features(spark, data_dir)
    models = evaluation.fit_models(CandidateLearners.standard().by_name(), features)
    return evaluation.compare(
        evaluation.stack_predictions(models, features), MODEL_NAMES
    ).metrics


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's test predictions and actual revenue, with a shared axis limit."""
    test_predictions = _predict_test_rows(
        CandidateLearners.standard().by_name(), spark, data_dir
    )
    stacked = materialize(test_predictions, "predictions")
    best_model_name = evaluation.compare(stacked, MODEL_NAMES).winner
    return reports.actual_vs_predicted(
        stacked.filter(F.col("model") == best_model_name)
    )


def series_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history, test actuals and ridge predictions for the first six test-set categories."""
    return reports.series_timeline(fit_and_score(Ridge(), spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ridge and three naive models on the test split against the R-squared threshold."""
    comparison = evaluation.compare(
        _predict_test_rows(BASELINES, spark, data_dir), list(BASELINES)
    )
    return reports.scorecard(comparison.metrics)


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of ridge and three naive models per category and check the MAPE goal."""
    return evaluation.select_best_per_series(
        _predict_test_rows(BASELINES, spark, data_dir), list(BASELINES)
    )


def _predict_test_rows(
    learners: Mapping[str, Learner], spark: SparkSession, data_dir: str
) -> DataFrame:
    features = materialize_retail_features(spark, data_dir)
    models = evaluation.fit_models(learners, features)
    return evaluation.stack_predictions(models, get_holdout_rows(features))
