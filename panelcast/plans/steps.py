"""Forecast pipeline steps as standalone queries, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import TARGET
from panelcast.functions import amounts, labels, periods
from panelcast.jobs.forecast_run import MODEL_NAMES, CandidateLearners
from panelcast.models.base import PREDICTION
from panelcast.models.boosting import Boosting
from panelcast.models.ridge import Ridge
from panelcast.models.tuning import score_candidates
from panelcast.operators import evaluation, features, forecasting, panel, reports
from panelcast.operators.folds import folds_by_position
from panelcast.operators.splits import (
    TEST,
    get_holdout_rows,
    split_label,
    get_training_rows,
)
from panelcast.plans.inputs import (
    load_retail_features,
    retail_orders,
    load_retail_panel,
    materialize_retail_features,
    fit_and_score,
)
from panelcast.plans.models import BASELINES, compare_models, feature_importance

_CELL = ("category", "period")


def make_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per order year and month and derive the period (null if invalid)."""
    year = F.col("order_year")
    month = F.col("order_month")
    orders_by_month = retail_orders(spark, data_dir).groupBy(year, month)
    return orders_by_month.agg(
        periods.make_period(year, month).alias("period"),
        F.count("*").alias("n_records"),
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel per store and category, sorted by those keys and then by period."""
    keys = ("store_id", "category")
    return panel.sort_panel(
        panel.build_monthly_panel(retail_orders(spark, data_dir), keys), keys
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-of-year and quarter columns."""
    return _load_revenue_with_columns(
        periods.calendar_parts(F.col("period")), spark, data_dir
    )


def cyclical_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a sine/cosine encoding of the month."""
    return _load_revenue_with_columns(
        periods.cyclical_month(F.col("period")), spark, data_dir
    )


def season_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with peak-season flags."""
    return _load_revenue_with_columns(
        periods.season_flags(F.col("period")), spark, data_dir
    )


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the period formatted as ``yyyy-MM``."""
    return _load_revenue_with_columns(
        {"period_label": periods.period_label(F.col("period"))}, spark, data_dir
    )


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in thousands and as formatted currency labels."""
    revenue = F.col(TARGET)
    columns = {
        "revenue_k": amounts.to_thousands(revenue),
        "revenue_label": labels.money_label(revenue),
        "revenue_k_label": labels.thousands_label(revenue),
    }
    return _load_revenue_with_columns(columns, spark, data_dir)


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the panel's means to two decimals using half-even rounding."""
    rounded_means = {
        name: amounts.round_cents(F.col(name)) for name in ("avg_ticket", "avg_margin")
    }
    return load_retail_panel(spark, data_dir).withColumns(rounded_means)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows used for modeling: those with no missing measures or features."""
    panel_df = load_retail_panel(spark, data_dir)
    return (
        features.add_features(panel_df)
        .filter(features.is_complete())
        .select(panel_df.columns)
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row with its train/test split."""
    return load_retail_features(spark, data_dir).select(*_CELL, split_label(), TARGET)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix in long format, with each value's position in the feature array."""
    exploded_features = F.posexplode(features.build_feature_array()).alias(
        "position", "value"
    )
    return load_retail_features(spark, data_dir).select(
        *_CELL, TARGET, exploded_features
    )


def ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge prediction and residual for each feature row."""
    scored = fit_and_score(Ridge(), spark, data_dir)
    return scored.withColumn("residual", F.col(TARGET) - F.col(PREDICTION))


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's test predictions, tagged with the model name."""
    return get_holdout_rows(fit_and_score(Ridge(), spark, data_dir)).withColumn(
        "model", F.lit("ridge")
    )


def stack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the ridge and naive model predictions into one DataFrame, tagged by model."""
    features_df = materialize_retail_features(spark, data_dir)
    return evaluation.stack_predictions(
        evaluation.fit_models(BASELINES, features_df), features_df
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge and naive models' error metrics, filtered to the test split."""
    metrics = evaluation.errors_by(stack_results(spark, data_dir), "model", "split")
    return metrics.filter(F.col("split") == TEST)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold validation errors for all 32 boosting configs, without refitting the best."""
    folds = folds_by_position(
        get_training_rows(materialize_retail_features(spark, data_dir))
    )
    return score_candidates(Boosting(), folds).score_table(spark)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the model (ridge, forest or boosted trees) with the lowest test RMSE."""
    metrics = compare_models(spark, data_dir)
    return metrics.filter(F.col("is_winner") & (F.col("split") == TEST)).drop(
        "split", "is_winner"
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most important features of the boosted model."""
    return feature_importance(spark, data_dir).filter("is_top").drop("is_top")


def feature_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the boosted model's feature importance by family: history, calendar and other."""
    families = feature_importance(spark, data_dir).groupBy("family")
    return families.agg(
        F.count("*").alias("n_features"), F.sum("importance").alias("importance")
    )


def first_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six categories shown in the timeline report."""
    return reports.get_first_series_keys(load_retail_features(spark, data_dir))


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's latest feature row, which is its forecast origin."""
    return forecasting.get_latest_per_series(load_retail_features(spark, data_dir))


def expand_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category and month in the forecast horizon."""
    horizon_df = forecasting.expand_horizon(latest_per_series(spark, data_dir))
    return horizon_df.select("category", "origin", "horizon", "period")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's unrounded predictions over the forecast horizon."""
    features_df = materialize_retail_features(spark, data_dir)
    future_df = forecasting.future_features(
        forecasting.get_latest_per_series(features_df)
    )
    scored = Ridge().fit(get_training_rows(features_df)).transform(future_df)
    return scored.select("category", "horizon", "period", PREDICTION)


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months per category with the best of ridge, forest and boosted trees."""
    features_df = materialize_retail_features(spark, data_dir)
    models = evaluation.fit_models(CandidateLearners.standard().by_name(), features_df)
    test_predictions = evaluation.stack_predictions(
        models, get_holdout_rows(features_df)
    )
    comparison = evaluation.compare(test_predictions, MODEL_NAMES)
    forecasts = forecasting.format_forecast_output(
        forecasting.forecast(comparison.pick(models), features_df)
    )
    return forecasts.withColumn("model", F.lit(comparison.winner).cast("string"))


def _load_revenue_with_columns(
    columns: dict[str, Column], spark: SparkSession, data_dir: str
) -> DataFrame:
    return (
        load_retail_panel(spark, data_dir).select(*_CELL, TARGET).withColumns(columns)
    )
