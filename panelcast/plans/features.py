"""Queries for model features and their training and validation splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import TARGET
from panelcast.functions import labels
from panelcast.functions.periods import calendar_columns, period_label
from panelcast.operators import features, folds, forecasting, profiles, scaling
from panelcast.operators.splits import get_training_rows
from panelcast.plans.inputs import (
    load_retail_features,
    load_retail_panel,
    materialize_retail_features,
)
from panelcast.storage import materialize

_CELL = ("category", "period")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 17 lag, trend, calendar and category features, keeping only complete rows."""
    return load_retail_features(spark, data_dir)


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lagged by 1, 2, 3 and 6 rows for each category-month."""
    return (
        load_retail_panel(spark, data_dir)
        .select(*_CELL, TARGET)
        .withColumns(features.build_target_lags())
    )


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue over the previous 3, 6 and 12 rows for each category-month."""
    revenue = load_retail_panel(spark, data_dir).select(*_CELL, TARGET)
    return revenue.withColumns(features.trailing_means())


def lagged_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged month-over-month revenue growth, in percent, for each category-month."""
    revenue = load_retail_panel(spark, data_dir).select(*_CELL, TARGET)
    return revenue.withColumns(features.build_lagged_growth())


def covariate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ticket, mean margin and order count lagged by one row for each category-month."""
    lags = features.build_covariate_lags()
    return load_retail_panel(spark, data_dir).withColumns(lags).select(*_CELL, *lags)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date parts, cyclical encodings and peak-season flags for each category-month."""
    period = F.col("period")
    columns = {"period_label": period_label(period), **calendar_columns(period)}
    return load_retail_panel(spark, data_dir).select(*_CELL).withColumns(columns)


def category_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's stable hash code (0-99) and the number of categories sharing it."""
    categories = load_retail_panel(spark, data_dir).select("category").distinct()
    # A nullable join key would push a null filter down to the scan, hashing every order.
    code = F.coalesce(labels.category_code(F.col("category")), F.lit(0))
    encoded = categories.withColumn("category_code", code)
    # Safe to broadcast: there are at most 100 codes.
    code_counts = F.broadcast(
        encoded.groupBy("category_code").agg(F.count("*").alias("n_sharing"))
    )
    return encoded.join(code_counts, "category_code").select(
        *encoded.columns, "n_sharing"
    )


def dropped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-months dropped during feature building, with the reason for each."""
    return features.get_dropped_rows(
        features.add_features(load_retail_panel(spark, data_dir))
    )


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each series' next three months from its latest feature row."""
    origins = forecasting.get_latest_per_series(load_retail_features(spark, data_dir))
    return forecasting.future_features(origins).drop("origin")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, date range and mean revenue of the training and test sets."""
    return profiles.split_summary(load_retail_features(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all features using the training set means and standard deviations."""
    return scaling.standardize(materialize_retail_features(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training set correlation with revenue and its test set drift."""
    return scaling.profile_features(load_retail_features(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to four expanding-window validation folds by row position in series order."""
    train = materialize(
        get_training_rows(load_retail_features(spark, data_dir)).select(*_CELL), "train"
    )
    return (
        folds.folds_by_position(train)
        .members()
        .select("fold", *_CELL, "row_pos", "fold_role")
    )


def expanding_folds_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to four expanding-window validation folds by month."""
    train = materialize(
        get_training_rows(load_retail_features(spark, data_dir)).select(*_CELL), "train"
    )
    return folds.folds_by_time(train).members().select("fold", *_CELL, "fold_role")
