"""Shared inputs and helpers for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.base import Learner
from panelcast.models.ridge import Ridge
from panelcast.operators.evaluation import predict
from panelcast.operators.features import build_features
from panelcast.operators.forecasting import fit_and_forecast
from panelcast.operators.panel import build_monthly_panel
from panelcast.operators.splits import get_training_rows
from panelcast.sources.tables import read_table
from panelcast.storage import Scratch, Store, materialize


def retail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw retail order records."""
    return read_table(spark, data_dir, "retail_orders")


def load_retail_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the retail orders into a monthly panel per category."""
    return build_monthly_panel(retail_orders(spark, data_dir))


def load_retail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retail panel's complete feature rows, for single-pass queries."""
    return build_features(load_retail_panel(spark, data_dir))


def materialize_retail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature rows so multi-pass queries scan the orders only once."""
    return materialize(load_retail_features(spark, data_dir), "features")


def fit_and_score(learner: Learner, spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``learner`` on the training rows and score every feature row."""
    features = materialize_retail_features(spark, data_dir)
    return predict(learner.fit(get_training_rows(features)), features)


def build_ridge_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ridge baseline forecasts per category, including their origin and period."""
    return fit_and_forecast(Ridge(), load_retail_features(spark, data_dir))


def open_store(spark: SparkSession, output_dir: str | None, purpose: str) -> Store:
    """Open the store in ``output_dir``, defaulting to an empty one in a scratch directory."""
    return Store(spark, output_dir or Scratch(spark, purpose).path)
