"""Backtests that measure historical forecast accuracy by month and by horizon."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.models.base import PREDICTION, Model
from panelcast.models.moments import compute_moments_by
from panelcast.models.ridge import Ridge
from panelcast.operators.evaluation import errors_by
from panelcast.operators.features import drop_incomplete
from panelcast.operators.forecasting import (
    future_features,
    recursive_forecast,
    add_revenue_history,
)
from panelcast.operators.splits import get_holdout_rows
from panelcast.session import create_local_df

_MONTHLY_MODELS_SCHEMA = "period date, n_train bigint, intercept double, centres array<double>, slopes array<double>"


def backtest_rolling_origin(
    ridge: Ridge, features: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Compute error metrics for each test month using a model refitted on all earlier months.

    Takes two passes regardless of the number of months: one to compute monthly moments, which are
    accumulated for each training set, and one to score every test row with its month's model.
    """
    moments = compute_moments_by(features, F.col("period"), ridge.columns)
    periods = sorted(moments)
    fits = []
    for period, train in zip(
        periods[1:], accumulate(moments[period] for period in periods)
    ):
        if period >= config.cutoff:
            model = ridge.solve(train)
            fits.append(
                (
                    period,
                    train.n_rows,
                    model.intercept,
                    model.scaling.mean,
                    model.slopes,
                )
            )
    # Small enough to broadcast: at most one row per calendar month.
    models = F.broadcast(
        create_local_df(features.sparkSession, fits, _MONTHLY_MODELS_SCHEMA)
    )
    centres = F.col("centres")
    slopes = F.col("slopes")
    terms = (
        (F.col(name) - centres[i]) * slopes[i] for i, name in enumerate(ridge.features)
    )
    scored = (
        get_holdout_rows(features, config.cutoff)
        .join(models, "period")
        .withColumn(PREDICTION, sum(terms, F.col("intercept")))
    )
    return errors_by(scored, "period", "n_train")


def backtest_direct(
    model: Model, feature_panel: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Compute the standard forecast's error metrics per horizon.

    Every month followed by a hold-out month is used as a forecast origin.
    """
    origins = _filter_origins(drop_incomplete(feature_panel, config), config)
    return _errors_by_horizon(
        model.transform(future_features(origins, config)), feature_panel, config
    )


def backtest_recursive(
    model: Model, feature_panel: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Compute the recursive forecast's error metrics per horizon.

    Uses the same origin and horizon pairs as :func:`backtest_direct`.
    """
    forecasts = recursive_forecast(
        model,
        _filter_origins(add_revenue_history(feature_panel, config), config),
        config,
    )
    return _errors_by_horizon(
        forecasts.withColumnRenamed("forecast", PREDICTION), feature_panel, config
    )


def _filter_origins(df: DataFrame, config: ForecastConfig) -> DataFrame:
    return df.filter(F.col("period") >= F.add_months(F.lit(config.cutoff), -1))


def _errors_by_horizon(
    predicted: DataFrame, panel: DataFrame, config: ForecastConfig
) -> DataFrame:
    join_keys = list(config.row_keys)
    actual = get_holdout_rows(panel, config.cutoff).select(*join_keys, TARGET)
    return errors_by(
        predicted.select(*join_keys, "horizon", PREDICTION).join(actual, join_keys),
        "horizon",
    )
