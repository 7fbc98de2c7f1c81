"""Forecasts for the months after each series' forecast origin (its last complete feature row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import COVARIATES, DEFAULT, TARGET, ForecastConfig
from panelcast.functions.amounts import growth_pct, round_cents
from panelcast.functions.periods import calendar_columns, period_label
from panelcast.models.base import PREDICTION, Learner, Model
from panelcast.operators.features import is_complete
from panelcast.operators.latest import get_latest_per_key
from panelcast.operators.panel import series_window
from panelcast.operators.splits import get_training_rows
from panelcast.storage import materialize

# Limits the rank error of the approximate quantiles to 1/10,000 of the row count.
_BAND_PERCENTILE_ACCURACY = 10_000


def get_latest_per_series(
    features: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Return the row with the latest period for each series."""
    return get_latest_per_key(features, config.keys, ["period"])


def expand_horizon(origins: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Explode each row by ``horizon``, advancing ``period`` and keeping the original as ``origin``."""
    return origins.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(config.horizon)))
    ).withColumns(
        {"origin": F.col("period"), "period": F.add_months("period", F.col("horizon"))}
    )


def future_features(origins: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Build feature rows for the months after each origin.

    Only the calendar features differ between horizons. Each lag takes the value of the next
    shorter one, and the shortest takes the origin's revenue. Means, growth and covariates keep
    their values from the origin. :func:`recursive_forecast` recomputes them instead.
    """
    lags = list(config.lag_features)
    shifted = {name: F.col(source) for name, source in zip(lags, [TARGET, *lags])}
    calendar = calendar_columns(F.col("period"), config.future_q4_months)
    return (
        expand_horizon(origins, config)
        .withColumns({**shifted, **calendar})
        .select(*config.keys, "origin", "horizon", "period", *config.features)
    )


def forecast(
    model: Model,
    features: DataFrame,
    config: ForecastConfig = DEFAULT,
    *,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Return one forecast per series and horizon, rounded to cents and not clipped at zero.

    Pass an existing :func:`get_latest_per_series` result as ``origins`` to avoid recomputing it.
    """
    if origins is None:
        origins = get_latest_per_series(features, config)
    return model.transform(future_features(origins, config)).select(
        *config.keys,
        "origin",
        "period",
        "horizon",
        period_label(F.col("period")).alias("period_label"),
        round_cents(F.col(PREDICTION)).alias("forecast"),
    )


def fit_and_forecast(
    learner: Learner,
    features: DataFrame,
    config: ForecastConfig = DEFAULT,
    *,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Fit on the training rows and :func:`forecast`, computing the features only once.

    The features are materialized first unless ``origins`` is given, as only the fit reads them then.
    """
    if origins is None:
        features = materialize(features, "features")
    model = learner.fit(get_training_rows(features, config.cutoff))
    return forecast(model, features, config, origins=origins)


def format_forecast_output(forecasts: DataFrame) -> DataFrame:
    """Drop the date columns used only as join keys; ``period_label`` identifies the month."""
    return forecasts.drop("origin", "period")


def add_revenue_history(
    feature_panel: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Return the complete rows of ``add_features`` with a ``history`` array of recent revenue."""
    lookback = max(2, *config.lags, *config.windows)
    history = F.collect_list(TARGET).over(
        series_window(config.keys).rowsBetween(1 - lookback, 0)
    )
    return feature_panel.withColumn("history", history).filter(is_complete())


def recursive_forecast(
    model: Model, origins: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Forecast one month at a time, appending each prediction to ``history``.

    Expects rows from :func:`add_revenue_history`. Features are defined as in training, except that
    growth from zero counts as 0 and covariates are fixed at the origin month's values. Each step
    adds projections to the query plan, but no shuffles or jobs.
    """
    state = origins.withColumns(
        {
            "origin": F.col("period"),
            **{lag: F.col(measure) for lag, measure in COVARIATES.items()},
        }
    )

    def revenue_lag(offset: int) -> Column:
        return F.element_at("history", -offset)

    def rolling_mean(n: int) -> Column:
        return (
            F.aggregate(F.slice("history", -n, n), F.lit(0.0), lambda acc, x: acc + x)
            / n
        )

    next_period = F.add_months("period", 1)
    next_features = {
        "period": next_period,
        **{name: revenue_lag(lag) for name, lag in config.lag_features.items()},
        **{name: rolling_mean(n_rows) for name, n_rows in config.mean_features.items()},
        "revenue_growth_pct": F.coalesce(
            growth_pct(revenue_lag(1), revenue_lag(2)), F.lit(0.0)
        ),
        **calendar_columns(next_period),
    }
    for _ in range(config.horizon):
        scored = model.transform(state.withColumns(next_features))
        state = scored.withColumn(
            "history", F.array_append("history", F.col(PREDICTION))
        )
        state = state.drop(PREDICTION)

    steps = F.posexplode(F.slice("history", -config.horizon, config.horizon))
    horizon = F.col("step") + 1
    return state.select(*config.keys, "origin", steps.alias("step", "forecast")).select(
        *config.keys,
        horizon.alias("horizon"),
        F.add_months("origin", horizon).alias("period"),
        "forecast",
    )


def add_error_bands(forecasts: DataFrame, scored: DataFrame) -> DataFrame:
    """Add an 80% prediction interval based on relative error quantiles of the scored test rows."""
    error = (F.col(TARGET) - F.col(PREDICTION)) / (F.abs(PREDICTION) + 1)
    deciles = scored.agg(
        F.percentile_approx(error, [0.1, 0.9], _BAND_PERCENTILE_ACCURACY)
    ).scalar()
    scale = F.abs("forecast") + 1
    return forecasts.withColumns(
        {"error_p10": deciles[0], "error_p90": deciles[1]}
    ).withColumns(
        {
            "band_low": F.col("forecast") + F.col("error_p10") * scale,
            "band_high": F.col("forecast") + F.col("error_p90") * scale,
        }
    )
