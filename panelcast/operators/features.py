"""Feature engineering on the monthly panel.

Offsets are row-based, so they skip months without orders. No feature uses measures from the current
or a later month. All features share one window, so they need only one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import COVARIATES, DEFAULT, TARGET, ForecastConfig
from panelcast.functions.amounts import exact_sum, growth_pct
from panelcast.functions.labels import category_code
from panelcast.functions.periods import calendar_columns
from panelcast.operators.panel import series_window


def build_target_lags(config: ForecastConfig = DEFAULT) -> dict[str, Column]:
    """Build a lagged revenue column for each configured row offset."""
    window = series_window(config.keys)
    return {
        name: F.lag(TARGET, lag).over(window)
        for name, lag in config.lag_features.items()
    }


def trailing_means(config: ForecastConfig = DEFAULT) -> dict[str, Column]:
    """Build rolling means of revenue over the preceding rows; null until the window is full."""

    def rolling_mean(n_rows: int) -> Column:
        total = exact_sum(TARGET, over=_trailing_window_sql(n_rows, config))
        return F.when(_has_full_revenue_window(n_rows, config), total / n_rows)

    return {name: rolling_mean(n_rows) for name, n_rows in config.mean_features.items()}


def build_lagged_growth(config: ForecastConfig = DEFAULT) -> dict[str, Column]:
    """Build the previous row's revenue growth, in percent; null when the base is zero."""
    window = series_window(config.keys)
    lag_1 = F.lag(TARGET, 1).over(window)
    lag_2 = F.lag(TARGET, 2).over(window)
    return {"revenue_growth_pct": growth_pct(lag_1, lag_2)}


def build_covariate_lags(config: ForecastConfig = DEFAULT) -> dict[str, Column]:
    """Build one-row lags of mean ticket, mean margin and order count."""
    window = series_window(config.keys)
    return {name: F.lag(measure).over(window) for name, measure in COVARIATES.items()}


def add_features(panel: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Add the feature columns and ``drop_reason``, which is null for complete rows."""
    history = (
        build_target_lags(config) | trailing_means(config) | build_lagged_growth(config)
    )
    calendar = calendar_columns(F.col("period"))
    covariates = build_covariate_lags(config)
    code = {"category_code": category_code(F.col("category"))}
    names = dict.fromkeys(
        [*panel.columns, *history, *calendar, *covariates, *code, "_has_means"]
    )
    # Add row-level features after the window functions to keep them out of the shuffle and sort.
    feature_panel = (
        panel.withColumns({**history, **covariates, "_has_means": _has_means(config)})
        .withColumns(calendar | code)
        .select(*(f"`{name}`" for name in names))
    )
    return feature_panel.withColumn("drop_reason", _drop_reason(config)).drop(
        "_has_means"
    )


def is_complete() -> Column:
    """Check whether a row of :func:`add_features` has all of its measures and features."""
    return F.col("drop_reason").isNull()


def drop_incomplete(
    feature_panel: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Select keys, period, target and features from the complete rows of :func:`add_features`."""
    return feature_panel.filter(is_complete()).select(
        *config.row_keys, TARGET, *config.features
    )


def get_dropped_rows(
    feature_panel: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Return the rows that :func:`drop_incomplete` removes, each with the first matching reason."""
    reason = F.col("drop_reason").alias("reason")
    return feature_panel.filter(~is_complete()).select(*config.row_keys, TARGET, reason)


def build_features(panel: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Build the complete feature rows used for training and scoring."""
    return drop_incomplete(add_features(panel, config), config)


def build_feature_array(config: ForecastConfig = DEFAULT) -> Column:
    """Combine the features into an array of doubles, in vector order."""
    return F.array(*config.features).cast("array<double>")


def add_feature_vector(
    features: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Add the features as the vector column ``features`` that MLlib estimators expect."""
    return features.withColumn("features", array_to_vector(build_feature_array(config)))


def _trailing_window_sql(n_rows: int, config: ForecastConfig) -> str:
    window_sql = (
        f"PARTITION BY {', '.join(f'`{key}`' for key in config.keys)} ORDER BY period"
    )
    return f"{window_sql} ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING"


def _has_full_revenue_window(n_rows: int, config: ForecastConfig) -> Column:
    return F.expr(
        f"count({TARGET}) OVER ({_trailing_window_sql(n_rows, config)}) = {n_rows}"
    )


def _has_means(config: ForecastConfig) -> Column:
    """Check that no trailing mean is null by testing the longest window, which contains the others.

    Filtering on the means directly would duplicate their exact-sum expressions and make the
    generated code too large for the JVM to compile.
    """
    max_window = max(config.mean_features.values(), default=0)
    return _has_full_revenue_window(max_window, config) if max_window else F.lit(True)


def _drop_reason(config: ForecastConfig) -> Column:
    def any_null(*names: str) -> Column:
        return F.expr(" OR ".join(f"`{name}` IS NULL" for name in names) or "FALSE")

    return (
        F.when(any_null(*config.lag_features) | ~F.col("_has_means"), "warm_up")
        .when(any_null(TARGET, *COVARIATES.values()), "missing_measure")
        .when(any_null(*COVARIATES), "missing_previous_measure")
        .when(any_null("revenue_growth_pct"), "zero_base")
    )
