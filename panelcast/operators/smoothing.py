"""Univariate revenue forecasts using additive Holt-Winters exponential smoothing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.operators.forecasting import expand_horizon

SEASON_LENGTH = 12


@dataclass(frozen=True)
class SmoothingWeights:
    """Smoothing factors: a new observation's weight in the level, trend and seasonal components."""

    level: float = 0.3
    trend: float = 0.1
    season: float = 0.2


def forecast_holt_winters(
    filled_panel: DataFrame,
    config: ForecastConfig = DEFAULT,
    weights: SmoothingWeights = SmoothingWeights(),
) -> DataFrame:
    """Forecast each series in a gap-filled panel that has at least two years of history.

    The recurrence runs in the JVM as a fold over each series' array of monthly observations, whose
    size is bounded by the date range. ``test_rmse`` is the one-step-ahead error from the cutoff on.
    """
    series = (
        filled_panel.groupBy(*config.keys)
        .agg(
            F.max("period").alias("period"),
            F.sort_array(F.collect_list(F.struct("period", TARGET))).alias("months"),
        )
        .filter(F.size("months") >= 2 * SEASON_LENGTH)
        .withColumns({"first_year": _year_mean(0), "second_year": _year_mean(1)})
    )
    first_year_mean = F.col("first_year")
    initial_state = _state(
        level=first_year_mean,
        trend=(F.col("second_year") - first_year_mean) / SEASON_LENGTH,
        seasons=F.transform(
            F.slice("months", 1, SEASON_LENGTH),
            lambda month: month[TARGET] - first_year_mean,
        ),
        squared_error=F.lit(0.0),
        n_tested=F.lit(0),
    )

    def update_state(state: Column, month: Column) -> Column:
        # The seasonal components rotate so that index 0 always matches the next month to process.
        revenue = month[TARGET]
        seasonal = state.seasons[0]
        projected_level = state.level + state.trend
        level = _weighted_average(revenue - seasonal, projected_level, weights.level)
        error = revenue - (projected_level + seasonal)
        is_test = month.period >= F.lit(config.cutoff)
        return _state(
            level=level,
            trend=_weighted_average(level - state.level, state.trend, weights.trend),
            seasons=F.array_append(
                F.slice(state.seasons, 2, SEASON_LENGTH - 1),
                _weighted_average(revenue - level, seasonal, weights.season),
            ),
            squared_error=state.squared_error
            + F.when(is_test, error * error).otherwise(0.0),
            n_tested=state.n_tested + is_test.cast("int"),
        )

    remaining_months = F.slice("months", SEASON_LENGTH + 1, F.size("months"))
    fitted = series.select(
        *config.row_keys,
        F.aggregate(remaining_months, initial_state, update_state).alias("end"),
    )
    final_state = F.col("end")
    horizon = F.col("horizon")
    return expand_horizon(fitted, config).select(
        *config.keys,
        "horizon",
        "period",
        (
            final_state.level
            + horizon * final_state.trend
            + final_state.seasons[(horizon - 1) % SEASON_LENGTH]
        ).alias("forecast"),
        F.sqrt(F.try_divide(final_state.squared_error, final_state.n_tested)).alias(
            "test_rmse"
        ),
    )


def _state(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _weighted_average(new: Column, old: Column, weight: float) -> Column:
    return new * weight + old * (1 - weight)


def _year_mean(year_index: int) -> Column:
    months = F.slice("months", year_index * SEASON_LENGTH + 1, SEASON_LENGTH)
    return (
        F.aggregate(months, F.lit(0.0), lambda acc, month: acc + month[TARGET])
        / SEASON_LENGTH
    )
