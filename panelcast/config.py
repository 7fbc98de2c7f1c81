"""Forecast configuration: series keys, features, train/test cutoff and horizon."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

TARGET = "revenue"
CALENDAR_FEATURES = ("month_sin", "month_cos", "is_q4", "is_nov_dec", "month_of_year")

# Maps each lagged covariate to its source column in the panel.
COVARIATES = {
    "ticket_lag1": "avg_ticket",
    "margin_lag1": "avg_margin",
    "orders_lag1": "n_orders",
}

# Planning targets checked by the reports: minimum R-squared and maximum percentage error.
R2_GUIDELINE = 0.80
ERROR_GOAL_PCT = 8.0


@dataclass(frozen=True)
class ForecastConfig:
    """Settings that define a forecasting problem.

    Attributes:
        keys: Order columns that identify a series; must include ``category``.
        lags: Row offset of each revenue lag, in ascending order.
        windows: Number of preceding rows in each trailing mean.
        cutoff: First month of the test split. Earlier months are used for training.
        horizon: Number of months to forecast.
        future_q4_months: Months for which forecast rows set ``is_q4``. The default is one month
            earlier than the calendar quarter used for training rows; pass ``(10, 11, 12)`` to
            align the two.
    """

    keys: tuple[str, ...] = ("category",)
    lags: tuple[int, ...] = (1, 2, 3, 6)
    windows: tuple[int, ...] = (3, 6, 12)
    cutoff: date = date(2024, 6, 1)
    horizon: int = 3
    future_q4_months: tuple[int, ...] = (9, 10, 11)

    def __post_init__(self) -> None:
        if "category" not in self.keys:
            raise ValueError(
                f"the series keys must include 'category', got {self.keys}"
            )
        if min(*self.lags, *self.windows, self.horizon, 1) < 1:
            raise ValueError("lags, windows and the horizon must be at least 1")

    @property
    def row_keys(self) -> tuple[str, ...]:
        """The columns that identify a panel or feature row."""
        return (*self.keys, "period")

    @property
    def lag_features(self) -> dict[str, int]:
        """Column name and offset of each revenue lag."""
        return {f"revenue_lag{lag}": lag for lag in self.lags}

    @property
    def mean_features(self) -> dict[str, int]:
        """Column name and window size of each trailing mean."""
        return {f"revenue_ma{window_size}": window_size for window_size in self.windows}

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns in vector order; 17 by default."""
        return (
            *self.lag_features,
            *self.mean_features,
            "revenue_growth_pct",
            *CALENDAR_FEATURES,
            *COVARIATES,
            "category_code",
        )


DEFAULT = ForecastConfig()
