"""Point-in-time forecast history: each forecast uses only the orders known as of its run date."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.functions.metrics import error_metrics
from panelcast.models.base import Learner
from panelcast.operators.features import build_features
from panelcast.operators.forecasting import fit_and_forecast, get_latest_per_series
from panelcast.operators.panel import (
    build_totals_aggregates,
    aggregate_monthly_totals,
    convert_totals_to_panel,
    series_window,
)
from panelcast.session import map_concurrently
from panelcast.storage import (
    KeyedTable,
    Step,
    Store,
    materialize,
    materialize_by,
    scratch_scope,
)

_VINTAGES = "forecast_vintages"
_VALIDITY_COLUMNS = ("valid_from", "valid_until")


class ForecastHistory:
    """Table of the latest forecast, first forecast and run count per series and month."""

    def __init__(self, store: Store, config: ForecastConfig = DEFAULT) -> None:
        self.store = store
        self.config = config
        keys = [*config.keys, "period_label"]
        self._rows = KeyedTable(
            store, "forecast_history", keys, month_key="period_label"
        )

    @scratch_scope()
    def run(
        self, orders: DataFrame, run_dates: Sequence[date], learner: Learner
    ) -> None:
        """Fit, forecast and upsert for each unprocessed run date, in date order."""
        pending = [
            day for day in run_dates if not self.store.has_applied(_make_step(day))
        ]
        for day, forecasts in replay_forecasts(
            orders, pending, learner, self.config
        ).items():
            self.upsert(forecasts, day)

    def upsert(self, forecasts: DataFrame, run_date: date) -> None:
        """Upsert one run's forecasts, unless that run has already been applied."""
        updates = forecasts.select(
            *self._rows.keys,
            "forecast",
            "horizon",
            F.lit(run_date).alias("run_date"),
            F.col("forecast").alias("first_forecast"),
            F.lit(1).alias("n_runs"),
            F.lit(run_date).alias("first_run_date"),
        )
        merge_aggregates = [
            F.max_by("forecast", "run_date").alias("forecast"),
            F.max_by("horizon", "run_date").alias("horizon"),
            F.max("run_date").alias("run_date"),
            F.min_by("first_forecast", "first_run_date").alias("first_forecast"),
            F.sum("n_runs").cast("int").alias("n_runs"),
            F.min("first_run_date").alias("first_run_date"),
        ]
        self._rows.accumulate(updates, merge_aggregates, _make_step(run_date))

    def read(self) -> DataFrame:
        """Return the current forecast history."""
        return self._rows.read().drop("first_run_date")


class ForecastVintages:
    """Append-only table of every run's forecasts, for evaluating each run's accuracy later."""

    def __init__(self, store: Store, config: ForecastConfig = DEFAULT) -> None:
        self.store = store
        self.config = config

    @scratch_scope()
    def run(
        self, orders: DataFrame, run_dates: Sequence[date], learner: Learner
    ) -> None:
        """Fit, forecast and append for each unprocessed run date."""
        pending = [
            day
            for day in run_dates
            if not self.store.has_applied(_make_step(day, "vintage"))
        ]
        for day, forecasts in replay_forecasts(
            orders, pending, learner, self.config
        ).items():
            vintage = forecasts.withColumn("run_date", F.lit(day))
            self.store.commit(
                append={_VINTAGES: vintage}, step=_make_step(day, "vintage")
            )

    def accuracy(self, panel: DataFrame) -> DataFrame:
        """Compute errors against the panel per run and horizon; ``bias`` > 0 is an overforecast."""
        join_keys = list(self.config.row_keys)
        actual = F.col(TARGET)
        predicted = F.col("forecast")
        _, *errors = error_metrics(actual, predicted)
        bias = F.avg(predicted - actual).alias("bias")
        return (
            self.store.read(_VINTAGES)
            .join(panel.select(*join_keys, TARGET), join_keys, "left")
            .groupBy("run_date", "horizon")
            .agg(
                F.count("*").alias("n_forecasts"),
                F.count(actual).alias("n_rows"),
                bias,
                *errors,
            )
        )


def replay_forecasts(
    orders: DataFrame,
    run_dates: Sequence[date],
    learner: Learner,
    config: ForecastConfig = DEFAULT,
) -> dict[date, DataFrame]:
    """Return point-in-time forecasts for each run date, in date order.

    A run uses the records received before its date and booked before its month. The orders are
    read once for all runs. Features have no look-ahead, so runs share a series' feature rows until
    a late-arriving record restates a month they have used. Each run fits its own model.
    """
    sorted_dates = sorted(set(run_dates))
    if not sorted_dates:
        return {}
    versions = _build_panel_versions(orders, sorted_dates, config.keys)
    features = materialize_by(
        _build_features_by_interval(versions, sorted_dates, config),
        _VALIDITY_COLUMNS,
        "features",
    )
    origins = materialize_by(
        _select_origins_by_run(features, sorted_dates, config), ["run_date"], "origins"
    )

    def forecast_as_of(day: date) -> DataFrame:
        snapshot = features.filter(_is_known_on(F.lit(day))).drop(
            *_VALIDITY_COLUMNS, "next_period"
        )
        run_origins = origins.filter(F.col("run_date") == day)
        return fit_and_forecast(learner, snapshot, config, origins=run_origins)

    return dict(
        zip(
            sorted_dates,
            map_concurrently(orders.sparkSession, forecast_as_of, sorted_dates),
        )
    )


def _build_panel_versions(
    orders: DataFrame, run_dates: Sequence[date], keys: Sequence[str]
) -> DataFrame:
    """Build versioned panel rows, each valid from ``first_run`` until superseded at ``next_run``.

    ``due_run`` is the first run after the row's month. ``restated_on`` lists the runs that pick up
    late-arriving records for the series, i.e. records that missed their month's ``due_run``.
    """
    orders_with_run = orders.withColumn(
        "first_run", _first_run_after(F.col("received_at"), run_dates)
    )
    totals = aggregate_monthly_totals(
        orders_with_run, [*keys, "first_run"]
    ).repartition(*keys)
    window_spec = f"PARTITION BY {', '.join(f'`{key}`' for key in keys)}, period ORDER BY first_run"
    running_totals = totals.select(
        *keys,
        "period",
        "first_run",
        F.expr(f"lead(first_run) OVER ({window_spec})").alias("next_run"),
        *build_totals_aggregates(over=f"{window_spec} ROWS UNBOUNDED PRECEDING"),
    )
    restatement_run = F.when(F.col("first_run") > F.col("due_run"), F.col("first_run"))
    return (
        convert_totals_to_panel(running_totals, keys, ["first_run", "next_run"])
        .withColumn(
            "due_run",
            _first_run_after(F.last_day("period").cast("timestamp_ntz"), run_dates),
        )
        .withColumn(
            "restated_on",
            F.collect_set(restatement_run).over(Window.partitionBy(*keys)),
        )
    )


def _build_features_by_interval(
    versions: DataFrame, run_dates: Sequence[date], config: ForecastConfig
) -> DataFrame:
    """Build each series' features once per validity interval (the runs between restatements).

    ``next_period`` is the month of the series' next feature row in the interval.
    """
    observation = Observation()
    avg_intervals = F.avg(F.size("restated_on") + 1).alias("n_spans")
    versions = materialize(
        versions.observe(observation, avg_intervals), "panel-versions"
    )
    end = F.lit(run_dates[-1] + timedelta(days=1))
    restated_on = F.sort_array("restated_on")
    intervals = F.arrays_zip(
        F.array_prepend(restated_on, run_dates[0]), F.array_append(restated_on, end)
    )
    valid_until = F.col("valid_until")
    is_available = (F.col("first_run") < valid_until) & (F.col("due_run") < valid_until)
    is_latest = F.coalesce("next_run", end) >= valid_until
    panels = versions.select("*", F.inline(intervals).alias(*_VALIDITY_COLUMNS)).filter(
        is_available & is_latest
    )

    # Exploding by interval multiplies the rows, so scale the partition count by the same factor to
    # keep each task's sort no larger than it was for ``versions``. Range partitioning co-locates an
    # interval's rows, so they are written to few files.
    n_partitions = math.ceil(
        (observation.get["n_spans"] or 1) * max(len(versions.inputFiles()), 1)
    )
    interval_config = replace(config, keys=(*_VALIDITY_COLUMNS, *config.keys))
    features = build_features(
        panels.repartitionByRange(n_partitions, *interval_config.keys), interval_config
    )
    return features.withColumn(
        "next_period", F.lead("period").over(series_window(interval_config.keys))
    )


def _select_origins_by_run(
    features: DataFrame, run_dates: Sequence[date], config: ForecastConfig
) -> DataFrame:
    """Select each series' latest :func:`_build_features_by_interval` row as of each run date."""
    run_date = F.col("run_date")
    per_run = features.withColumn("run_date", F.explode(F.lit(list(run_dates))))
    # Without this filter, each task would sort its partition of the history once per run.
    has_no_successor = F.coalesce("next_period", run_date) >= F.trunc(run_date, "month")
    candidates = per_run.filter(_is_known_on(run_date) & has_no_successor).drop(
        *_VALIDITY_COLUMNS, "next_period"
    )
    return get_latest_per_series(
        candidates, replace(config, keys=("run_date", *config.keys))
    )


def _is_known_on(run_date: Column) -> Column:
    in_interval = (F.col("valid_from") <= run_date) & (F.col("valid_until") > run_date)
    return in_interval & (F.col("period") < F.trunc(run_date, "month"))


def _make_step(run_date: date, table: str = "forecast") -> Step:
    return Step(f"{table}-{run_date}")


def _first_run_after(timestamp: Column, run_dates: Sequence[date]) -> Column:
    date_literals = [F.lit(day) for day in run_dates]
    return F.coalesce(
        *(F.when(timestamp < day.cast("timestamp_ntz"), day) for day in date_literals)
    )
