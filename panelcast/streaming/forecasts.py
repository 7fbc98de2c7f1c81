"""Streaming forecasts, recomputed with a fixed model whenever a series receives orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.config import DEFAULT, ForecastConfig
from panelcast.jobs.panel_table import PanelTable
from panelcast.models.base import Model
from panelcast.operators.features import build_features
from panelcast.operators.forecasting import format_forecast_output, forecast
from panelcast.storage import KeyedTable, Step, Store, staged
from panelcast.streaming.runner import for_each_batch

PANEL_BUCKETS = 32


def get_forecast_table(store: Store, config: ForecastConfig = DEFAULT) -> KeyedTable:
    """Return the forecast table, keyed by series so that its horizons are replaced together."""
    return KeyedTable(store, "live_forecast", config.keys)


def start_forecast_stream(
    orders: DataFrame,
    model: Model,
    store: Store,
    config: ForecastConfig = DEFAULT,
    trigger_interval: str | None = None,
    n_buckets: int = PANEL_BUCKETS,
) -> StreamingQuery:
    """Merge each micro-batch into a stored panel, then replace the affected series' forecasts.

    The panel is bucketed by series into ``n_buckets``, and a batch reads only the affected buckets.
    Choose about one bucket per 10,000 series when the stream first starts.
    """
    keys = list(config.keys)
    panel = PanelTable(store, keys, n_buckets)
    forecasts = get_forecast_table(store, config)

    def process_batch(batch: DataFrame, step: Step) -> None:
        with staged(panel.totals_of(batch, step.number), "batch-totals") as totals:
            # The panel has its own step, so a failure between the commits retries only the second.
            panel.add(totals, Step(f"{step.name}-panel", step.number))
            affected_keys = totals.select(keys).distinct()
            new_forecasts = forecast(
                model, build_features(panel.read_series(affected_keys), config), config
            )
            forecasts.merge(
                format_forecast_output(new_forecasts), remove=affected_keys, step=step
            )

    return for_each_batch(
        panel.inputs(orders), store, "forecasts", process_batch, trigger_interval
    )
