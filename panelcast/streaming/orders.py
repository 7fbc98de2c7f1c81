"""Streaming queries that maintain the order tables and the monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.jobs.csv_load import load_files
from panelcast.jobs.order_table import OrderTable
from panelcast.jobs.panel_table import PanelTable
from panelcast.sources.order_csv import stream_files
from panelcast.sources.tables import FILES_PER_BATCH
from panelcast.storage import Step, Store
from panelcast.streaming.runner import for_each_batch


def start_csv_ingest_stream(
    input_dir: str,
    store: Store,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest CSV files as they arrive. The store tracks loaded files, so replays are idempotent."""

    def process_batch(batch_df: DataFrame, _: Step) -> None:
        load_files(store, input_dir, batch_df, files_per_batch)

    files_df = stream_files(store.spark, input_dir, files_per_batch)
    return for_each_batch(files_df, store, "csv-files", process_batch, interval)


def start_corrections_stream(
    corrections: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Merge corrections into the store's :class:`OrderTable`, where only newer ones take effect."""
    table = OrderTable(store)

    def process_batch(batch_df: DataFrame, _: Step) -> None:
        table.merge(batch_df)

    return for_each_batch(corrections, store, "corrections", process_batch, interval)


def start_panel_stream(
    orders: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert order records into the store's :class:`PanelTable`, one load per micro-batch."""
    panel = PanelTable(store)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        panel.upsert(batch_df, step.number, step)

    return for_each_batch(panel.inputs(orders), store, "panel", process_batch, interval)
