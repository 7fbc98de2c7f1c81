"""Helpers for starting streaming queries checkpointed alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.storage import Step, Store, scratch_scope


def start(
    writer: DataStreamWriter, base_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start the query, resuming from its checkpoint under ``base_dir`` if one exists.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps polling. With None, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{base_dir}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Step], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and the step that identifies its commit.

    Spark may replay the last batch after a restart. The store has either fully committed that
    step or recorded none of it, which gives exactly-once semantics.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, Step(name, batch_id))

    return start(
        stream_df.writeStream.foreachBatch(process_with_cleanup),
        store.path,
        name,
        interval,
    )
