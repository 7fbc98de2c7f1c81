"""A persisted table of order records that supports merging corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.corrections import (
    ORDER_VALUES,
    deciding_corrections,
    filter_newer_corrections,
)
from panelcast.storage import KeyedTable, Store, staged


class OrderTable:
    """Order records keyed by ``order_id``.

    Corrected orders track the latest correction applied, and deleted orders are kept as
    tombstones. Feeds can therefore be replayed or arrive out of order without undoing newer changes.
    """

    def __init__(self, store: Store) -> None:
        self._records = KeyedTable(store, "order_records", ["order_id"])

    def create(self, orders: DataFrame) -> None:
        """Create the table from uncorrected records, unless it already exists."""
        if not self._records.exists:
            uncorrected = orders.select(
                "order_id",
                *ORDER_VALUES,
                F.lit(None).cast("bigint").alias("correction_id"),
                F.lit(None).cast("timestamp_ntz").alias("corrected_at"),
                F.lit(False).alias("is_deleted"),
            )
            self._records.merge(uncorrected)

    def merge(self, corrections: DataFrame) -> None:
        """Merge a corrections feed in a single commit, writing only the changed orders."""
        latest = deciding_corrections(corrections)
        if not self._records.exists:
            self._records.merge(latest)
            return
        with staged(
            filter_newer_corrections(latest, self.corrected_orders()), "order-changes"
        ) as changes:
            if not changes.isEmpty():
                self._records.merge(changes)

    def read(self) -> DataFrame:
        """Return the current records. ``correction_id`` is null for uncorrected orders."""
        return (
            self._records.read()
            .filter(~F.col("is_deleted"))
            .drop("corrected_at", "is_deleted")
        )

    def corrected_orders(self) -> DataFrame:
        """Return the current state of every corrected order, including tombstones."""
        return self._records.read().filter(F.col("correction_id").isNotNull())
