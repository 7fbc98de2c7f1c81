"""A persisted monthly panel that ingests new and late-arriving orders without rereading history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.operators.panel import (
    build_totals_aggregates,
    aggregate_monthly_totals,
    convert_totals_to_panel,
)
from panelcast.storage import Buckets, KeyedTable, Step, Store


class PanelTable:
    """The monthly panel, stored as sums and counts so that means stay correct across loads.

    If ``n_buckets`` is set, a new table is bucketed by series, making :meth:`read_series` cheap.
    """

    def __init__(
        self,
        store: Store,
        keys: Sequence[str] = DEFAULT.keys,
        n_buckets: int | None = None,
    ) -> None:
        self.keys = keys
        buckets = Buckets(keys, n_buckets) if n_buckets else None
        self._totals = KeyedTable(
            store, "panel", [*keys, "period"], "period", buckets=buckets
        )

    def inputs(self, orders: DataFrame) -> DataFrame:
        """Select the columns :meth:`upsert` reads. Streams cannot prune the rest automatically."""
        measures = ["order_id", "net_revenue", "ticket", "margin_pct", "quantity"]
        return orders.select(
            *self.keys, "order_year", "order_month", *measures, "received_at"
        )

    def upsert(self, orders: DataFrame, load_id: int, step: Step | None = None) -> None:
        """Upsert a load of orders, unless that load, or the given step, was already applied."""
        self.add(self.totals_of(orders, load_id), step or Step(f"load-{load_id}"))

    def totals_of(self, orders: DataFrame, load_id: int) -> DataFrame:
        """Aggregate a load of orders into incremental totals per series and month."""
        last_received_at = F.max("received_at").alias("last_received_at")
        return aggregate_monthly_totals(
            orders, self.keys, [last_received_at]
        ).withColumns({"first_load": F.lit(load_id), "last_load": F.lit(load_id)})

    def add(self, totals: DataFrame, step: Step) -> None:
        """Accumulate the output of :meth:`totals_of`, unless the step was already applied."""
        aggregates = [
            *build_totals_aggregates(),
            F.max("last_received_at").alias("last_received_at"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        self._totals.accumulate(totals, aggregates, step)

    def read(self) -> DataFrame:
        """Return the panel with each row's first load, last load and latest arrival time."""
        lineage_columns = ["first_load", "last_load", "last_received_at"]
        return convert_totals_to_panel(self._totals.read(), self.keys, lineage_columns)

    def read_series(self, series: DataFrame) -> DataFrame:
        """Return the panel rows for the given series keys."""
        totals = self._totals.read(around=series).join(
            series, list(self.keys), "left_semi"
        )
        return convert_totals_to_panel(totals, self.keys)


def split_loads_by_arrival(
    orders: DataFrame, cutoffs: Sequence[date]
) -> dict[int, DataFrame]:
    """Split orders into loads, numbered from 1, at ascending ``received_at`` cutoff dates."""
    bounds = [F.lit(day).cast("timestamp_ntz") for day in cutoffs]
    loads = {}
    for load_id, (start, stop) in enumerate(zip([None, *bounds], [*bounds, None]), 1):
        load = orders if start is None else orders.filter(F.col("received_at") >= start)
        loads[load_id] = (
            load if stop is None else load.filter(F.col("received_at") < stop)
        )
    return loads
