"""A stored table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.storage.scratch import staged
from panelcast.storage.store import MAX_FOLDERS, Buckets, Step, Store

_VERSION, _REMOVED = "_version", "_removed"

# Compaction rewrites the base table once the changes reach this fraction of its row count.
_REWRITE_FRACTION = 0.25


class KeyedTable:
    """A merge-on-read table in a :class:`Store`, made up of a base table and a change log.

    A merge writes only the changed keys, regardless of table size, and reads apply the latest
    change for each key. After ``max_merges`` merges the table is compacted.

    ``month_key`` names the key column that holds a month, if there is one. Files are sorted by it,
    so that :meth:`accumulate` can skip stored months that have no incoming rows. With ``buckets``
    on a subset of the key columns, it also prunes unaffected buckets. Bucketing is fixed when the
    table is created.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        month_key: str | None = None,
        max_merges: int = MAX_FOLDERS,
        buckets: Buckets | None = None,
    ) -> None:
        self.store = store
        self.keys = list(keys)
        self.month_key = month_key
        self.max_merges = max_merges
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"
        self.buckets = store.buckets(self._base) if self.exists else buckets

    @property
    def exists(self) -> bool:
        """Whether the table has been committed, even if it is empty."""
        return self._base in self.store.tables

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current rows, pruning a bucketed table to the buckets of ``around`` if given."""
        bucket_ids = None
        if self.buckets and around is not None:
            bucket_ids = around.agg(F.collect_set(self.buckets.number())).first()[0]
        base = self.store.read(self._base, bucket_ids)
        if not self._n_merges():
            return base
        changes = self.store.read(self._changes, bucket_ids)
        unchanged = base.join(changes.select(self.keys), self.keys, "left_anti")
        upserts = self._newest(changes).filter(~F.col(_REMOVED)).select(base.columns)
        return upserts.unionByName(unchanged)

    def merge(
        self,
        df: DataFrame,
        *,
        remove: DataFrame | None = None,
        step: Step | None = None,
    ) -> None:
        """Delete the stored rows for every key in ``df`` or ``remove``, then insert ``df``.

        A key may have multiple rows. Only the table's first merge may contain null keys.
        """
        if self.store.has_applied(step):
            return
        if not self.exists:
            base = {self._base: self._sorted(df)}
            self.store.commit(replace=base, step=step, buckets=self.buckets)
            return
        changes = df.withColumn(_REMOVED, F.lit(False))
        if remove is not None:
            tombstones = remove.select(*self.keys, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = self._sorted(changes.withColumn(_VERSION, F.lit(self.store.version)))
        self.store.commit(
            append={self._changes: changes}, step=step, buckets=self.buckets
        )
        if self._n_merges() > self.max_merges:
            self.compact()

    def accumulate(
        self, df: DataFrame, agg_exprs: Sequence[Column], step: Step
    ) -> None:
        """Upsert one row per key, combining it with any existing row using ``agg_exprs``."""
        if self.store.has_applied(step):
            return
        if not self.exists:
            self.merge(df, step=step)
            return
        with staged(df, "new-rows") as incoming:
            existing = self.read(around=incoming)
            if self.month_key:
                months = incoming.agg(F.collect_set(self.month_key)).first()[0]
                existing = existing.filter(F.col(self.month_key).isin(months))
            existing = existing.join(incoming, self.keys, "left_semi")
            self.merge(
                existing.unionByName(incoming).groupBy(self.keys).agg(*agg_exprs),
                step=step,
            )

    def compact(self) -> None:
        """Compact the change log, or merge it into the base if large. Table rows are unchanged."""
        if not self._n_merges():
            return
        changes = self._newest(self.store.read(self._changes))
        if changes.count() < _REWRITE_FRACTION * self.store.read(self._base).count():
            tables = {self._changes: self._sorted(changes)}
        else:
            tables = {
                self._base: self._sorted(self.read()),
                self._changes: changes.filter("false"),
            }
        self.store.commit(replace=tables, buckets=self.buckets)

    def _n_merges(self) -> int:
        return (
            len(self.store.folders(self._changes))
            if self._changes in self.store.tables
            else 0
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        if self._n_merges() == 1:
            return changes
        latest_versions = changes.groupBy(self.keys).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        return changes.join(latest_versions, [*self.keys, _VERSION], "left_semi")

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.month_key) if self.month_key else df
