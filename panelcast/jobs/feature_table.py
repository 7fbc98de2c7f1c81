"""A stored feature table that is incrementally refreshed from order corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.operators.corrections import compute_totals_delta
from panelcast.operators.features import build_features
from panelcast.operators.panel import (
    build_totals_aggregates,
    aggregate_monthly_totals,
    convert_totals_to_panel,
)
from panelcast.storage import KeyedTable, Store, materialize, scratch_scope

_TOTALS = "uncorrected_totals"


class FeatureTable:
    """Feature rows keyed by series and period; ``is_new`` flags rows inserted by a refresh.

    Monthly totals of the uncorrected orders are also stored. A refresh applies the delta from the
    corrected records to those totals instead of re-aggregating all orders.
    """

    def __init__(self, store: Store, config: ForecastConfig = DEFAULT) -> None:
        self.store = store
        self.config = config
        self._rows = KeyedTable(store, "features", config.row_keys)

    def create(self, orders: DataFrame) -> None:
        """Create the feature table from the uncorrected orders, unless it already exists."""
        if _TOTALS not in self.store.tables:
            self.store.commit(
                replace={_TOTALS: aggregate_monthly_totals(orders, self.config.keys)}
            )
        if not self._rows.exists:
            features = self._features_of(self.store.read(_TOTALS))
            self._rows.merge(features.withColumn("is_new", F.lit(False)))

    @scratch_scope()
    def refresh(self, orders: DataFrame, corrections: DataFrame) -> None:
        """Refresh the table from the uncorrected orders and all corrections to date.

        A change to one month affects later lags and trailing means, so every series that a record
        belongs to before or after correction is recomputed. Only changed rows are written.
        """
        keys = list(self.config.keys)
        delta = materialize(
            compute_totals_delta(orders, corrections, keys), "changed-totals"
        )
        # An earlier refresh may have applied a correction that has since been superseded.
        affected_series = (
            delta.select(keys).unionByName(corrections.select(keys)).distinct()
        )
        totals = (
            self.store.read(_TOTALS)
            .join(affected_series, keys, "left_semi")
            .unionByName(delta)
            .groupBy(self._rows.keys)
            .agg(*build_totals_aggregates())
            .filter(F.col("n_records") > 0)
        )
        existing = self.read().join(affected_series, keys, "left_semi")
        self._write_differences(self._features_of(totals), existing)

    def read(self) -> DataFrame:
        """Return the current feature rows."""
        return self._rows.read()

    def _features_of(self, totals: DataFrame) -> DataFrame:
        return build_features(
            convert_totals_to_panel(totals, self.config.keys), self.config
        )

    def _write_differences(self, recomputed: DataFrame, existing: DataFrame) -> None:
        join_keys = self._rows.keys
        values = F.struct(TARGET, *self.config.features)
        joined = recomputed.select(*join_keys, values.alias("new")).join(
            existing.select(*join_keys, values.alias("old"), "is_new"),
            join_keys,
            "full",
        )
        diff = joined.filter(~F.col("new").eqNullSafe(F.col("old"))).drop("old")
        changes = materialize(diff.fillna({"is_new": True}), "feature-changes")
        if not changes.isEmpty():
            is_deleted = F.col("new").isNull()
            upserts = changes.filter(~is_deleted).select(*join_keys, "new.*", "is_new")
            self._rows.merge(upserts, remove=changes.filter(is_deleted))
