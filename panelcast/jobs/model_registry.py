"""A registry of monthly ridge models with champion/challenger promotion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.models.moments import compute_moments_by, merge_moments
from panelcast.models.ridge import Ridge, RidgeModel, ridge_from_table, ridge_to_table
from panelcast.session import create_local_df
from panelcast.storage import Step, Store

VERSIONS = "model_versions"
DECISIONS = "promotion_decisions"
SERVING = "serving_version"
# A challenger must reduce the RMSE by more than this to be promoted.
MIN_IMPROVEMENT = 1e-6

_DECISION_SCHEMA = (
    "period date, champion_version date, n_rows bigint, champion_rmse double, "
    "challenger_rmse double, is_promoted boolean"
)


class ModelRegistry:
    """Model versions, keyed by their exclusive training cutoff month, and promotion decisions."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def update(
        self,
        features: DataFrame,
        ridge: Ridge = Ridge(),
        first_version: date = DEFAULT.cutoff,
    ) -> None:
        """Evaluate each unprocessed month's challenger against the champion on that month's data.

        The moments of all months are computed in one pass, and every fit and RMSE is derived from
        them. A month's version, its decision and the serving version are committed atomically.
        """
        monthly_moments = dict(
            sorted(compute_moments_by(features, F.col("period"), ridge.columns).items())
        )
        if not monthly_moments or min(monthly_moments) >= first_version:
            return

        def fit_version(version: date) -> RidgeModel:
            return ridge.solve(
                merge_moments(
                    moments
                    for period, moments in monthly_moments.items()
                    if period < version
                )
            )

        self._record(first_version, fit_version(first_version), first_version, [])
        for period, moments in monthly_moments.items():
            if self.store.has_applied(_make_step(period)):
                continue
            champion, challenger = self.serving_version(), fit_version(period)
            errors = [
                model.rmse(moments, ridge.target)
                for model in (self.load(champion), challenger)
            ]
            is_promoted = errors[1] < errors[0] - MIN_IMPROVEMENT
            decision = (period, champion, moments.n_rows, *errors, is_promoted)
            self._record(
                period, challenger, period if is_promoted else champion, [decision]
            )

    def serving_version(self) -> date:
        """Return the model version to use for forecasting."""
        return self.store.read(SERVING).first().version

    def load(self, version: date) -> RidgeModel:
        """Load a stored model version."""
        return ridge_from_table(
            self.store.read(VERSIONS).filter(F.col("version") == version)
        )

    def decisions(self) -> DataFrame:
        """Return each month's champion, both RMSEs and whether the challenger was promoted."""
        if DECISIONS not in self.store.tables:
            return create_local_df(self.store.spark, [], _DECISION_SCHEMA)
        return self.store.read(DECISIONS)

    def _record(
        self, version: date, model: RidgeModel, serving: date, decision_rows: list
    ) -> None:
        spark = self.store.spark
        self.store.commit(
            append={
                VERSIONS: ridge_to_table(spark, model).withColumn(
                    "version", F.lit(version)
                ),
                DECISIONS: create_local_df(spark, decision_rows, _DECISION_SCHEMA),
            },
            replace={SERVING: create_local_df(spark, [(serving,)], "version date")},
            step=_make_step(version),
        )


def _make_step(version: date) -> Step:
    return Step("model-version", version.toordinal())
