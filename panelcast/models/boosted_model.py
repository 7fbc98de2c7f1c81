"""Fitted gradient-boosted model: scoring, error by number of trees, and feature importance."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import TARGET
from panelcast.models.base import PREDICTION
from panelcast.models.binning import as_matrix, predict_in_batches, value_array
from panelcast.models.descent import RowSets
from panelcast.models.trees import BoostingSettings, nodes_reached
from panelcast.session import create_local_df
from panelcast.storage import Store

_HEAD = (
    "features array<string>, base double, n_trees int, max_depth int, learning_rate double, "
    "row_sample double, feature_sample double, leaf_penalty double, seed bigint"
)
_TREES = "tree int, feature array<int>, threshold array<double>, gain array<double>, leaf array<double>"
_ERROR_SUMS = "model int, n_trees int, n_rows bigint, whole double, billionths double"


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A base prediction plus trees, stored one per array row with nodes in level order.

    Model size depends only on the hyperparameters: about 200 kB for 400 trees of depth 4.
    """

    features: tuple[str, ...]
    base: float
    settings: BoostingSettings
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        def predict(values: pa.Array) -> np.ndarray:
            return self.predict(as_matrix(values, len(self.features)))

        return df.withColumn(PREDICTION, predict_in_batches(predict, self.features))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix."""
        return deque(self.stages(values), maxlen=1).pop()

    def stages(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions for a feature matrix after each tree."""
        bins, split_bins = self._ranked(values)
        row_sets = RowSets(bins)
        depth = self.feature.shape[1].bit_length()
        prediction = np.full(len(values), self.base)
        for feature, split_bin, leaf in zip(self.feature, split_bins, self.leaf):
            prediction = prediction + leaf.take(
                nodes_reached(bins, feature, split_bin, depth, row_sets)
            )
            yield prediction

    def _ranked(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode values (feature-major) and thresholds as small ints that preserve comparisons."""
        bins = np.zeros(values.shape[::-1], np.uint32)
        split_bins = np.zeros(self.feature.shape, np.uint32)
        for feature in np.unique(self.feature):
            uses_feature = self.feature == feature
            column = values[:, feature]
            thresholds, split_bins[uses_feature] = np.unique(
                self.threshold[uses_feature], return_inverse=True
            )
            # Missing values go to bin 0, so they never exceed a threshold.
            bins[feature] = np.where(
                np.isnan(column), 0, thresholds.searchsorted(column)
            )
        min_dtype = np.min_scalar_type(split_bins.max() + 1)
        return bins.astype(min_dtype), split_bins.astype(min_dtype)

    def importances(self) -> dict[str, float]:
        """Return each feature's mean squared-error reduction per split, normalized to sum to 1."""
        is_split = np.isfinite(self.threshold)
        split_features = self.feature[is_split]
        n_features = len(self.features)
        n_splits = np.bincount(split_features, minlength=n_features)
        mean_gain = np.bincount(
            split_features, self.gain[is_split], n_features
        ) / np.maximum(n_splits, 1)
        return dict(zip(self.features, (mean_gain / (mean_gain.sum() or 1.0)).tolist()))


def save_boosted(model: BoostedModel, store: Store) -> None:
    """Save a model and its hyperparameters, overwriting any previously saved model."""
    metadata = (list(model.features), model.base, *astuple(model.settings))
    trees = zip(
        range(len(model.leaf)), model.feature, model.threshold, model.gain, model.leaf
    )
    store.commit(
        replace={
            "boosted_model": create_local_df(store.spark, [metadata], _HEAD),
            "boosted_trees": create_local_df(store.spark, trees, _TREES),
        }
    )


def load_boosted(store: Store) -> BoostedModel:
    """Load the model saved by :func:`save_boosted`."""
    features, base, *settings = store.read("boosted_model").first()
    _, *arrays = zip(*sorted(store.read("boosted_trees").collect()))
    return BoostedModel(
        tuple(features), base, BoostingSettings(*settings), *map(np.array, arrays)
    )


def staged_errors(
    models: Sequence[BoostedModel], df: DataFrame, target: str = TARGET
) -> DataFrame:
    """Return ``rmse`` and ``n_rows`` for each ``model`` index and tree count ``n_trees``.

    All models and tree counts are evaluated in one pass, so the models must use the same features.
    Squared errors are summed in fixed point (integer units and billionths), which makes the result
    independent of partitioning.
    """
    features = models[0].features

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, actual = (
                as_matrix(batch["values"], len(features)),
                batch["actual"].to_numpy(),
            )
            for index, model in enumerate(models):
                sums = np.array(
                    [_sum_of_squares(actual - pred) for pred in model.stages(values)]
                )
                yield pa.record_batch(
                    {
                        "model": np.full(len(sums), index, np.int32),
                        "n_trees": np.arange(1, len(sums) + 1, dtype=np.int32),
                        "n_rows": np.full(len(sums), len(actual)),
                        "whole": sums[:, 0],
                        "billionths": sums[:, 1],
                    }
                )

    rmse = F.sqrt((F.sum("whole") + F.sum("billionths") / 1e9) / F.sum("n_rows"))
    return (
        df.select(value_array(features).alias("values"), F.col(target).alias("actual"))
        .mapInArrow(sum_squared_errors, _ERROR_SUMS)
        .groupBy("model", "n_trees")
        .agg(F.sum("n_rows").alias("n_rows"), rmse.alias("rmse"))
    )


def _sum_of_squares(errors: np.ndarray) -> tuple[float, float]:
    squares = np.square(errors)
    rounded = np.rint(squares)
    return rounded.sum(), np.rint((squares - rounded) * 1e9).sum()
