"""Per-feature Shapley (SHAP) values for a boosted model's predictions.

An absent feature is marginalised out by following both branches of its splits, weighted by the
fraction of training rows in each (Lundberg et al., 2018). A leaf's contribution is then a product
with one factor per feature, and the Shapley values of a product are integrals of a polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.base import NullModel
from panelcast.models.binning import as_matrix, value_array
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.trees import route_rows

_CONTRIBUTIONS_SCHEMA = (
    "array<struct<feature: string, feature_value: double, contribution: double>>"
)


def explain(
    model: BoostedModel | NullModel, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Score ``df`` and explode it by ``feature``, adding ``feature_value`` and ``contribution``.

    An input row's contributions sum to its ``prediction`` minus ``base_value``, the mean prediction
    on ``train_df``.
    """
    entries = base_value = F.lit(None)
    if isinstance(model, BoostedModel):
        leaf_sizes = _leaf_sizes(model, train_df)
        n_features = len(model.features)

        def compute_contributions(values: pa.Array) -> pa.Array:
            contributions = shapley_values(
                model, leaf_sizes, as_matrix(values, n_features)
            ).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(contributions) + 1, n_features), contributions
            )

        values = value_array(model.features)
        contributions = F.arrow_udf(compute_contributions, "array<double>")(values)
        entries = F.arrays_zip(F.lit(list(model.features)), values, contributions)
        base_value = F.lit(
            model.base + float((model.leaf * leaf_sizes).sum() / leaf_sizes[0].sum())
        )
    scored_df = model.transform(df).withColumn("base_value", base_value.cast("double"))
    return scored_df.select("*", F.inline(entries.cast(_CONTRIBUTIONS_SCHEMA)))


def shapley_values(
    model: BoostedModel, leaf_sizes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute the contribution of each feature (column) to each row's prediction."""
    depth = model.feature.shape[1].bit_length()
    leaves = np.arange(2**depth)[:, None]
    levels = np.arange(depth)
    paths = 2**levels - 1 + (leaves >> depth - levels)
    path_goes_right = (leaves >> depth - 1 - levels) % 2 == 1

    contributions = np.zeros(values.shape)
    trees = zip(model.feature, model.threshold, model.leaf, leaf_sizes)
    for features, thresholds, leaf_values, sizes in trees:
        lookup = leaf_values[:, None, None] * _unit_shapley_values(
            features[paths], sizes, values.shape[1]
        )
        goes_right = values[:, features] > thresholds
        for leaf in np.flatnonzero(sizes):
            matches_path = goes_right[:, paths[leaf]] == path_goes_right[leaf]
            contributions += lookup[leaf, matches_path @ (1 << levels)]
    return contributions


def _unit_shapley_values(
    path_features: np.ndarray, leaf_sizes: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute Shapley values for leaves of value 1, by leaf, path-match bitmask and feature."""
    n_leaves, depth = path_features.shape
    leaves = np.arange(n_leaves)
    absent_factors = np.ones((n_leaves, 1, n_features))
    present_factors = np.ones((n_leaves, 2**depth, n_features))
    for level, features in enumerate(path_features.T):
        child_sizes = leaf_sizes.reshape(2**level, 2, -1).sum(2)
        fractions = child_sizes / np.maximum(child_sizes.sum(1, keepdims=True), 1)
        absent_factors[leaves, 0, features] *= fractions.ravel()[
            leaves >> depth - 1 - level
        ]
        present_factors[leaves, :, features] *= np.arange(2**depth) >> level & 1

    # Gauss-Legendre quadrature with this many points is exact for these polynomials.
    integral = np.zeros(present_factors.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss(depth // 2 + 1)):
        factors = absent_factors + (point + 1) / 2 * (present_factors - absent_factors)
        integral += (
            weight
            / 2
            * factors.prod(2, keepdims=True)
            / np.where(factors > 0, factors, 1)
        )
    return (present_factors - absent_factors) * integral


def _leaf_sizes(model: BoostedModel, train_df: DataFrame) -> np.ndarray:
    """Count the training rows that reach each leaf of each tree."""
    n_leaves = model.leaf.shape[1]
    levels = range(model.feature.shape[1].bit_length())

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.leaf.shape, np.int64)
        for batch in batches:
            values = as_matrix(batch[0], len(model.features))
            root = np.zeros(len(batch), np.intp)
            for tree_counts, features, thresholds in zip(
                counts, model.feature, model.threshold
            ):
                tree_counts += np.bincount(
                    route_rows(values, features, thresholds, root, levels),
                    None,
                    n_leaves,
                )
        yield pa.record_batch({"leaf": np.arange(counts.size), "size": counts.ravel()})

    features_df = train_df.select(value_array(model.features).alias("values"))
    totals_df = (
        features_df.mapInArrow(count_leaf_rows, "leaf long, size long")
        .groupBy("leaf")
        .sum("size")
    )
    return totals_df.toArrow().sort_by("leaf")[1].to_numpy().reshape(model.leaf.shape)
