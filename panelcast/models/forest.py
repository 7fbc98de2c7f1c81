"""Random forest regression, configured to be reproducible and to resolve very large series.

Fits the same model as MLlib's ``RandomForestRegressor`` given the same bins and seed. MLlib runs
each row through all trees in turn and caches kilobytes per row, which is much slower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET
from panelcast.models.base import PREDICTION, NullModel
from panelcast.models.binning import (
    as_matrix,
    compute_distributions,
    predict_in_batches,
    to_bins,
    value_array,
)
from panelcast.models.forest_draws import bootstrap_counts
from panelcast.models.forest_trees import Bag, Trees, grow_forest
from panelcast.session import create_local_df
from panelcast.storage import Store

_MODEL_SCHEMA = (
    "features array<string>, thresholds array<array<double>>, low double, high double, "
    "n_trees int, depth int, feature array<int>, cut array<int>, children array<int>, "
    "value array<double>"
)
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 100_000
_MIN_ROWS_PER_TASK = 1000


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A fitted forest: its trees, bin thresholds and the range of the training target."""

    features: tuple[str, ...]
    thresholds: Sequence[np.ndarray]
    trees: Trees
    low: float
    high: float

    def transform(self, df: DataFrame) -> DataFrame:
        def predict(values: pa.Array) -> np.ndarray:
            predictions = self.trees.predict(_bin_values(values, self.thresholds))
            # With very few training rows a bootstrap sample can be empty, and its tree predicts 0.
            return predictions.clip(self.low, self.high)

        return df.withColumn(PREDICTION, predict_in_batches(predict, self.features))


@dataclass(frozen=True)
class RandomForest:
    """Bagged regression trees that consider ``sqrt(n_features)`` candidate features per split.

    Attributes:
        row_keys: Columns that identify a row. They determine its position in bootstrap sampling.
    """

    features: tuple[str, ...] = DEFAULT.features
    row_keys: tuple[str, ...] = DEFAULT.row_keys
    n_trees: int = 300
    max_depth: int = 8
    min_leaf_rows: int = 2
    max_bins: int = 64
    seed: int = 42
    target: str = TARGET

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf_rows) < 1 or self.max_depth < 0:
            raise ValueError(
                f"trees and leaf rows must be positive, and depth at least 0: {self}"
            )

    def fit(self, train_df: DataFrame) -> ForestModel | NullModel:
        distributions = compute_distributions(
            train_df, [*self.features, self.target], only_sum=self.target
        )
        if not distributions:
            return NullModel()
        *feature_dists, target_dist = distributions
        thresholds = [dist.thresholds(self.max_bins) for dist in feature_dists]
        bags = self._bags(train_df, thresholds, _partition_count(target_dist.n_rows))
        try:
            trees = grow_forest(
                bags.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                np.array([len(edges) + 1 for edges in thresholds]),
                n_trees=self.n_trees,
                max_depth=self.max_depth,
                n_tried=math.isqrt(len(self.features)),
                min_leaf_rows=self.min_leaf_rows,
                seed=self.seed,
            )
        finally:
            bags.unpersist()
        target_min = float(target_dist.lows[0])
        target_max = float(target_dist.highs[-1])
        return ForestModel(self.features, thresholds, trees, target_min, target_max)

    def _bags(
        self, train_df: DataFrame, thresholds: Sequence[np.ndarray], n_partitions: int
    ) -> RDD[Bag]:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = (
                    _bin_values(batch["values"], thresholds),
                    batch["target"].to_numpy(),
                )
                yield pa.record_batch(
                    {"parts": [[array.tobytes() for array in arrays]]}
                )

        def unpack(rows: Sequence[Row], counts: np.ndarray) -> Iterator[Bag]:
            if rows:
                chunks = [
                    np.frombuffer(row.parts[0], _bin_type(thresholds)) for row in rows
                ]
                bins = np.hstack(
                    [chunk.reshape(len(thresholds), -1) for chunk in chunks]
                )
                target = np.concatenate([np.frombuffer(row.parts[1]) for row in rows])
                yield bins, target, counts[:, : len(target)].copy()

        # Bootstrap sampling depends on partitioning and row order, so derive both from the data
        # alone, independent of the cluster and of the input's physical layout.
        partitioned_df = train_df.repartition(n_partitions, *self.row_keys)
        max_partition_rows = (
            partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        sorted_df = partitioned_df.sortWithinPartitions(*self.row_keys).select(
            value_array(self.features).alias("values"),
            F.col(self.target).cast("double").alias("target"),
        )
        packed_rdd = sorted_df.mapInArrow(pack, "parts array<binary>").rdd.glom()
        shape = packed_rdd.getNumPartitions(), max_partition_rows, self.n_trees
        counts_rdd = bootstrap_counts(train_df.sparkSession, *shape, self.seed)
        return packed_rdd.zip(counts_rdd).flatMap(lambda pair: unpack(*pair))


def save_forest(model: ForestModel, store: Store) -> None:
    """Save the model, overwriting any previously saved one."""
    n_trees, depth, *node_arrays = model.trees
    metadata = (
        list(model.features),
        list(model.thresholds),
        model.low,
        model.high,
        n_trees,
        depth,
    )
    row = (*metadata, *(array.ravel() for array in node_arrays))
    store.commit(
        replace={"forest_model": create_local_df(store.spark, [row], _MODEL_SCHEMA)}
    )


def load_forest(store: Store) -> ForestModel:
    """Load the model saved by :func:`save_forest`."""
    row = store.read("forest_model").first()
    if "trees" in row:
        trees = _load_mllib_trees(
            store.spark.read.parquet(f"{store.path}/{row.trees}/data")
        )
    else:
        node_arrays = row.feature, row.cut, np.reshape(row.children, (-1, 2)), row.value
        trees = Trees(row.n_trees, row.depth, *map(np.array, node_arrays))
    thresholds = [np.array(edges) for edges in row.thresholds]
    return ForestModel(tuple(row.features), thresholds, trees, row.low, row.high)


def _load_mllib_trees(nodes_df: DataFrame) -> Trees:
    """Load trees from a legacy store that uses MLlib's format."""
    nodes = nodes_df.select("treeID", "nodeData.*").orderBy("id", "treeID").collect()
    index_by_id = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    children = np.array(
        [
            [
                index_by_id.get((node.treeID, child), i)
                for child in (node.leftChild, node.rightChild)
            ]
            for i, node in enumerate(nodes)
        ]
    )
    levels, (features, split_bins) = np.zeros(len(nodes), int), np.zeros(
        (2, len(nodes)), int
    )
    for i, node in enumerate(nodes):
        if node.leftChild >= 0:
            levels[children[i]] = levels[i] + 1
            features[i], split_bins[i] = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold[0],
            )
    predictions = np.array([node.prediction for node in nodes])
    return Trees(
        int(np.sum(levels == 0)),
        int(levels.max()),
        features,
        split_bins,
        children,
        predictions,
    )


def _partition_count(n_rows: int) -> int:
    """Choose a partition count. Small inputs get fewer, as each shuffles a histogram per node."""
    min_partitions = min(_MIN_PARTITIONS, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    return max(min_partitions, math.ceil(n_rows / _ROWS_PER_PARTITION))


def _bin_values(values: pa.Array, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices (the number of thresholds below each value) by feature and row."""
    matrix = as_matrix(values, len(thresholds))
    if np.isnan(matrix).any():
        raise ValueError("a forest cannot score null or NaN features")
    return np.ascontiguousarray(to_bins(matrix, thresholds).T, _bin_type(thresholds))


def _bin_type(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))
