"""Histogram-based gradient boosting with squared error loss.

Rows stay in their partitions, packed into blocks with one byte per feature value. In each step,
tasks build histograms of their blocks, Spark aggregates them, and splits are chosen from the
totals. Sums are exact and row sampling is based on each row's hash, so the model is bit-for-bit
identical under any partitioning.

Each step is a Spark job, so sequential steps are kept to a minimum: all hyperparameter candidates
share the same jobs, folds train concurrently, and a model's trees are pipelined, each one level
behind the previous tree. The default search takes 405 sequential jobs; MLlib's ``GBTRegressor``
would need over 100,000. As in MLlib, blocks are stored in an RDD, because query planning costs more
than running a small step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET
from panelcast.models.base import NullModel
from panelcast.models.binning import (
    as_matrix,
    compute_distributions,
    coalesce_batches,
    to_bins,
    value_array,
)
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.bundles import FeatureBundles, CountCache
from panelcast.models.trees import MAX_BINS, BoostingSettings, Ensemble, Frontier
from panelcast.models.workers import tune_worker_memory, shipped
from panelcast.session import map_concurrently
from panelcast.storage import Scratch

# Steps between updates of the cached residuals. Between updates, tasks reapply finished trees.
STEPS_PER_CACHE = 5
# Cache updates between checkpoints of the residuals to the shared directory.
CACHES_PER_CHECKPOINT = 20
# Maximum number of one model's histograms merged in a single reduction.
FAN_IN = 16
# Bounds on work (rows x models) per partition. Within them, work is spread over all task slots.
MIN_PARTITION_WORK = 50_000
MAX_PARTITION_WORK = 3_500_000
MIN_PARTITIONS = 2
# Block size needed to amortize the cost of zeroing and merging each block's histograms.
BLOCK_ROWS = 120_000

# A block of training rows: feature-major bins, row seeds, residuals by model index, count cache.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray], CountCache]
# Sparse histogram encoding: number of cells, bitmap of nonzero cells, nonzero values.
SparseHistogram = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Boosting:
    """A gradient-boosted tree learner.

    Attributes:
        row_keys: Columns that identify a row. Their hash determines which trees sample it.
        max_bins: Maximum number of bins per feature, up to 256.
        head_start: Number of levels each tree grows before the next one starts. A tree's upper
            splits are chosen while the preceding trees are still incomplete; its final splits and
            leaf values always use exact residuals. At ``max_depth`` or above, trees grow strictly
            sequentially, which takes ``max_depth`` times as many jobs.
    """

    features: tuple[str, ...] = DEFAULT.features
    row_keys: tuple[str, ...] = DEFAULT.row_keys
    settings: BoostingSettings = BoostingSettings()
    max_bins: int = 64
    head_start: int = 1
    target: str = TARGET

    def __post_init__(self) -> None:
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must be between 2 and {MAX_BINS}, got {self.max_bins}"
            )
        if self.head_start < 1:
            raise ValueError(f"head_start must be at least 1, got {self.head_start}")

    def fit(self, train: DataFrame) -> BoostedModel | NullModel:
        return self.fit_together([train], [self.settings])[0][0]

    def fit_together(
        self, train_dfs: Sequence[DataFrame], param_grid: Sequence[BoostingSettings]
    ) -> list[list[BoostedModel | NullModel]]:
        """Fit one model per training set and ``param_grid`` entry, identical to separate fits."""
        spark = train_dfs[0].sparkSession
        quantizations = map_concurrently(spark, self._measure, train_dfs)
        workloads = [
            len(param_grid) * quant.n_rows if quant else 0 for quant in quantizations
        ]
        n_parts = _partition_counts(workloads, spark.sparkContext.defaultParallelism)

        def fit_param_grid(index: int) -> list[BoostedModel | NullModel]:
            if not workloads[index]:
                return [NullModel() for _ in param_grid]
            quant = quantizations[index]
            ensembles = [
                Ensemble(settings, quant.n_bins, self.head_start)
                for settings in param_grid
            ]
            blocks = self._blocks(
                train_dfs[index], quant, n_parts[index], len(param_grid)
            )
            _grow_ensembles(spark, blocks, ensembles)
            return [quant.model_of(ensemble, self.features) for ensemble in ensembles]

        # Fit concurrently, so tasks build histograms for the other training sets while the driver
        # chooses splits for one.
        return map_concurrently(spark, fit_param_grid, range(len(train_dfs)))

    def _measure(self, train: DataFrame) -> _Quantization | None:
        distributions = compute_distributions(
            train, [*self.features, self.target], only_sum=self.target
        )
        if not distributions:
            return None
        *feature_dists, target_dist = distributions
        thresholds = [dist.thresholds(self.max_bins) for dist in feature_dists]
        unit = 2.0 ** (math.frexp(math.fsum(np.abs(target_dist.sums)))[1] - 49)
        return _Quantization(thresholds, target_dist.mean, unit, target_dist.n_rows)

    def _blocks(
        self, train: DataFrame, quant: _Quantization, n_parts: int, n_models: int
    ) -> RDD[Block]:
        n_features = len(self.features)
        block_rows = BLOCK_ROWS

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, block_rows):
                bins = to_bins(as_matrix(batch["values"], n_features), quant.thresholds)
                parts = bins.T.astype(np.uint8), batch["seed"], batch["residual"]
                yield pa.record_batch(
                    {"parts": [[np.asarray(part).tobytes() for part in parts]]}
                )

        def unpack(row: Row) -> Block:
            bins, seeds, residuals = map(
                np.frombuffer, row.parts, (np.uint8, np.uint64, float)
            )
            bins = bins.reshape(n_features, -1)
            count_cache = FeatureBundles(bins, seeds, quant.n_bins).tally
            return bins, seeds, dict.fromkeys(range(n_models), residuals), count_cache

        input_df = train.select(
            value_array(self.features).alias("values"),
            F.xxhash64(*self.row_keys).alias("seed"),
            ((F.col(self.target) - quant.base) / quant.unit).alias("residual"),
        )
        return (
            input_df.repartition(n_parts)
            .mapInArrow(pack, "parts array<binary>")
            .rdd.map(unpack)
        )


def _partition_counts(workloads: Sequence[int], n_slots: int) -> list[int]:
    """Return a partition count per training set, dividing task slots by workload within limits."""
    per_task = min(
        max(sum(workloads) / n_slots, MIN_PARTITION_WORK), MAX_PARTITION_WORK
    )
    return [
        max(MIN_PARTITIONS, math.ceil(workload / per_task)) for workload in workloads
    ]


@dataclass(frozen=True, eq=False)
class _Quantization:
    """A training set's bin thresholds and its residual offset (``base``) and scale (``unit``).

    The unit is as small as possible while the residual sum remains an exact integer in a double.
    """

    thresholds: Sequence[np.ndarray]
    base: float
    unit: float
    n_rows: int

    @property
    def n_bins(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.thresholds])

    def model_of(self, ensemble: Ensemble, features: tuple[str, ...]) -> BoostedModel:
        threshold_lookup = np.full((len(self.thresholds), MAX_BINS), np.inf)
        for row, edges in zip(threshold_lookup, self.thresholds):
            row[: len(edges)] = edges
        splits = (
            ensemble.feature,
            threshold_lookup[ensemble.feature, ensemble.cut],
            ensemble.gain * self.unit**2,
        )
        return BoostedModel(
            features, self.base, ensemble.settings, *splits, ensemble.leaf * self.unit
        )


def _grow_ensembles(
    spark: SparkSession, blocks: RDD[Block], ensembles: Sequence[Ensemble]
) -> None:
    residual_cache = _ResidualCache(spark, blocks)
    n_applied = [0] * len(ensembles)
    try:
        for step in range(max(ensemble.n_steps for ensemble in ensembles)):
            active = {
                key: ensemble
                for key, ensemble in enumerate(ensembles)
                if step < ensemble.n_steps
            }
            if step % STEPS_PER_CACHE == 0:
                finished = {}
                for key, ensemble in active.items():
                    finished[key] = ensemble.front(
                        slice(n_applied[key], ensemble.n_finished(step)), step
                    )
                    n_applied[key] = ensemble.n_finished(step)
                residual_cache.subtract(finished)
            fronts = {
                key: ensemble.front(
                    slice(n_applied[key], ensemble.n_started(step)), step
                )
                for key, ensemble in active.items()
            }
            for key, histograms in _add_up(_count(residual_cache.blocks, fronts)):
                active[key].restore_counts(step, histograms)
                active[key].split(step, histograms)
    finally:
        residual_cache.release()


class _ResidualCache:
    """Cached training blocks. After executor loss, blocks are rebuilt from the last checkpoint."""

    def __init__(self, spark: SparkSession, blocks: RDD[Block]) -> None:
        self.blocks = blocks
        self._earlier = blocks
        self._spark = spark
        self._checkpoints: list[Scratch] = []
        self._n_updates = 0

    def subtract(self, finished: Mapping[int, Frontier]) -> None:
        """Lazily subtract finished trees from the residuals. The next pass populates the cache."""
        task_fns, fields = _build_task_payload(self.blocks, finished)
        updated_blocks = self.blocks.map(
            lambda block: task_fns.value["advance"](block, fields)
        )
        if self._n_updates % CACHES_PER_CHECKPOINT == 0:
            updated_blocks = self._checkpoint(updated_blocks)
        self._earlier.unpersist()
        # Residuals compress poorly, so cache them deserialized to avoid decoding on every pass.
        updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._earlier, self.blocks = self.blocks, updated_blocks
        self._n_updates += 1

    def release(self) -> None:
        self._earlier.unpersist()
        self.blocks.unpersist()
        for checkpoint in self._checkpoints:
            checkpoint.discard()

    def _checkpoint(self, blocks: RDD[Block]) -> RDD[Block]:
        self._checkpoints.append(Scratch(self._spark, "boosting"))
        path = f"{self._checkpoints[-1].path}/blocks"
        blocks.saveAsPickleFile(path, batchSize=1)
        if len(self._checkpoints) > 1:
            self._checkpoints.pop(0).discard()
        saved = blocks.context.pickleFile(path, minPartitions=1)
        n_parts = blocks.getNumPartitions()
        # Large files are read as multiple input splits. Coalesce to avoid extra tasks in each step.
        return saved.coalesce(n_parts) if saved.getNumPartitions() > n_parts else saved


def _count(blocks: RDD[Block], fronts: Mapping[int, Frontier]) -> RDD:
    """Build partial histograms keyed by (model index, partition index)."""
    task_fns, fields = _build_task_payload(blocks, fronts)
    return blocks.mapPartitionsWithIndex(
        lambda part, block_iter: task_fns.value["count"](part, block_iter, fields)
    )


def _build_task_payload(
    blocks: RDD[Block], fronts: Mapping[int, Frontier]
) -> tuple[Broadcast, dict]:
    """Return the broadcast task functions and the frontiers as plain tuples.

    Plain tuples are serialized without the ``Frontier`` class.
    """
    task_fns = shipped(
        blocks.context, advance=_update_residuals, count=_build_candidate_histograms
    )
    return task_fns, {key: tuple(frontier) for key, frontier in fronts.items()}


def _update_residuals(block: Block, fields: Mapping[int, tuple]) -> Block:
    tune_worker_memory()
    finished = {key: Frontier(*values) for key, values in fields.items()}
    bins, seeds, residuals, count_cache = block
    bundles = _bundle_features(bins, seeds, count_cache, finished)
    updated_residuals = {
        key: finished[key].remainder(bundles, residuals[key])
        for key in residuals.keys() & finished.keys()
    }
    return bins, seeds, updated_residuals, count_cache


def _build_candidate_histograms(
    part: int, blocks: Iterable[Block], fields: Mapping[int, tuple]
) -> Iterator:
    return _build_partition_histograms(part, blocks, fields, all_features=False)


def _build_partition_histograms(
    part: int,
    blocks: Iterable[Block],
    fields: Mapping[int, tuple],
    *,
    all_features: bool = True,
) -> Iterator[tuple]:
    tune_worker_memory()
    fronts = {key: Frontier(*values) for key, values in fields.items()}
    sums: dict[int, np.ndarray] = {}
    for bins, seeds, residuals, count_cache in blocks:
        bundles = _bundle_features(bins, seeds, count_cache, fronts)
        for key in residuals.keys() & fronts.keys():
            histograms = fronts[key].histograms(
                bins,
                seeds,
                residuals[key],
                bundles,
                recount=False,
                all_features=all_features,
            )
            sums[key] = sums[key] + histograms if key in sums else histograms
    return (((key, part), _to_sparse(histograms)) for key, histograms in sums.items())


def _bundle_features(
    bins: np.ndarray,
    seeds: np.ndarray,
    count_cache: CountCache,
    fronts: Mapping[int, Frontier],
) -> FeatureBundles:
    return FeatureBundles(
        bins, seeds, np.diff(next(iter(fronts.values())).starts), count_cache
    )


def _add_up(partials: RDD) -> Iterator[tuple[int, np.ndarray]]:
    """Sum each model's histograms with a tree reduction, merging at most ``FAN_IN`` at a time."""
    n_parts = partials.getNumPartitions()
    fan_in = FAN_IN
    while n_parts > fan_in:
        n_parts = math.ceil(n_parts / fan_in)
        rekeyed = partials.map(
            lambda pair: ((pair[0][0], pair[0][1] // fan_in), pair[1])
        )
        partials = rekeyed.reduceByKey(
            lambda *parts: _to_sparse(_merge_histograms(parts)), n_parts
        )
    by_model: dict[int, list[SparseHistogram]] = {}
    for (key, _), part in partials.collect():
        by_model.setdefault(key, []).append(part)
    return ((key, _merge_histograms(parts)) for key, parts in by_model.items())


def _to_sparse(histogram: np.ndarray) -> SparseHistogram:
    is_nonzero = histogram != 0
    return len(histogram), np.packbits(is_nonzero), histogram.compress(is_nonzero)


def _merge_histograms(parts: Sequence[SparseHistogram]) -> np.ndarray:
    merged = np.zeros(parts[0][0], complex)
    for _, bitmap, values in parts:
        merged[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
    return merged
