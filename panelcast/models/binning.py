"""Feature binning: candidate split thresholds for tree models.

Revenue is heavy-tailed: a handful of series can be a thousand times larger than the rest and
dominate the squared error. Sampled quantiles would put them in the same bins as ordinary series.
Thresholds are instead derived from exact counts over all rows, so they also cover the tails.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.amounts import exact_sum, finite

# Grid cells are about 0.8% wide. 182,000 cover all doubles; monetary values use 1,000 to 2,000.
_CELLS_PER_LOG_UNIT = 128
# Batch size needed to amortize the fixed overhead of tree traversal.
SCORING_ROWS = 50_000

_scoped_distribution_fn: ContextVar[Callable] = ContextVar("shared distributions")


@dataclass(frozen=True, eq=False)
class Distribution:
    """A histogram of a column's values on a fixed logarithmic grid, in ascending cell order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())

    @property
    def mean(self) -> float:
        return math.fsum(self.sums) / self.n_rows

    def thresholds(self, max_bins: int) -> np.ndarray:
        """Return up to ``max_bins - 1`` ascending thresholds, each midway between non-empty cells.

        Thresholds are evenly spaced on a weighted average of the cumulative fractions of rows,
        non-empty cells and the value range.
        """
        midpoints = (self.highs[:-1] + self.lows[1:]) / 2
        if len(midpoints) < max_bins:
            return midpoints
        row_fraction = (np.cumsum(self.counts) - self.counts / 2) / self.n_rows
        cell_fraction = np.arange(len(self.counts)) / len(self.counts)
        range_fraction = (self.lows - self.lows[0]) / (self.highs[-1] - self.lows[0])
        position = 0.5 * row_fraction + 0.25 * cell_fraction + 0.25 * range_fraction
        return midpoints[np.diff(np.floor(position * max_bins)) > 0]


def compute_distributions(
    rows: DataFrame, columns: Sequence[str], only_sum: str | None = None
) -> list[Distribution]:
    """Return each column's distribution from one aggregation, or an empty list for empty input.

    Exact sums of fractional cents are slow. With ``only_sum``, other columns' sums are left at 0.
    """
    return _scoped_distribution_fn.get(_measure)(rows, tuple(columns), only_sum)


@contextmanager
def shared_distributions() -> Iterator[None]:
    """Memoize :func:`compute_distributions` in this context, so identical calls aggregate once."""
    memoized_fn, lock = cache(_measure), Lock()

    def get_or_compute(*args: object) -> list[Distribution]:
        with lock:
            return memoized_fn(*args)

    token = _scoped_distribution_fn.set(get_or_compute)
    try:
        yield
    finally:
        _scoped_distribution_fn.reset(token)


def _measure(
    rows: DataFrame, columns: Sequence[str], only_sum: str | None
) -> list[Distribution]:
    value = F.col("value")
    summand = (
        F.when(F.col("column") == columns.index(only_sum), value) if only_sum else value
    )
    cell = F.floor(
        F.signum(value) * F.log1p(F.abs(finite(value))) * _CELLS_PER_LOG_UNIT
    )
    cell_stats = (
        rows.select(F.posexplode(value_array(columns)).alias("column", "value"))
        .withColumn("summand", summand)
        .groupBy("column", cell.alias("cell"))
        .agg(
            F.count("*").alias("counts"),
            F.min(value).alias("lows"),
            F.max(value).alias("highs"),
            exact_sum("summand").alias("sums"),
        )
        .toArrow()
        .sort_by([("column", "ascending"), ("cell", "ascending")])
    )
    if cell_stats["cell"].null_count:
        raise ValueError(
            f"trees cannot be fitted on null or non-finite values in {list(columns)}"
        )
    col_idx = cell_stats["column"].to_numpy()
    stats = [
        cell_stats[name].to_numpy() for name in ("counts", "lows", "highs", "sums")
    ]
    return [
        Distribution(*(values[col_idx == i] for values in stats))
        for i in np.unique(col_idx)
    ]


def value_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles that :func:`as_matrix` reads without copying."""
    return F.array(*columns).cast("array<double>")


def as_matrix(values: pa.Array, n_columns: int) -> np.ndarray:
    """Convert an Arrow batch of :func:`value_array` to an ``(n_rows, n_columns)`` matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that all but the last have at least ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def predict_in_batches(
    predict: Callable[[pa.Array], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply ``predict`` to the columns' :func:`value_array` in batches, using an Arrow UDF."""
    batch_size = SCORING_ROWS

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"values": values}) for values in arrays)
        for batch in coalesce_batches(batches, batch_size):
            yield pa.array(predict(batch["values"]))

    # Marked nondeterministic so the optimizer does not copy it into filters and score rows twice.
    return F.arrow_udf(score, "double").asNondeterministic()(value_array(columns))


def to_bins(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Map each matrix value to its bin index: the number of its column's thresholds below it."""
    return np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, values.T)]
    )
