"""Means and covariances: the sufficient statistics for a linear model.

A single aggregation computes them for every month or split. They can be merged and projected onto
a subset of columns, so any number of ridge fits and their squared errors need no further scan.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means, ranges and population covariances for a set of columns."""

    columns: tuple[str, ...]
    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_matrix(cls, columns: Sequence[str], values: np.ndarray) -> Moments:
        """Compute the moments of an in-memory matrix."""
        mean = values.mean(axis=0)
        centred = values - mean
        covariance = centred.T @ centred / len(values)
        return cls(
            tuple(columns), len(values), mean, covariance, values.min(0), values.max(0)
        )

    def __add__(self, other: Moments) -> Moments:
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / n_rows
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.columns,
            n_rows,
            self.mean + weight * delta,
            within_cov + between_cov,
            low,
            high,
        )

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments for a subset of columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        covariance = self.covariance[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.n_rows,
            self.mean[indices],
            covariance,
            self.low[indices],
            self.high[indices],
        )

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant column."""
        return np.where(self.high > self.low, np.sqrt(np.diag(self.covariance)), 0.0)


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge partial moments into the moments of their combined rows."""
    return reduce(operator.add, partials)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of all rows, or return None if ``df`` is empty."""
    return compute_moments_by(df, F.lit(True), columns).get(True)


def compute_moments_by(
    df: DataFrame, group_col: Column, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Compute moments grouped by ``group_col``, which must be low-cardinality (e.g. split or month).

    Each row is exploded by column within the aggregation stage, so each group computes one row of
    the covariance matrix. This keeps the aggregate narrow enough for code generation.
    """
    cast_exprs = [f"CAST(`{name}` AS DOUBLE)" for name in columns]
    covariance_sql = ", ".join(f"covar_pop(_value, {expr})" for expr in cast_exprs)
    exploded_df = df.withColumn("_group", group_col).selectExpr(
        "*", f"posexplode(array({', '.join(cast_exprs)})) AS (_line, _value)"
    )
    stats_df = exploded_df.groupBy("_group", "_line").agg(
        F.count("*").alias("n_rows"),
        F.count("_value").alias("n_values"),
        F.avg("_value").alias("mean"),
        F.expr(f"array({covariance_sql})").alias("covariance"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )
    rows_by_group = defaultdict(list)
    for row in sorted(stats_df.collect(), key=operator.itemgetter("_line")):
        if row.n_values < row.n_rows or not np.isfinite(row.mean):
            raise ValueError(f"{columns[row['_line']]} has null or non-finite values")
        rows_by_group[row["_group"]].append(row)

    def build_moments(rows: list) -> Moments:
        mean, covariance, low, high = (
            np.array([row[name] for row in rows])
            for name in ("mean", "covariance", "low", "high")
        )
        mean = mean.clip(low, high)
        return Moments(tuple(columns), rows[0].n_rows, mean, covariance, low, high)

    return {key: build_moments(rows) for key, rows in rows_by_group.items()}
