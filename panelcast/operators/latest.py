"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``order_by`` columns.

    Spark applies the rank limit before and after the shuffle, so each task emits at most one row
    per key and hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(column) for column in order_by))
    ranked = df.withColumn("_recency", F.row_number().over(window))
    return ranked.filter(F.col("_recency") == 1).drop("_recency")
