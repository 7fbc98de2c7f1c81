"""Connected components: in-task union-find for small graphs, distributed for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.storage import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its smallest reachable node, given ``node``/``target`` edges.

    Roots themselves are omitted. In each iteration, every node picks its smallest neighbour as its
    parent, shortcuts to its grandparent and moves its other edges to the parent (Liu and Tarjan,
    2019). Path lengths halve each time, and the edge count never grows. High-degree nodes only go
    through partial aggregation or joins that Spark can split to handle skew. Each iteration is
    checkpointed to the shared directory, so losing an executor recomputes only part of one.
    """
    edges = _orient_edges(edges, F.col("node"), F.col("target"), F.lit(True))
    previous_scratch = None
    while True:
        scratch = Scratch(edges.sparkSession, "components")
        edges = scratch.keep(edges)
        if previous_scratch:
            previous_scratch.discard()
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("target").alias("root"))
        edges = _shortcut_edges(edges)
        previous_scratch = scratch


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
    joined = edges.join(parents, "node").join(
        parents.toDF("target", "beyond"), "target", "left"
    )
    is_parent_edge = F.col("target") == F.col("parent")
    return _orient_edges(
        joined,
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
        F.coalesce("beyond", "target"),
        ~is_parent_edge | F.col("beyond").isNotNull(),
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping duplicates and self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return edges.groupBy("node", "target").agg(F.max("moved").alias("moved"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each item to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
