"""Seeded sampling for random forests: bootstrap rows per tree and candidate features per node.

A seed produces the same draws as in MLlib's ``RandomForestRegressor``, so both fit the same model.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.serializers import NoOpSerializer
from pyspark.sql import SparkSession

_DRAWS_PER_BATCH = 50_000
# In Java's serialisation format, an array's length and elements follow this marker.
_END_OF_JAVA_CLASS = b"xp"


def bootstrap_counts(
    spark: SparkSession, n_partitions: int, n_rows: int, n_trees: int, seed: int
) -> RDD[np.ndarray]:
    """Return a tree-by-row matrix of bootstrap counts per partition, for at least ``n_rows`` rows."""
    rows_per_batch = math.ceil(_DRAWS_PER_BATCH / n_trees)
    batch_size = rows_per_batch * n_trees
    n_batches = math.ceil(n_rows / rows_per_batch)

    def decode_counts(batch: bytes) -> np.ndarray:
        _, _, payload = batch.partition(_END_OF_JAVA_CLASS + batch_size.to_bytes(4))
        return (
            np.frombuffer(payload, ">i4", batch_size)
            .astype(np.uint8)
            .reshape(-1, n_trees)
            .T.copy()
        )

    def concat_batches(batches: Iterable[bytes]) -> Iterator[np.ndarray]:
        yield np.hstack([decode_counts(batch) for batch in batches])

    return _draw_poisson_batches(
        spark, n_partitions, n_batches, batch_size, seed
    ).mapPartitions(concat_batches)


def candidate_features(
    seed: int, draws: range, n_features: int, n_candidates: int
) -> np.ndarray:
    """Reservoir-sample ``n_candidates`` features for each draw index in the seed's sequence."""
    state = _hash_seeds(_node_seeds(seed, draws.stop)[draws.start :])

    def next_bits(n_bits: int) -> np.ndarray:
        state[:] ^= state << 21
        state[:] ^= state >> 35
        state[:] ^= state << 4
        return state % 2**n_bits

    reservoir = np.tile(np.arange(n_candidates), (len(draws), 1))
    for feature in range(n_candidates, n_features):
        slots = (
            (next_bits(26) << 27 | next_bits(27)) / 2**53 * (feature + 1)
        ).astype(int)
        reservoir[slots < n_candidates, slots[slots < n_candidates]] = feature
    return reservoir


def tree_sampling_order(tree_ids: Collection[int]) -> list[int]:
    """Return tree IDs in the hash trie order used to queue their new nodes for feature sampling."""

    def traverse_trie(hash_by_tree: dict[int, int]) -> list[int]:
        buckets: list[dict[int, int]] = [{} for _ in range(32)]
        for tree, hash_code in hash_by_tree.items():
            buckets[hash_code % 32][tree] = hash_code // 32
        singletons = [tree for bucket in buckets if len(bucket) == 1 for tree in bucket]
        return singletons + [
            tree
            for bucket in buckets
            if len(bucket) > 1
            for tree in traverse_trie(bucket)
        ]

    if len(tree_ids) <= 4:
        return sorted(tree_ids, key=lambda tree: (tree % 16, tree))
    hashes = np.array(list(tree_ids), np.uint32)
    hashes += ~(hashes << 9)
    hashes ^= hashes >> 14
    hashes += hashes << 4
    return traverse_trie(dict(zip(tree_ids, (hashes ^ hashes >> 10).tolist())))


def _draw_poisson_batches(
    spark: SparkSession, n_partitions: int, n_batches: int, batch_size: int, seed: int
) -> RDD[bytes]:
    """Generate serialised batches of Poisson draws with MLlib's bagging, which has no public API."""
    package = spark._jvm.org.apache.spark
    bagging = package.ml.tree.impl.BaggedPoint
    encoders = package.sql.Encoders
    default_weight_fn = getattr(bagging, "convertToBaggedRDD$default$5")()
    batches_rdd = spark._jsc.sc().range(0, n_partitions * n_batches, 1, n_partitions)
    bagged_rdd = bagging.convertToBaggedRDD(
        batches_rdd, 1.0, batch_size, True, default_weight_fn, seed
    )
    encoder = encoders.javaSerialization(bagged_rdd.elementClassTag())
    java_df = spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF()
    bytes_rdd = getattr(java_df, "as")(encoders.BINARY()).javaRDD()
    return RDD(bytes_rdd, spark.sparkContext, NoOpSerializer())


def _node_seeds(seed: int, count: int) -> np.ndarray:
    """Return the first ``count`` longs from Java's linear congruential generator."""
    multiplier, increment = 0x5DEECE66D, 11
    powers = np.cumprod(np.full(2 * count, multiplier, np.uint64))
    states = (
        powers * ((seed ^ multiplier) % 2**48)
        + (powers.cumsum() - powers + 1) * increment
    )
    words = (states >> 16).astype(np.int32).astype(np.int64)
    return (words[::2] << 32) + words[1::2]


def _hash_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive each seed's initial xorshift state from two chained MurmurHash3 words."""

    def murmur(state: np.ndarray | int) -> np.ndarray:
        for word in seeds.astype(">i8").view("<u4").reshape(-1, 2).T * 0xCC9E2D51:
            state = state ^ (word << 15 | word >> 17) * 0x1B873593
            state = (state << 13 | state >> 19) * 5 + 0xE6546B64
        state ^= seeds.itemsize
        state = (state ^ state >> 16) * 0x85EBCA6B
        state = (state ^ state >> 13) * 0xC2B2AE35
        return state ^ state >> 16

    low_bits = murmur(0x3C074A61)
    return murmur(low_bits).astype(np.uint64) << 32 | low_bits
