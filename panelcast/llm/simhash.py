"""SimHash near-duplicate detection, using pivot distance tables to prune candidate pairs.

By the triangle inequality, if two fingerprints are within Hamming distance ``r``, their distances
to any pivot differ by at most ``r``. Each fingerprint's distances to fixed pivots are precomputed.
Pairs that differ by more than ``r`` on any pivot are pruned, and the rest are verified exactly.

A single distance table would still require an all-pairs comparison, so Spark first assigns the
fingerprints to buckets of bounded size (the ``cell`` column). No match is lost: if the bits are
split into ``r + 1`` blocks, matching fingerprints agree on at least one block. Buckets that are
oversized, due to corpus size or many near-duplicates, are split recursively on their varying bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.arrays import mix64
from panelcast.llm.batches import content, make_text_udf
from panelcast.llm.components import connected_components, union_sets
from panelcast.llm.tables import salted_join
from panelcast.storage import materialize, staged

_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. Only the first two fields affect the result.

    Attributes:
        max_distance: Maximum Hamming distance between matching fingerprints.
        n_pivots: Number of pivots in the distance table; each prunes about 40% of unrelated pairs.
        cell_size: Maximum number of fingerprints per bucket.
    """

    shingle_words: int = 4
    max_distance: int = 4
    n_pivots: int = 16
    cell_size: int = 2048

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_pivots) < 1 or self.max_distance < 0:
            raise ValueError(f"settings must be positive: {self}")
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                "cell_size must be at least 2 ** max_distance, or cells cannot shrink"
            )


def fingerprint(
    text: Column | str, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over XXH64 hashes of word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle. Null text or text without words has fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).view("<i8").item()

    def hash_batch(texts: pa.Array) -> list[int]:
        return [hash_text(text) for text in texts.cast(pa.binary()).to_pylist()]

    return make_text_udf(hash_batch, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id).

    Returns one row per input row, including duplicates. Null and empty texts have fingerprint 0
    and are matched normally. Matching uses only the text, even for null or duplicate ids; a group
    with only null ids has a null ``component_id``. Other columns are ignored, and empty input
    yields empty output.
    """
    fingerprints = _materialize_fingerprints(
        docs, F.col("doc_id").cast("long"), settings
    )
    return group_fingerprints(fingerprints, settings)


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``."""
    nodes = materialize(
        _cluster_fingerprints(fingerprints, "doc_id", settings), "linked-fingerprints"
    )
    component_ids = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = salted_join(nodes, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    grouped = salted_join(
        fingerprints.select("doc_id", "fingerprint"), groups, "fingerprint"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Ties within a group are broken by a hash of the text. Rows with the same id in other groups
    are unaffected. Rows with a null id are always kept and are excluded from matching.
    """
    key = F.struct("doc_id", F.xxhash64(content()).alias("digest")).alias("key")
    with_id = docs.filter(F.col("doc_id").isNotNull())
    nodes = _cluster_fingerprints(
        _materialize_fingerprints(with_id, key, settings), "key", settings
    )
    canonical_keys = nodes.groupBy("root").agg(F.min("key").alias("key"))

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
    keyed = with_id.select(key, F.struct("*").alias("row"))
    deduplicated = keyed.withColumn("place", row_number).filter(F.col("place") == 1)
    # Use a sort-merge join: the keys grow with the corpus, and the window already sorted the rows.
    canonical = deduplicated.join(
        canonical_keys.hint("merge"), "key", "left_semi"
    ).select("row.*")
    return canonical.union(docs.filter(F.col("doc_id").isNull()))


def _materialize_fingerprints(
    docs: DataFrame, id_col: Column, settings: SimHashSettings
) -> DataFrame:
    simhash = fingerprint("text", settings.shingle_words).alias("fingerprint")
    return materialize(docs.select(id_col, simhash), "fingerprints")


def _cluster_fingerprints(
    fingerprints: DataFrame, id_col: str, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id_col`` and component ``root``."""
    # Collapse identical fingerprints into one node so duplicates add no search cost.
    deduplicated = fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias(id_col))
    nodes = materialize(deduplicated, "distinct-fingerprints")
    with ExitStack() as stack:
        roots = connected_components(
            _find_edges(_assign_buckets(nodes, settings, stack), settings)
        )
    joined = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_buckets(
    nodes: DataFrame, settings: SimHashSettings, stack: ExitStack
) -> DataFrame:
    """Replicate fingerprints into buckets of bounded size so every matching pair shares one."""
    n_blocks = settings.max_distance + 1
    simhash = F.col("fingerprint")

    def split_buckets(buckets: DataFrame, masks: Column) -> DataFrame:
        exploded = buckets.select("cell", simhash, F.explode(masks).alias("mask"))
        bucket_id = F.xxhash64("cell", "mask", simhash.bitwiseAND(F.col("mask")))
        return exploded.select(bucket_id.alias("cell"), simhash)

    split_udf = F.arrow_udf(
        lambda masks: _split_masks(masks.to_numpy(), n_blocks), "array<long>"
    )
    initial_masks = F.array(
        *map(F.lit, _split_masks(np.int64([-1]), n_blocks)[0].as_py())
    )
    buckets, finished = (
        split_buckets(nodes.withColumn("cell", F.lit(0)), initial_masks),
        [],
    )
    while True:
        varying_bits = F.bit_or(simhash).bitwiseXOR(F.bit_and(simhash)).alias("varying")
        sizes = buckets.groupBy("cell").agg(F.count("*").alias("size"), varying_bits)
        oversized = sizes.filter(F.col("size") > settings.cell_size)
        oversized = stack.enter_context(staged(oversized, "crowded-cells"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, buckets)
        finished.append(buckets.join(oversized, "cell", "left_anti"))
        masks = oversized.select("cell", split_udf("varying").alias("masks"))
        sub_buckets = split_buckets(buckets.join(masks, "cell"), F.col("masks"))
        buckets = stack.enter_context(staged(sub_buckets, "cells"))


def _split_masks(masks: np.ndarray, n_blocks: int) -> pa.Array:
    """Distribute each mask's set bits round-robin across ``n_blocks`` masks."""
    blocks = np.zeros((len(masks), n_blocks), np.int64)
    for i in range(64):
        lowest_bit = masks & -masks
        blocks[:, i % n_blocks] |= lowest_bit
        masks = masks ^ lowest_bit
    return pa.ListArray.from_arrays(
        np.arange(0, blocks.size + 1, n_blocks), blocks.ravel()
    )


def _find_edges(buckets: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return spanning edges that connect the matches in each bucket, at most one edge per row."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
            # Buffer the last bucket because it may continue in the next batch.
            complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
            yield _spanning_edges(*complete, settings)
        yield _spanning_edges(*pending, settings)

    partitioned = buckets.select("cell", "fingerprint").repartition("cell")
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        search_partition, "node long, target long"
    )


def _spanning_edges(
    buckets: np.ndarray, hashes: np.ndarray, settings: SimHashSettings
) -> pa.RecordBatch:
    radius = settings.max_distance
    hashes = hashes.view(np.uint64)
    pivots = mix64(np.arange(1, settings.n_pivots + 1, dtype=np.uint64))
    distances = np.bitwise_count(hashes[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((distances[:, 0], buckets))
    buckets = buckets[order]
    hashes = hashes[order]
    distances = distances[order]
    nodes, node_idx = np.unique(hashes.view(np.int64), return_inverse=True)

    # Rows are sorted by bucket and first-pivot distance, so a row's candidates directly follow it.
    sort_key = 256 * np.unique(buckets, return_inverse=True)[1] + distances[:, 0]
    left = np.arange(len(buckets))
    roots = np.arange(len(nodes))
    run_length = np.searchsorted(sort_key, sort_key + radius, side="right") - left
    for step in range(1, run_length.max(initial=0)):
        left = left[run_length[left] > step]
        candidates = left[
            np.abs(distances[left] - distances[left + step]).max(1) <= radius
        ]
        matches = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + step]) <= radius
        ]
        union_sets(roots, node_idx[matches], node_idx[matches + step])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes[non_roots], "target": nodes[roots[non_roots]]}
    )
