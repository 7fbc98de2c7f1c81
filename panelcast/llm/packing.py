"""Sequence packing for tokenized documents, minimizing sequence count without unnecessary splits.

Spark counts chunks by length, :mod:`.packing_plan` bin-packs the global histogram, and Spark then
ranks the chunks of each length and joins them to their slots. The result is therefore independent
of partitioning, and at most ``capacity`` counts are collected to the driver.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import select_id_and_text, slice_batches
from panelcast.llm.packing_plan import Pattern, plan_bins
from panelcast.llm.tokenizer import ENCODING_SLICE_BYTES, Tokenizer
from panelcast.session import create_local_df
from panelcast.storage import materialize

CAPACITY = 2048
# Minimum shard count and approximate maximum rows per shard when ranking chunks of one length.
MIN_SHARDS, SHARD_ROWS = 256, 10_000

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, n_slots long, each long, first_sequence long, base long"


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack them with :func:`assign_chunks`."""
    return assign_chunks(chunk_documents(docs, tokenizer, capacity, end_id), capacity)


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than
    ``capacity`` are split; the first chunk may be shorter and the rest are full. Null or empty text
    yields only ``end_id``. Duplicate rows and null ids are preserved.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            chunks = []
            for doc_id, encoded in zip(
                batch["doc_id"].tolist(), tokenizer.encode(batch["text"])
            ):
                ids = np.append(encoded.values.to_numpy(), np.uint32(end_id)).astype(
                    "<u4"
                )
                ends = reversed(range(len(ids), 0, -capacity))
                for index, (start, end) in enumerate(pairwise([0, *ends])):
                    chunks.append(
                        (doc_id, index, start, end - start, ids[start:end].tobytes())
                    )
            columns = list(map(pa.array, zip(*chunks), types))
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def assign_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and each sequence's chunks are contiguous from offset 0. Other columns
    pass through one shuffle and break ties between chunks of equal length. Existing assignments
    are overwritten. Duplicate rows each get their own slot, and empty input yields empty output.
    """
    chunks_df = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    # plan_bins rejects any length above the capacity, so those can share one histogram bucket.
    clamped_length = F.greatest(F.lit(0), F.least("length", F.lit(capacity + 1)))
    counts = dict(chunks_df.groupBy(clamped_length).count().collect())
    slots = create_local_df(
        chunks.sparkSession, _generate_slots(plan_bins(counts, capacity)), _SLOT_SCHEMA
    )

    n_shards = max(MIN_SHARDS, math.ceil(max(counts.values(), default=0) / SHARD_ROWS))
    slot_index = F.col("rank") - F.col("first_rank")
    joined_df = _rank_by_length(chunks_df, n_shards).join(F.broadcast(slots), "length")
    return joined_df.filter((slot_index >= 0) & (slot_index < F.col("n_slots"))).select(
        "row.*",
        (F.col("first_sequence") + F.floor(slot_index / F.col("each"))).alias(
            "sequence_id"
        ),
        (F.col("base") + slot_index % F.col("each") * F.col("length")).alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_by_length(chunks: DataFrame, n_shards: int) -> DataFrame:
    """Rank the chunks of each length from 0, sharding to avoid skew on common lengths."""
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    sizes = chunks.groupBy("length", shard).count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    offsets = sizes.select(
        "length", "shard", (running_total - F.col("count")).alias("first")
    )

    tie_break = F.xxhash64(F.struct("*")).alias("tie_break")
    rows = chunks.select("length", shard, tie_break, F.struct("*").alias("row"))
    row_num = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("tie_break")
    )
    ranked = rows.join(offsets, ["length", "shard"]).withColumn(
        "rank", F.col("first") + row_num - 1
    )
    return ranked.select("length", "rank", "row")


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per pattern and length, with the range of chunk ranks assigned to it."""
    n_assigned: Counter[int] = Counter()
    first_sequence = 0
    for contents, n_bins in patterns:
        base_offset = 0
        for length, per_bin in contents.items():
            yield length, n_assigned[
                length
            ], per_bin * n_bins, per_bin, first_sequence, base_offset
            n_assigned[length] += per_bin * n_bins
            base_offset += per_bin * length
        first_sequence += n_bins
