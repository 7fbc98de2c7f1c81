"""Detect benchmark passages in training documents, including edited or excerpted ones.

The benchmark is the query set. It is indexed in size-bounded blocks, and each block is broadcast
and matched map-side against all documents. See :mod:`.qgrams` for the search algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelcast.llm.batches import content, make_text_udf, broadcast_object
from panelcast.llm.qgrams import MatchSettings, PassageIndex
from panelcast.storage import materialize

BLOCK_CHARACTERS = 2_000_000

_LEAK_SCHEMA = "struct<item_id: long, start: long, end: long, edits: int>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every row, given a benchmark of ``item_id`` and ``text``.

    ``leaks`` is an ascending array of ``item_id``, ``start``, ``end`` and ``edits`` structs. Offsets
    are in document code points, with ``end`` exclusive. The array is empty for clean, null or empty
    text and for an empty benchmark. Null and empty items never match, duplicate items count once,
    and distinct items with identical text are all reported. Each row is evaluated on its own text,
    even if its id is null or duplicated.
    """
    hits = _hits(docs, benchmark, settings, block_characters)
    row_leaks = hits.groupBy("row_key").agg(
        F.array_sort(F.collect_list("leak")).alias("leaks")
    )
    joined = docs.select("doc_id", _row_key().alias("row_key")).join(
        row_leaks, "row_key", "left"
    )
    return joined.select("doc_id", F.coalesce("leaks", F.array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, preserving all columns."""
    contaminated_keys = _hits(docs, benchmark, settings, block_characters).select(
        "row_key"
    )
    keyed_docs = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def _row_key() -> Column:
    return F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64(content()).alias("text")
    )


def _hits(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings,
    block_characters: int,
) -> DataFrame:
    """Return ``row_key`` and ``leak``, materialized so Spark can pick a join strategy by size."""

    def scan_docs(items: list[Row]) -> DataFrame:
        index = PassageIndex([item.text for item in items], settings)
        get_broadcast = broadcast_object(
            docs.sparkSession, (index, [item.item_id for item in items])
        )

        def search(texts: pa.Array) -> list[list[tuple]]:
            index, item_ids = get_broadcast()
            results = index.search(texts.to_pylist())
            return [
                [(item_ids[passage], *span) for passage, *span in hits]
                for hits in results
            ]

        leaks = make_text_udf(search, f"array<{_LEAK_SCHEMA}>")("text")
        return docs.select(_row_key().alias("row_key"), F.explode(leaks).alias("leak"))

    all_hits = reduce(
        DataFrame.union, map(scan_docs, _blocks(benchmark, block_characters))
    )
    return materialize(all_hits.distinct(), "leaks")


def _blocks(benchmark: DataFrame, block_characters: int) -> Iterator[list[Row]]:
    """Yield benchmark items in blocks. Only a single-item block can exceed the size limit."""
    items = benchmark.select(F.col("item_id").cast("long"), content().alias("text"))
    block, size = [], 0
    for item in items.toLocalIterator(prefetchPartitions=True):
        if block and size + len(item.text) > block_characters:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield block
