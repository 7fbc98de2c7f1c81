"""Helpers for running vectorized text processing in Spark tasks, in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Shared = TypeVar("Shared")

# Intermediate arrays are many times larger than the text; this keeps them near the CPU cache size.
SLICE_BYTES = 1 << 19


def content(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing nulls with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that operators read."""
    return docs.select(F.col("doc_id").cast("long"), content().alias("text"))


def broadcast_object(spark: SparkSession, value: Shared) -> Callable[[], Shared]:
    """Broadcast an object of bounded size and return a getter for use inside tasks.

    Its class is serialized with it, so executors do not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> Shared:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_value


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each smaller than ``target_size`` excluding its first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    bounds = [0, *split_points.tolist(), len(sizes)] if len(sizes) else []
    return (slice(start, stop) for start, stop in pairwise(bounds))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        for rows in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[rows]


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array | list | dict],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``compute``, which returns one value per text in an array, as an Arrow UDF.

    For a struct type, ``compute`` may return a dict of field arrays. It never receives nulls.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow(values: pa.Array | list | dict) -> pa.Array:
        if isinstance(values, dict):
            fields = [pa.array(values[field.name], field.type) for field in arrow_type]
            return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
        return pa.array(values, arrow_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = slices_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays(
            [to_arrow([]), *(to_arrow(compute(texts[rows])) for rows in slices)]
        )

    udf = F.arrow_udf(process_batch, spark_type)
    return lambda text: udf(content(text))


def count_buckets(
    docs: DataFrame,
    get_buckets: Callable[[pa.Array], np.ndarray],
    n_buckets: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Count how often the texts map to each bucket of a fixed-size table.

    Each task pre-aggregates locally, so at most ``n_buckets`` rows are emitted per task or collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches, slice_bytes):
            np.add.at(counts, get_buckets(batch["text"]), 1)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets.astype(np.int32), "n": counts[buckets]})

    partial_counts = docs.select(content().alias("text")).mapInArrow(
        count_partition, "cell int, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(n_buckets, np.int64)
    table[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return table
