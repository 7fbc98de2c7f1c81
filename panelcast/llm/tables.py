"""Join, sampling and selection helpers that are robust to data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import select_id_and_text

N_SALTS = 4096
_HISTOGRAM_BINS = 4096


def salted_join(docs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup``, which has one row per join key, salting by ``doc_id`` to avoid skew.

    Lookup rows are replicated only for the salts their documents use, so a rare key costs one row.
    """
    salted = docs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(N_SALTS)))
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated.repartition(key, "salt"), [key, "salt"], "left").drop(
        "salt"
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, as ``doc_id``, ``text`` and boolean ``label``.

    Null ids and labels are ignored. Conflicting labels resolve to positive. If an id has multiple
    texts, the first in sort order is used.
    """
    typed = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean").alias("label")
    )
    matched = typed.dropna().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = (
        matched.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    joined = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    return joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the k-th largest value in a column of finite numbers, for 1 <= k <= row count.

    Avoids a global sort: each pass builds a histogram and narrows the range to the target bin.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bin_number = F.width_bucket(value, F.lit(low), F.lit(high), _HISTOGRAM_BINS)
        bins = df.filter(value.between(low, high)).groupBy(bin_number)
        histogram = bins.agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, n_rows, low, high in sorted(histogram, reverse=True):
            if k <= n_rows:
                break
            k -= n_rows
    return low
