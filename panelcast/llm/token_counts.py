"""Token counts cached by content digest, so each text is encoded only once per tokenizer.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. It is append-only and each row is valid independently, so interrupted or
concurrent runs leave it usable.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import content, make_text_udf
from panelcast.llm.tables import salted_join
from panelcast.llm.tokenizer import ENCODING_SLICE_BYTES, Tokenizer
from panelcast.storage import materialize, staged
from panelcast.storage.files import get_filesystem_and_path


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, caching any new counts.

    Text is normalized before it is hashed, measured and encoded. By default this only replaces
    nulls with empty strings and repairs invalid UTF-8, since other changes could alter counts. Pass
    ``normalize`` to share a cache entry between, for example, texts with different line endings.

    Null and empty texts have 0 tokens. Duplicate rows and null ids are preserved. Texts are
    shuffled at most once, and only cache misses are shuffled if Spark can broadcast their digests.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer_digest={tokenizer.digest}"
    text = content(normalize(content())) if normalize else content()
    digest = F.unhex(F.sha2("text", 256)).alias("content_digest")
    texts = docs.select("doc_id", text.alias("text")).select("*", digest)
    sizes = texts.select(
        "doc_id", "content_digest", F.octet_length("text").alias("n_bytes")
    )
    digests = materialize(sizes, "digests")

    # Pick one representative document per uncached text. Including its id hash in the join key
    # spreads duplicate texts across partitions.
    id_hash = F.xxhash64("doc_id")
    keys = ["content_digest", "holder"]
    distinct = digests.groupBy("content_digest").agg(F.min(id_hash).alias("holder"))
    uncached = distinct.join(
        _read_cached_counts(spark, cache_path), "content_digest", "left_anti"
    )
    with staged(uncached, "cache-misses") as misses:
        if not misses.isEmpty():
            to_encode = texts.withColumn("holder", id_hash).join(
                misses, keys, "left_semi"
            )
            count_udf = make_text_udf(
                lambda texts: pc.list_value_length(tokenizer.encode(texts)),
                "long",
                ENCODING_SLICE_BYTES,
            )
            new_counts = to_encode.dropDuplicates(keys).select(
                keys[0], count_udf("text").alias("n_tokens")
            )
            new_counts.write.mode("append").parquet(cache_path)

    counts = salted_join(
        digests, _read_cached_counts(spark, cache_path), "content_digest"
    )
    return counts.select("doc_id", F.col("n_bytes").cast("long"), "n_tokens")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    fs, fs_path = get_filesystem_and_path(spark, cache_path)
    fs.mkdirs(fs_path)
    cached = spark.read.schema("content_digest binary, n_tokens long").parquet(
        cache_path
    )
    return cached.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
