"""Data selection by importance resampling against a target corpus (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weight.

Texts are scanned once to count n-grams and once to compute weights, and are never shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import ASCII_WHITE_SPACE, chain, mix64, token_hashes
from panelcast.llm.batches import (
    content,
    count_buckets,
    make_text_udf,
    broadcast_object,
)
from panelcast.llm.tables import kth_largest
from panelcast.session import map_concurrently
from panelcast.storage import materialize

N_BUCKETS = 1 << 16

# Tokens are runs of alphanumeric characters (1) or punctuation (2). Case is preserved because
# all-caps text is a useful quality signal.
_BYTE_KINDS = np.ones(256, np.uint8)
_BYTE_KINDS[list(string.punctuation.encode())] = 2
_BYTE_KINDS[list(ASCII_WHITE_SPACE)] = 0


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray


def fit_importance(
    target: DataFrame,
    raw: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 1.0,
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of all ``target`` and ``raw`` texts.

    The target model is smoothed towards the raw model by ``smoothing`` n-grams per bucket, so
    low-count buckets have a ratio near 1. If there is no target text, every ratio is 1.
    """

    def count_ngrams(docs: DataFrame) -> np.ndarray:
        return count_buckets(
            docs, lambda texts: _hash_ngrams(texts, n_buckets)[0].ravel(), n_buckets
        )

    target_counts, raw_counts = map_concurrently(
        raw.sparkSession, count_ngrams, [target, raw]
    )
    expected_counts = target_counts.sum() * raw_counts / max(raw_counts.sum(), 1)
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 42
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sampling_key`` and ``selected`` for each row.

    Selects the ``k`` rows with the highest keys, or all rows if there are fewer. Noise is derived
    from the seed, id and text, so the sample is deterministic across reruns and task retries.
    Duplicate rows therefore tie, and all rows tied at the threshold are selected. Null or empty
    text has log weight 0, and null ids are treated like any other id.
    """
    log_ratios = broadcast_object(docs.sparkSession, model.log_ratios)

    def compute_log_weights(texts: pa.Array) -> np.ndarray:
        buckets, offsets = _hash_ngrams(texts, len(log_ratios()))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return np.bincount(
            text_indices, log_ratios()[buckets].sum(0), len(texts)
        ).astype(float)

    row_hash = F.xxhash64(F.lit(seed), "doc_id", content())
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    log_weight = make_text_udf(compute_log_weights, "double")("text").alias(
        "log_weight"
    )
    weighted_df = docs.select(
        "doc_id", log_weight, (-F.log(-F.log(uniform))).alias("noise")
    )
    key = (F.col("log_weight") + F.col("noise")).alias("sampling_key")
    keyed_df = materialize(
        weighted_df.select("doc_id", "log_weight", key), "sampling-keys"
    )

    k = min(k, keyed_df.count())
    threshold = kth_largest(keyed_df, "sampling_key", k) if k > 0 else float("inf")
    return keyed_df.withColumn("selected", F.col("sampling_key") >= threshold)


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each token and the bigram ending at it, plus per-text token offsets.

    All bigrams of two identical tokens share one bucket, so repetition is detected for any word.
    """
    tokens, offsets = token_hashes(texts, _BYTE_KINDS)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[offsets[offsets < len(tokens)]] = 0
    bigrams = mix64(chain(prev_tokens, tokens)) * (prev_tokens != tokens)
    return ((np.stack([tokens, bigrams]) >> 32) * n_buckets >> 32).view(
        np.int64
    ), offsets
