"""Document fingerprinting with FracMinHash (threshold-scaled) sketches.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Its size scales
with the text, and a given shingle is sampled either in every text that contains it or in none.
Sketches can therefore be merged by union and, unlike fixed-size sketches, can estimate the
containment of a short text in a very long one.

These are deterministic column functions: they add no rows or columns themselves, and equal inputs,
including duplicate rows, always produce equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.arrays import ASCII_WHITE_SPACE, chain, mix64, token_hashes
from panelcast.llm.batches import make_text_udf

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8

_BYTE_KINDS = np.ones(256, np.uint8)
_BYTE_KINDS[list(ASCII_WHITE_SPACE)] = 0


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct 63-bit shingle hashes in the lowest ``fraction`` of the range.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or empty text yields an empty sketch, as may very short text.
    """
    threshold = _max_hash(fraction)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words, offsets = token_hashes(pc.ascii_lower(texts), _BYTE_KINDS)
        # Zero-pad short texts to the length of one shingle.
        n_words = np.diff(offsets)
        padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        ends = np.cumsum(n_words + padding)

        hashes = np.zeros(max(len(words) - shingle_words + 1, 0), np.uint64)
        for offset in range(shingle_words):
            hashes = chain(hashes, words[offset : offset + len(hashes)])
        hashes = (mix64(hashes) >> 1).view(np.int64)
        starts = np.flatnonzero(hashes <= threshold)
        text_idx = np.searchsorted(ends, starts, side="right")
        in_bounds = starts + shingle_words <= ends[text_idx]
        return _sorted_sets(text_idx[in_bounds], hashes[starts[in_bounds]], len(texts))

    return make_text_udf(sketch_batch, "array<long>")(text)


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into their sorted union."""
    return F.sort_array(F.array_union(left, right))


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` to compare it with sketches at that scale."""
    return F.filter(hashes, lambda value: value <= _max_hash(fraction))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; null if both sketches are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    digits = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _max_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    return int(fraction * 2**63) - 1


def _sorted_sets(set_ids: np.ndarray, values: np.ndarray, n_sets: int) -> pa.ListArray:
    order = np.lexsort((values, set_ids))
    set_ids, values = set_ids[order], values[order]
    is_first = (np.diff(set_ids, prepend=-1) != 0) | (np.diff(values, prepend=-1) != 0)
    offsets = np.searchsorted(set_ids[is_first], np.arange(n_sets + 1))
    return pa.ListArray.from_arrays(offsets, values[is_first])
