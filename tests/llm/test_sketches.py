import pytest
from pyspark.sql import functions as F

from panelcast.llm.sketches import (
    containment,
    merge,
    jaccard_similarity,
    sketch,
    downsample_sketch,
    to_hex,
)
from panelcast.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, prose


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarity(spark, pairs, fraction):
    left = sketch("one", fraction)
    right = sketch("other", fraction)
    df = create_local_df(spark, pairs, "one string, other string")
    return df.select(
        containment(left, right), jaccard_similarity(left, right)
    ).collect()


def compute_exact_similarity(left, right):
    left, right = shingles(left), shingles(right)
    return len(left & right) / len(left), len(left & right) / len(left | right)


def test_unsampled_sketches_give_exact_similarity(spark):
    text = prose(1, 80)
    pairs = [(text, text[100:] + " a"), (text * 2, text)]
    pairs += [("A  b", "a\nB"), ("a b", "b a"), ("a", "")]
    assert estimate_similarity(spark, pairs, 1.0) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_containment_detects_excerpt_in_100x_longer_text(spark):
    book = prose(1, 100_000)
    excerpt = " ".join(book.split()[-1000:])
    pairs = [
        (excerpt, book),
        (f"{excerpt} {prose(2, 1000)}", book),
        (prose(2, 1000), book),
    ]
    estimates = estimate_similarity(spark, pairs, 1 / 8)
    assert [row[0] for row in estimates] == [1, pytest.approx(0.5, abs=0.1), 0]
    assert estimates[0][1] == pytest.approx(0.01, abs=0.003)


def test_merged_and_downsampled_sketches_match_full_text_sketches(spark):
    words = prose(1, 4000).split()
    parts = [" ".join(part) for part in (words[:2004], words[2000:], words)]
    df = create_local_df(spark, [parts], "head string, tail string, whole string")
    merged = merge(sketch("head"), sketch("tail"))
    row = df.select(
        merged, sketch("whole"), downsample_sketch(merged, 0.01), sketch("whole", 0.01)
    ).first()
    assert row[0] == row[1] and row[2] == row[3]
    assert len(row[1]) == pytest.approx(4000 / 8, rel=0.15) and max(row[1]) < 2**60


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = odd_docs.select("doc_id", to_hex(sketch("text", 1.0))).collect()
    expected = [(doc_id, 16 * len(shingles(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(
        (doc_id, len(hex_sketch)) for doc_id, hex_sketch in actual
    ) == sort_rows(expected)
    assert len({hex_sketch for doc_id, hex_sketch in actual if doc_id in (7, 8)}) == 1
    assert no_docs.select(sketch("text")).collect() == []


def test_empty_sketches_have_null_similarity_and_zero_fraction_raises(spark):
    assert estimate_similarity(spark, [(None, "")], 1.0) == [(None, None)]
    with pytest.raises(ValueError, match="fraction"):
        sketch(F.lit(""), 0)
