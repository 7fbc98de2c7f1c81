import math
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.packing import assemble_sequences, pack_documents, assign_chunks
from panelcast.llm.packing_plan import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from panelcast.llm.queries import packed_pieces
from panelcast.session import create_local_df
from panelcast.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows

LENGTHS = st.lists(st.integers(3, 30), max_size=10)


@cache
def fewest_bins(lengths, rooms=(), capacity=30):
    """Return the optimal bin count by brute force. ``rooms`` holds each open bin's free space."""
    if not lengths:
        return len(rooms)
    return min(
        fewest_bins(
            lengths[1:],
            tuple(sorted((*rooms[:i], free_space - lengths[0], *rooms[i + 1 :]))),
        )
        for i, free_space in enumerate((*rooms, capacity))
        if free_space >= lengths[0]
    )


def get_bin_loads(patterns):
    return sorted(
        sum(Counter(p.contents).elements()) for p in patterns for _ in range(p.n_bins)
    )


def count_packed_items(patterns):
    return sum(
        (Counter(p.contents) for p in patterns for _ in range(p.n_bins)), Counter()
    )


def split_document(doc_id, ids, capacity=2048):
    ids = np.array([*ids, 0], "<u4")
    chunks = np.split(ids, range((len(ids) - 1) % capacity + 1, len(ids), capacity))
    starts = accumulate(map(len, chunks), initial=0)
    return [
        (doc_id, n, next(starts), len(chunk), chunk.tobytes())
        for n, chunk in enumerate(chunks)
    ]


def assert_contiguous(assignments, capacity=2048):
    sorted_chunks = sorted(
        (row.sequence_id, row.offset, row.length) for row in assignments
    )
    for _, chunks in groupby(sorted_chunks, key=lambda chunk: chunk[0]):
        _, offsets, lengths = zip(*chunks)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity


@settings(max_examples=400, deadline=None, database=None)
@given(LENGTHS)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), 30)
    assert count_packed_items(fixed) + remaining == Counter(lengths)
    assert max(get_bin_loads(fixed), default=0) <= 30
    optimum = fewest_bins(tuple(sorted(lengths, reverse=True)))
    assert (
        len(get_bin_loads(fixed))
        + fewest_bins(tuple(sorted(remaining.elements(), reverse=True)))
        == optimum
    )


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        {99: 5, 94: 2, 6: 2, 50: 1, 30: 1, 19: 1, 18: 6}, 100
    )
    assert fixed[:3] == [({99: 1}, 5), ({94: 1, 6: 1}, 2), ({50: 1, 30: 1, 19: 1}, 1)]
    assert remaining == {18: 6}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_best_fit_on_counts_matches_per_item_reference(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(Counter(lengths), 30)) == sorted(loads)


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    counts = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    patterns = plan_bins(counts, 2048)
    lower_bound = sum(length * n for length, n in counts.items()) / 2048
    assert len(patterns) < 3 * 2048
    assert (
        lower_bound <= sum(pattern.n_bins for pattern in patterns) < 1.001 * lower_bound
    )


@pytest.mark.parametrize("length", [0, 31, None])
def test_rejects_invalid_item_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 30"):
        plan_bins({length: 1}, 30)


def test_assignment_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rows = [(n // 2, 0, [3, 3, 4, 7][n % 4], "r", "s", "o") for n in range(400)]
    schema = (
        "doc_id long, piece int, length long, rank string, shard string, offset string"
    )
    chunks_df = create_local_df(spark, rows, schema)
    assignments = sorted(assign_chunks(chunks_df, 10).collect())
    assert assignments == sorted(assign_chunks(chunks_df.repartition(5), 10).collect())
    assert [row[:5] for row in assignments] == sorted(row[:5] for row in rows)
    assert_contiguous(assignments, 10)


def test_edge_case_rows_round_trip_through_packing(odd_docs, tokenizer, library_ids):
    packed_df = pack_documents(odd_docs, tokenizer)
    assignments = packed_df.collect()
    expected = [
        chunk
        for doc_id, text in EDGE_CASE_ROWS
        for chunk in split_document(doc_id, library_ids(text))
    ]
    assert sort_rows(row[:5] for row in assignments) == sort_rows(expected)
    assert_contiguous(assignments)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in assignments
    )


def test_empty_input(no_docs, tokenizer):
    assert assemble_sequences(pack_documents(no_docs, tokenizer)).collect() == []


def test_query_packs_all_tokens_within_one_percent_of_lower_bound(
    spark, medium_dir, library_ids
):
    assignments = packed_pieces(spark, medium_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in read_table(spark, medium_dir, "documents").collect()
        for chunk in split_document(row.doc_id, library_ids(row.text))
    ]
    assert sorted(row[:5] for row in assignments) == sorted(expected)
    assert_contiguous(assignments)
    lower_bound = math.ceil(sum(row.length for row in assignments) / 2048)
    assert len({row.sequence_id for row in assignments}) <= 1.01 * lower_bound
