import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from panelcast.llm.queries import simhash_groups
from panelcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from panelcast.session import create_local_df
from panelcast.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.sessions import configured


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_brute_force(hashes, max_distance=4):
    groups = {}
    for root in sorted(hashes):
        stack = [root]
        while stack:
            if (i := stack.pop()) not in groups:
                groups[i] = root
                stack += [
                    j
                    for j in hashes
                    if (hashes[j] ^ hashes[i]).bit_count() <= max_distance
                ]
    return groups


def test_query_matches_brute_force_clustering(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    groups = cluster_by_brute_force(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted(simhash_groups(spark, medium_dir).collect()) == sorted(expected)


def test_splitting_oversized_cells_preserves_connected_components(spark):
    rng = random.Random(3)

    def flip_bits(bits, n_flips, positions):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, n_flips))

    values = [
        flip_bits(2**64 - 1, rng.randint(3, 8), range(0, 64, 2)) for _ in range(400)
    ]
    for _ in range(150):
        values += [
            base := rng.getrandbits(64),
            flip_bits(base, rng.choice([4, 5]), range(64)),
        ]
    hashes = dict(enumerate(values + values[:50]))
    signed_rows = zip(hashes, np.array(list(hashes.values()), np.uint64).view(np.int64))
    df = create_local_df(spark, signed_rows, "doc_id long, fingerprint long")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = group_fingerprints(df, SimHashSettings(cell_size=40)).collect()
    assert {row.doc_id: row.component_id for row in actual} == cluster_by_brute_force(
        hashes
    )


def test_edge_case_rows_match_reference(odd_docs):
    groups = cluster_by_brute_force(
        {i: reference_simhash(t) for i, t in EDGE_CASE_ROWS if i is not None}
    )
    expected = [
        (i, reference_simhash(t), groups.get(i if t else 1)) for i, t in EDGE_CASE_ROWS
    ]
    actual = near_duplicate_groups(odd_docs).collect()
    assert sort_rows(
        (i, bits % 2**64, group) for i, bits, group in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_ids(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected_ids = [1, 4, 5, 6, 7, None, None, -(2**63), 2**63 - 1]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_long_texts_differing_by_one_word_are_near_duplicates(spark):
    text = prose(1, 3000)
    docs = documents(
        spark, [(3, text), (2, f"{text} more".upper()), (1, f"{text} more")]
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [1, 2]


def test_duplicate_ids_do_not_merge_or_drop_unrelated_texts(spark):
    a, b, c, d = (prose(seed, 40) for seed in range(4))
    rows = [(3, a), (7, a), (7, b), (9, b), (11, c), (11, f" {c}"), (11, d)]
    docs = documents(spark, rows)
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(groups) == [(3, 3), (7, 3), (7, 7), (9, 7), *[(11, 11)] * 3]
    deduped = [
        (doc_id, text.strip()) for doc_id, text in drop_near_duplicates(docs).collect()
    ]
    assert sorted(deduped) == sorted([(3, a), (7, b), (11, c), (11, d)])


def test_row_with_null_id_connects_its_neighbours(spark):
    rows = [(1, 0x00), (None, 0x0F), (2, 0xFF)]
    df = create_local_df(spark, rows, "doc_id long, fingerprint long")
    assert [row.component_id for row in group_fingerprints(df).collect()] == [1, 1, 1]


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_rejects_cell_size_too_small_for_max_distance():
    with pytest.raises(ValueError, match="cannot shrink"):
        SimHashSettings(max_distance=4, cell_size=8)
