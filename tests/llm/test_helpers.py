import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.arrays import fold, token_hashes
from panelcast.llm.batches import slices_by_size
from panelcast.llm.components import connected_components, union_sets
from panelcast.llm.tables import kth_largest, labelled_sample
from panelcast.session import create_local_df
from tests.llm.corpus import documents

TEXTS = st.lists(st.text("ab é🎁,\x00", max_size=40), min_size=1, max_size=6)


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_all_items_with_bounded_size(sizes, target_size):
    batches = [
        sizes[bounds] for bounds in slices_by_size(np.array(sizes, int), target_size)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[1:]) < target_size for batch in batches)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    byte_classes = (np.arange(256) != ord(" ")).astype(np.uint8)
    hashes, offsets = token_hashes(pa.array(["skipped", *texts])[1:], byte_classes)
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_fold_normalizes_spaces_around_words(texts):
    normalized = fold(
        texts, lambda char: {",": " ", "🎁": "", "\0": ""}.get(char, char)
    )
    word_lists = [
        text.translate({44: " ", ord("🎁"): None, 0: None}).split() for text in texts
    ]
    assert normalized.as_string() == "".join(
        " ".join(["", *words, ""]) for words in word_lists
    )
    assert normalized.word_counts().tolist() == [len(words) for words in word_lists]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_union_sets_uses_smallest_member_as_root(edges):
    roots = np.arange(20)
    union_sets(roots, *np.array(edges).T)
    assert roots.tolist() == find_component_roots(20, edges)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((159, spoke) for spoke in range(60, 160))]
    edges += [(rng.randrange(160, 260), rng.randrange(160, 260)) for _ in range(70)]
    actual = connected_components(
        create_local_df(spark, edges, "node long, target long")
    ).collect()
    expected = enumerate(find_component_roots(260, edges))
    assert sorted(actual) == [(node, root) for node, root in expected if node != root]


@pytest.mark.parametrize("k", [1, 150, 303])
def test_kth_largest_handles_ties_and_outliers(spark, k):
    values = [-1e12, 1e9, 1e9, *(1 + i // 2 * 1e-9 for i in range(300))]
    df = create_local_df(spark, zip(values), "x double")
    assert kth_largest(df, "x", k) == sorted(values)[-k]


def test_sample_is_bounded_and_contains_only_existing_labelled_documents(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")]
    )
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        *((orphan_id, 1) for orphan_id in range(9, 99)),
    ]
    labels = create_local_df(spark, label_rows, "doc_id long, toxic int")
    assert sorted(labelled_sample(docs, labels, "toxic", 2).collect()) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert labelled_sample(docs, labels, "toxic", 1).count() == 1
