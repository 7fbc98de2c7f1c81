"""Decontamination tests. The benchmark items and their perturbations are synthetic."""

import random

import numpy as np
import pytest

from panelcast.llm import qgrams
from panelcast.llm.decontamination import drop_contaminated, find_leaks
from panelcast.llm.qgrams import MatchSettings, PassageIndex
from panelcast.llm.queries import benchmark_leaks
from panelcast.llm.queries_sql import VERBATIM_LEAKS
from panelcast.session import create_local_df
from tests.comparing import run_in_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of ``text``, using the full DP matrix."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "c"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("max_hits", [qgrams.MAX_HITS, 40])
def test_qgram_search_matches_full_alignment(monkeypatch, max_hits):
    monkeypatch.setattr(qgrams, "MAX_HITS", max_hits)
    monkeypatch.setattr(qgrams, "MAX_REGIONS", max_hits)
    rng = random.Random(max_hits)

    def random_text(max_length):
        return "".join(rng.choices("abcd", k=rng.randint(0, max_length)))

    passages = ["abcd" + random_text(36) for _ in range(8)]
    variants = [
        apply_random_edits(rng, rng.choice(passages) + "dddd", rng.randint(0, 8))
        for _ in range(120)
    ]
    texts = [
        random_text(rng.choice([0, 30])) + v + random_text(rng.choice([0, 30]))
        for v in variants
    ]
    matches = PassageIndex(
        passages, MatchSettings(window=40, error_rate=0.15, q=4)
    ).search(texts)
    for text, spans in zip(texts, matches):
        distances = {
            i: min_substring_edit_distance(passage, text)
            for i, passage in enumerate(passages)
        }
        expected = {
            i: edits
            for i, edits in distances.items()
            if edits <= 0.15 * len(passages[i])
        }
        assert {i: min(s[3] for s in spans if s[0] == i) for i, *_ in spans} == expected
    assert 40 < sum(map(bool, matches))


def test_spans_are_code_point_offsets_regardless_of_case_and_spacing():
    passage = prose(1, 50)
    reformatted = passage.upper().replace(" ", " ,\n")
    text = f"🎁 İ {prose(2, 30)}... {reformatted}! {prose(3, 30)}"
    [[(_, start, end, edits)]] = PassageIndex([passage], MatchSettings()).search([text])
    assert (text[start:end], edits) == (reformatted, 0)


def test_matches_excerpt_but_not_short_phrase_or_split_passage():
    passage = prose(1, 200)
    texts = [passage[333:490], passage[300:360], passage[:55], passage[55:110]]
    matches = PassageIndex([passage], MatchSettings()).search(texts)
    assert list(map(bool, matches)) == [True, False, False, False]


def test_repetitive_text_yields_single_span():
    assert PassageIndex(["ab" * 60], MatchSettings()).search(["ab" * 20_000])[0] == [
        (0, 0, 40_000, 0)
    ]


def test_rejects_settings_that_violate_qgram_lemma():
    with pytest.raises(ValueError, match="every q-gram"):
        MatchSettings(window=100, error_rate=0.2, q=10)


def test_multi_block_benchmark_with_edge_case_items(spark):
    first, second = prose(1, 30), prose(2, 30)
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, second),
        (4, None),
        (5, ""),
        (6, "ba"),
    ]
    docs = documents(spark, [(1, f"{first}. {second}"), (2, prose(3, 200))])
    actual = dict(
        find_leaks(docs, benchmark(spark, items), block_characters=300).collect()
    )
    second_span = len(first) + 2, len(first) + 2 + len(second), 0
    assert actual == {
        1: [(None, *second_span), (1, 0, len(first), 0), (3, *second_span)],
        2: [],
    }


def test_edge_case_rows_are_checked_independently(spark, odd_docs):
    leaked = [prose(9, 40), prose(10, 120_000)[-200:], prose(7, 40)]
    items = benchmark(spark, enumerate(leaked))
    expected = [
        (doc_id, any(item in (text or "") for item in leaked))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = [
        (row.doc_id, len(row.leaks) == 1)
        for row in find_leaks(odd_docs, items).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.columns == odd_docs.columns
    expected_clean = [
        row for row, (_, has_leak) in zip(EDGE_CASE_ROWS, expected) if not has_leak
    ]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        expected_clean
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert find_leaks(no_docs, benchmark(spark, [(1, prose(1, 30))])).collect() == []
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark, medium_dir):
    flags = (
        benchmark_leaks(spark, medium_dir).toPandas().set_index("doc_id").contaminated
    )
    verbatim_ids = np.asarray(run_in_duckdb(VERBATIM_LEAKS, medium_dir)["doc_id"])
    assert len(verbatim_ids) and flags[verbatim_ids].all()
    assert flags.drop(verbatim_ids).mean() < 0.005
