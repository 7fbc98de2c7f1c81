import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.language_model import ClassModelLearner
from panelcast.llm.queries import language_model_scores
from panelcast.llm.queries_sql import UNIGRAM_SCORES
from panelcast.llm.word_classes import count_class_bigrams, exchange_classes
from tests.comparing import assert_same_table, run_in_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows

PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "owl", "fox"],
    ["runs", "sleeps", "eats"],
]


def generate_sentence(rng):
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * rng.randint(1, 3))


def split_words(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def log_likelihood(bigrams, classes):
    counts = count_class_bigrams(bigrams, classes, 4)
    nonzero_counts = counts[counts > 0]
    totals = counts.sum(1)[counts.sum(1) > 0]
    return nonzero_counts @ np.log(nonzero_counts) - 2 * totals @ np.log(totals)


@pytest.mark.parametrize("seed", range(3))
def test_exchange_converges_to_local_optimum(seed):
    tokens = np.random.default_rng(seed).zipf(1.3, 400) % 15
    bigrams = np.zeros((15, 15), int)
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = exchange_classes(bigrams, 4, max_sweeps=50)
    best_score = log_likelihood(bigrams, classes)
    assert best_score > log_likelihood(
        bigrams, exchange_classes(bigrams, 4, max_sweeps=0)
    )
    for word in range(1, 15):
        for new_class in (1, 2, 3):
            reassigned = np.where(np.arange(15) == word, new_class, classes)
            assert log_likelihood(bigrams, reassigned) <= best_score + 1e-6


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(1)
    docs = documents(spark, ((doc_id, generate_sentence(rng)) for doc_id in range(400)))
    model = ClassModelLearner(n_classes=4).fit(docs)
    class_sets = [
        set(model.classes[model.units.of(pa.array(words))]) for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(tuple, class_sets)) == [(1,), (2,), (3,)]
    test_docs = documents(spark, enumerate(["The owl eats", "eats owl the"]))
    fluent, scrambled = sorted(model.score(test_docs).collect())
    assert fluent.unigram_score == pytest.approx(scrambled.unigram_score)
    assert 10 * fluent.perplexity < scrambled.perplexity


@pytest.mark.parametrize("n_broadcast_words", [30, 100_000])
def test_edge_case_scores_match_per_token_reference(spark, odd_docs, n_broadcast_words):
    learner = ClassModelLearner(
        5, 30, 20, smoothing=0.5, n_broadcast_words=n_broadcast_words
    )
    model = learner.fit(odd_docs.where("doc_id IS NULL OR doc_id != 6"))
    word_counts = Counter(
        word
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 6
        for word in split_words(text)
    )

    def get_classes(words):
        return model.classes[model.units.of(pa.array(words, pa.string()))].tolist()

    train_sequences = [
        [0, *get_classes(split_words(text)), 0]
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 6
    ]
    bigrams = Counter(
        bigram for sequence in train_sequences for bigram in pairwise(sequence)
    )
    totals = Counter(
        class_id for sequence in train_sequences for class_id in sequence[1:]
    )
    class_sizes = Counter(
        [0, *get_classes(list(word_counts)), *model.classes[31:].tolist()]
    )

    def reference_score(text):
        counts = [
            *(word_counts[word] for word in split_words(text)),
            len(train_sequences),
        ]
        return sum(
            math.log10(
                (bigrams[prev, curr] + 0.5) / (totals[prev] + 0.5 * len(class_sizes))
            )
            + math.log10((count + 0.5) / (totals[curr] + 0.5 * class_sizes[curr]))
            for (prev, curr), count in zip(
                pairwise([0, *get_classes(split_words(text)), 0]), counts
            )
        )

    actual = sort_rows(
        model.score(odd_docs).select("doc_id", "n_tokens", "score").collect()
    )
    expected = sort_rows(
        (i, len(split_words(text)) + 1, reference_score(text))
        for i, text in EDGE_CASE_ROWS
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-9
    )


def test_empty_tables(odd_docs, no_docs):
    model = ClassModelLearner().fit(no_docs)
    assert model.score(no_docs).collect() == []
    assert all(
        row.n_known == 0 and -1e6 < row.score < 0
        for row in model.score(odd_docs).collect()
    )


def test_query_has_exact_counts_and_beats_unigrams_on_held_out_texts(spark, medium_dir):
    actual = language_model_scores(spark, medium_dir).toArrow()
    expected = run_in_duckdb(UNIGRAM_SCORES, medium_dir)
    assert_same_table(actual.select(expected.column_names), expected)
    held_out_pdf = actual.to_pandas().query("held_out")
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
