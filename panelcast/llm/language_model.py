"""A class-based bigram language model for scoring document fluency.

A token's probability is P(class | previous class) * P(token | class). Both factors use additive
smoothing, and an out-of-vocabulary word is treated as one extra member of its class. A text is
tokenized into ASCII-lowercased words followed by one end-of-text token.

Exact word counts are stored in a vocabulary table that is never collected. Frequent words are also
broadcast, so only rare words need a join, which avoids key skew. Rare words have too little context
to be clustered individually, so those that share a suffix are clustered as one unit. This bounds
the size of the bigram count matrix while still counting every token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    content,
    count_buckets,
    make_text_udf,
    broadcast_object,
    slice_batches,
)
from panelcast.llm.tables import kth_largest
from panelcast.llm.word_classes import count_class_bigrams, exchange_classes
from panelcast.session import create_local_df
from panelcast.storage import materialize

SUFFIX_LENGTH = 3
# Longer words are never broadcast or clustered individually, regardless of frequency.
MAX_WORD_BYTES = 100
# Each distinct word is looked up once per batch slice, so large slices amortize the cost.
_SLICE_BYTES = 1 << 23
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram double, model double, rare array<string>"
)


@dataclass(frozen=True)
class ClusterUnits:
    """Clustering units: text boundary (0), ``words``, suffixes (``endings``) and a catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH), self.endings
        )
        suffix_units = pc.add(suffix_ids.fill_null(len(self.endings)), len(self.words))
        return 1 + pc.coalesce(pc.index_in(words, self.words), suffix_units).to_numpy()


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Attributes:
        vocabulary: Each training ``word`` and its count ``n``.
        frequent: The most frequent rows of the vocabulary.
        classes: The class of each unit.
        transitions: The probability of each class (column) given the previous class (row).
        class_mass: The smoothed word count of each class, the denominator of P(token | class).
        n_texts: The number of training texts.
        n_tokens, n_types: Total and distinct token counts, including the end-of-text token.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    units: ClusterUnits
    classes: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray
    smoothing: float
    n_texts: int
    n_tokens: int
    n_types: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per input row, including duplicates and rows with null ids.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
        (log10 probability), ``perplexity`` and ``unigram_score`` (log10 probability under an
        add-one unigram baseline). Null or empty text is scored as a single end-of-text token.
        """
        partial_df = docs.select(
            "doc_id", self._partial_scores()("text").alias("partial")
        )
        indexed_df = partial_df.select(
            F.monotonically_increasing_id().alias("row"), "*"
        )
        scores = materialize(
            indexed_df.select("row", "doc_id", "partial.*"), "partial-scores"
        )

        # Rare words were scored as out-of-vocabulary. Correct the scores of those seen in training.
        rare_df = scores.select("row", F.explode("rare").alias("word")).join(
            self.vocabulary, "word"
        )
        corrections = rare_df.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_unigram"),
            F.sum(F.log10(F.col("n") / self.smoothing + 1)).alias("rare_model"),
        )
        joined_df = scores.join(corrections, "row", "left").fillna(
            0, corrections.columns[1:]
        )
        score = F.col("model") + F.col("rare_model")
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            (F.col("unigram") + F.col("rare_unigram")).alias("unigram_score"),
        )

    def _partial_scores(self) -> Callable[[str], Column]:
        """Build a UDF that scores a text from broadcast data only and lists its rare words."""
        log_factors = np.log10(self.transitions / self.class_mass)
        get_lookups = broadcast_object(
            self.vocabulary.sparkSession, (self.frequent, self.units, self.classes)
        )
        smoothing, n_texts = self.smoothing, self.n_texts
        unigram_mass = self.n_tokens + self.n_types + 1

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            frequent, units, classes = get_lookups()
            words, offsets = _split_words(texts)
            codes = words.indices.to_numpy()
            vocab_ids = pc.index_in(words.dictionary, frequent["word"])
            word_counts = frequent["n"].take(vocab_ids).fill_null(0).to_numpy()[codes]
            counts = np.insert(word_counts, offsets[1:], n_texts)
            class_ids = np.insert(
                classes[units.of(words.dictionary)][codes], offsets[1:], 0
            )
            log_probs = log_factors[np.roll(class_ids, 1), class_ids] + np.log10(
                counts + smoothing
            )
            starts = offsets[:-1] + np.arange(len(texts))
            rare_idx = np.flatnonzero(word_counts == 0)
            rare_words = words.dictionary.take(codes[rare_idx])
            return {
                "n_tokens": np.diff(offsets) + 1,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "unigram": np.add.reduceat(
                    np.log10((counts + 1) / unigram_mass), starts
                ),
                "model": np.add.reduceat(log_probs, starts),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_idx, offsets), rare_words
                ),
            }

        return make_text_udf(score_batch, _PARTIAL_SCORES_SCHEMA, _SLICE_BYTES)


@dataclass(frozen=True)
class ClassModelLearner:
    """Fits a :class:`ClassModel` in two passes over the texts.

    Attributes:
        n_classes: Number of word classes, including the end-of-text class.
        n_own_words: Number of most frequent words to cluster individually.
        n_endings: Number of most frequent suffixes used to group the remaining words.
        n_broadcast_words: Maximum number of word counts to broadcast. Does not affect scores.
    """

    n_classes: int = 48
    n_own_words: int = 1300
    n_endings: int = 700
    max_sweeps: int = 6
    smoothing: float = 1.0
    n_broadcast_words: int = 250_000

    def __post_init__(self) -> None:
        if self.n_classes < 2 or self.smoothing <= 0:
            raise ValueError(f"there must be two classes and some smoothing: {self}")

    def fit(self, docs: DataFrame) -> ClassModel:
        """Fit on all rows without deduplicating them. Empty input yields a uniform model."""
        texts = docs.select(content().alias("text"))
        counts = texts.mapInArrow(_count_words, "word string, n long")
        vocabulary = materialize(
            counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
        )
        n_words = vocabulary.count()
        units, n_members = self._units(vocabulary, n_words)

        def encode_bigrams(texts: pa.Array) -> np.ndarray:
            words, offsets = _split_words(texts)
            unit_ids = units.of(words.dictionary)[words.indices.to_numpy()]
            unit_ids = np.insert(unit_ids, offsets[1:], 0)
            return np.roll(unit_ids, 1) * len(units) + unit_ids

        flat_counts = count_buckets(
            texts, encode_bigrams, len(units) ** 2, _SLICE_BYTES
        )
        unit_bigrams = flat_counts.reshape(len(units), len(units))
        assignments = exchange_classes(unit_bigrams, self.n_classes, self.max_sweeps)
        nonempty_classes, classes = np.unique(assignments, return_inverse=True)
        class_bigrams = count_class_bigrams(
            unit_bigrams, classes, len(nonempty_classes)
        )
        smoothed = class_bigrams + self.smoothing

        # The end-of-text unit and each single-word unit have size 1. A suffix unit counts its
        # distinct words plus one out-of-vocabulary word.
        unit_sizes = np.concatenate([np.ones(1 + len(units.words)), n_members + 1])
        n_texts = int(class_bigrams[0].sum())
        return ClassModel(
            vocabulary=vocabulary,
            frequent=self._frequent(vocabulary),
            units=units,
            classes=classes,
            transitions=smoothed / smoothed.sum(1, keepdims=True),
            class_mass=class_bigrams.sum(0)
            + self.smoothing * np.bincount(classes, unit_sizes),
            smoothing=self.smoothing,
            n_texts=n_texts,
            n_tokens=int(flat_counts.sum()),
            n_types=n_words + (n_texts > 0),
        )

    def _frequent(self, vocabulary: DataFrame) -> pa.Table:
        """Collect the most frequent words for broadcasting.

        Filters by a count threshold because a top-k query would fetch k rows from every partition.
        """
        words, threshold = _drop_long_words(vocabulary), 0
        if words.count() > self.n_broadcast_words:
            threshold = kth_largest(words, "n", self.n_broadcast_words + 1)
        return words.filter(F.col("n") > threshold).toArrow().combine_chunks()

    def _units(
        self, vocabulary: DataFrame, n_words: int
    ) -> tuple[ClusterUnits, np.ndarray]:
        """Return the clustering units and the number of distinct words in each suffix unit."""
        top_words = _most_frequent(_drop_long_words(vocabulary), self.n_own_words)[
            "word"
        ].to_pylist()
        top_words_df = create_local_df(
            vocabulary.sparkSession, zip(top_words), "word string"
        )
        rare_df = vocabulary.join(F.broadcast(top_words_df), "word", "left_anti")
        suffix_counts = rare_df.groupBy(
            F.right("word", F.lit(SUFFIX_LENGTH)).alias("word")
        ).agg(F.sum("n").alias("n"), F.count("*").alias("n_members"))
        suffixes = _most_frequent(suffix_counts, self.n_endings)
        n_members = suffixes["n_members"].to_numpy()
        n_remaining = n_words - len(top_words) - n_members.sum()
        units = ClusterUnits(
            pa.array(top_words, pa.string()), suffixes["word"].combine_chunks()
        )
        return units, np.append(n_members, n_remaining)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the offsets delimiting each text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    # Splitting a blank text produces one empty string, which must be filtered out.
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return word_lists.values.filter(is_word).dictionary_encode(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 * _SLICE_BYTES):
        words, _ = _split_words(batch["text"])
        yield pa.record_batch(
            {"word": words.dictionary, "n": np.bincount(words.indices)}
        )


def _drop_long_words(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.filter(F.octet_length("word") <= MAX_WORD_BYTES)


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    return counts.orderBy(F.desc("n"), "word").limit(limit).toArrow()
