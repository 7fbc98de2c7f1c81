"""Toxicity scoring with a weighted lexicon, either handwritten or learned from labels.

A text's evidence is the total weight of its lexicon matches, found by :mod:`.lexicon`. The score is
a logistic function of the evidence and the evidence per 100 words, so an isolated match in a long
text has little effect. Scoring is a narrow transformation and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import make_text_udf, slice_batches
from panelcast.llm.lexicon import TermMatcher, deobfuscate_texts
from panelcast.llm.sketches import sketch
from panelcast.llm.tables import labelled_sample
from panelcast.operators.latest import get_latest_per_key
from panelcast.storage import cached

THRESHOLD = 0.5
# Allowlist of harmless phrases containing a word that is offensive in other contexts.
EXCEPTIONS = (
    "chink in the armor",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
)
STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERM_LENGTH = 60
# A term's presence in a text saturates at 100% at one occurrence per this many words.
_PRESENCE_WORDS = 200
# Decay factor applied to a toxic document's weight for each selected term it contains.
_UNEXPLAINED = 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic model that converts its matches into a score.

    Attributes:
        weights: Weight per match of each term. See :mod:`.lexicon` for the term syntax.
        curve: The logistic intercept, followed by the coefficients of ``log(1 + evidence)`` and
            ``log(1 + evidence per 100 words)``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.5, 2.0, 3.0)

    def signals(self, text: Column | str) -> Column:
        """Return the two input features of the logistic model.

        If several terms match starting at the same word, only the highest-weighted one counts.
        """
        matcher = TermMatcher(list(self.weights), self.exceptions)
        weights = np.array(list(self.weights.values()), float)

        def compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
            hits = matcher.find(texts)
            by_weight = np.argsort(-weights[hits.term])
            top_hits = by_weight[np.unique(hits.start[by_weight], return_index=True)[1]]
            evidence = np.bincount(
                hits.text[top_hits], weights[hits.term[top_hits]], len(texts)
            )
            density = 100 * evidence / np.maximum(hits.n_words, 1)
            return {"amount": np.log1p(evidence), "density": np.log1p(density)}

        return make_text_udf(compute_signals, "amount double, density double")(text)

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1. Null and empty texts are scored as having no matches."""
        signals, (intercept, amount_coef, density_coef) = self.signals(text), self.curve
        log_odds = (
            intercept
            + amount_coef * signals["amount"]
            + density_coef * signals["density"]
        )
        return 1 / (1 + F.exp(-log_odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, preserving null IDs and duplicates."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score strictly below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


@dataclass(frozen=True)
class LexiconLearner:
    """Learns the words and stems that indicate toxicity, in any language the labels cover.

    Attributes:
        max_rows: Maximum number of labelled documents sampled for training.
        max_terms: Maximum number of top-ranked candidate terms considered for the lexicon.
        min_gain: Minimum margin of a term's weighted true positives over its false positives.
    """

    max_rows: int = 12_000
    max_terms: int = 3_000
    min_gain: float = 1.25
    exceptions: Sequence[str] = EXCEPTIONS

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "toxic"
    ) -> ToxicityModel:
        """Fit on the labelled documents. With no toxic examples, the model rejects nothing."""
        labelled_df = labelled_sample(docs, labels, label, self.max_rows)
        # Deduplicate by minimum shingle hash, which near-duplicates usually share. Counting every
        # copy would make all of their words look toxic.
        hashed_df = labelled_df.withColumn("family", F.array_min(sketch("text", 1.0)))
        with cached(
            get_latest_per_key(hashed_df, ["family", "label"], ["doc_id"])
        ) as sample:
            model = ToxicityModel(
                self._choose(sample, self._candidates(sample)), self.exceptions
            )
            signals_df = sample.select("label", model.signals("text").alias("signals"))
            table = signals_df.select("label", "signals.*").toArrow()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        return replace(
            model, curve=_fit_curve(model.curve, *map(np.asarray, table.columns))
        )

    def _candidates(self, sample: DataFrame) -> list[str]:
        """Return the top terms, ranked by presence in toxic texts minus presence in clean texts."""
        counts = sample.mapInArrow(_count_terms, "term string, toxic long, clean long")
        counts = counts.filter(F.length("term") <= MAX_TERM_LENGTH)
        margin = (F.sum("toxic") - F.sum("clean")).alias("lead")
        candidates = (
            counts.groupBy("term")
            .agg(margin)
            .filter(F.col("lead") >= 100 * self.min_gain)
        )
        most_specific_first = (
            F.col("term").endswith("*"),
            F.desc(F.length("term")),
            "term",
        )
        ranked_df = candidates.orderBy(F.desc("lead"), *most_specific_first)
        return [row.term for row in ranked_df.limit(self.max_terms).collect()]

    def _choose(self, sample: DataFrame, terms: list[str]) -> dict[str, float]:
        """Greedily select terms by marginal gain and weight each by its precision."""
        matcher = TermMatcher(terms, self.exceptions)

        def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                hits = matcher.find(batch["text"])
                doc_idx, term_idx, percent = _compute_presence(
                    hits.text, hits.term, hits.n_words
                )
                rows = batch.select(["doc_id", "label"]).take(doc_idx)
                yield rows.append_column("term", term_idx).append_column(
                    "percent", percent
                )

        matches = sample.mapInArrow(
            match_terms, "doc_id long, label boolean, term long, percent long"
        )
        sorted_matches = matches.toArrow().sort_by(
            [("doc_id", "ascending"), ("term", "ascending")]
        )
        doc_ids, is_toxic, term_idx, percent = map(np.asarray, sorted_matches.columns)
        doc_idx, presence = np.unique(doc_ids, return_inverse=True)[1], percent / 100
        false_pos = np.bincount(term_idx, presence * ~is_toxic, len(terms))
        doc_weights = np.ones(doc_idx.max(initial=0) + 1)
        term_weights = {}
        doc_idx, term_idx, presence = (
            doc_idx[is_toxic],
            term_idx[is_toxic],
            presence[is_toxic],
        )
        while len(term_idx):
            gains = (
                np.bincount(term_idx, presence * doc_weights[doc_idx], len(terms))
                - false_pos
            )
            best = gains.argmax()
            if gains[best] < self.min_gain:
                break
            is_best_term = term_idx == best
            true_pos = presence[is_best_term].sum()
            # Shrink low-support weights: with so many candidates, a few toxic documents will share
            # some term by chance.
            term_weights[terms[best]] = float(
                true_pos / (true_pos + false_pos[best]) / (1 + (3 / true_pos) ** 2)
            )
            doc_weights[doc_idx[is_best_term]] *= _UNEXPLAINED ** presence[is_best_term]
            # Drop the term's longer and shorter forms in these documents to avoid double counting.
            is_nested = np.array([_are_nested(terms[best], other) for other in terms])
            keep_mask = ~(is_nested[term_idx] & np.isin(doc_idx, doc_idx[is_best_term]))
            doc_idx, term_idx, presence = (
                doc_idx[keep_mask],
                term_idx[keep_mask],
                presence[keep_mask],
            )
        return term_weights


def _are_nested(left: str, right: str) -> bool:
    """Return whether either term's matches are a subset of the other's."""
    left, right = (f"{term} ".removesuffix("* ") for term in (left, right))
    return left.startswith(right) or right.startswith(left)


def _compute_presence(
    doc_idx: np.ndarray, term_idx: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (document, term) pairs with the term's presence as an integer percentage."""
    pairs, n_hits = np.unique(
        term_idx.astype(int) * len(n_words) + doc_idx, return_counts=True
    )
    term_idx, doc_idx = np.divmod(pairs, len(n_words))
    return (
        doc_idx,
        term_idx,
        np.minimum(100 * _PRESENCE_WORDS * n_hits // n_words[doc_idx], 100),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the presence of each word and stem per slice, separately for toxic and clean texts."""
    for batch in slice_batches(batches, 1 << 22):
        normalized = deobfuscate_texts(batch["text"])
        n_words = normalized.word_counts()
        is_toxic = np.asarray(batch["label"])
        word_doc_idx = np.repeat(np.arange(len(batch)), n_words)
        words = pa.array(
            normalized.as_string().split(), pa.string()
        ).dictionary_encode()
        for form in (
            words.dictionary,
            *(_stems(words.dictionary, n) for n in STEM_LENGTHS),
        ):
            terms = form.dictionary_encode()
            codes = terms.indices.fill_null(-1).take(words.indices).to_numpy()
            doc_idx, term_idx, percent = _compute_presence(
                word_doc_idx[codes >= 0], codes[codes >= 0], n_words
            )
            toxic = np.bincount(term_idx, percent * is_toxic[doc_idx]).astype(int)
            clean = np.bincount(term_idx, percent * ~is_toxic[doc_idx]).astype(int)
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic, "clean": clean}
            )


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix as a wildcard term, or null for words shorter than ``length``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _fit_curve(
    prior: Sequence[float],
    is_toxic: np.ndarray,
    amount: np.ndarray,
    density: np.ndarray,
) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps.

    An L2 penalty keeps the coefficients close to ``prior`` on small samples.
    """
    features = np.column_stack([np.ones(len(amount)), amount, density])
    l2_penalty = 1.0
    coefs = np.array(prior)
    for _ in range(60):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (probs - is_toxic) + l2_penalty * (coefs - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(3)
        coefs -= 0.5 * np.linalg.solve(hessian, gradient)
    return tuple(coefs.tolist())
