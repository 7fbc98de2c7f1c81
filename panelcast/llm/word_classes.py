"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Up to a constant, the log-likelihood is ``sum(f(class_bigrams)) - 2 * sum(f(class_totals))``, where
``f(n) = n log n``. Each word in turn is reassigned to the class that maximizes it, until
convergence (Brown et al., 1992; Kneser and Ney, 1993).
"""

from __future__ import annotations

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each row of a square matrix of bigram counts.

    Row and column 0 represent the text boundary, for which class 0 is reserved. Words are initially
    assigned round-robin to the other classes in frequency order. A word is reassigned only if the
    likelihood improves, so it keeps its class on ties.
    """
    frequency = bigrams.sum(1)
    words = 1 + np.argsort(-frequency[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.intp)
    classes[words] = 1 + np.arange(len(words)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in words[frequency[words] > 0]:
            current = classes[word]
            n_self_bigrams = bigrams[word, word]
            successors = np.bincount(classes, bigrams[word], n_classes)
            predecessors = np.bincount(classes, bigrams[:, word], n_classes)
            successors[current] -= n_self_bigrams
            predecessors[current] -= n_self_bigrams
            _add_word(
                class_bigrams, current, -successors, -predecessors, -n_self_bigrams
            )
            gains = _log_likelihood_gains(
                class_bigrams, successors, predecessors, n_self_bigrams, frequency[word]
            )
            best = 1 + gains[1:].argmax()
            classes[word] = (
                best
                if gains[best] > gains[current] + 1e-9 * frequency[word]
                else current
            )
            _add_word(
                class_bigrams, classes[word], successors, predecessors, n_self_bigrams
            )
        if np.array_equal(classes, previous_classes):
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    class_bigrams = np.zeros((n_classes, n_classes))
    for class_id, successors in zip(classes, bigrams):
        class_bigrams[class_id] += np.bincount(classes, successors, n_classes)
    return class_bigrams


def _add_word(
    class_bigrams: np.ndarray,
    class_id: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    n_self_bigrams: int,
) -> None:
    class_bigrams[class_id] += successors
    class_bigrams[:, class_id] += predecessors
    class_bigrams[class_id, class_id] += n_self_bigrams


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    n_self_bigrams: int,
    frequency: int,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned word to each class."""
    baseline = _n_log_n(class_bigrams)
    delta = (
        _n_log_n(class_bigrams + successors)
        - baseline
        + (_n_log_n(class_bigrams.T + predecessors) - baseline.T)
    )
    diagonal_delta = (
        _n_log_n(class_bigrams.diagonal() + successors + predecessors + n_self_bigrams)
        - baseline.diagonal()
    )
    np.fill_diagonal(delta, diagonal_delta)
    class_totals = class_bigrams.sum(1) + predecessors
    return delta.sum(1) - 2 * (
        _n_log_n(class_totals + frequency) - _n_log_n(class_totals)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
