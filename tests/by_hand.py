"""Brute-force reference implementations of the models, for data collected into pandas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import permutations

import numpy as np
import pandas as pd

from panelcast.config import DEFAULT
from panelcast.models.boosted_model import BoostedModel


def split_train_test(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.period < DEFAULT.cutoff], pdf[pdf.period >= DEFAULT.cutoff]


def rmse(actual: Sequence[float], predicted: Sequence[float] | float) -> float:
    return float(
        np.sqrt(np.mean(np.square(np.asarray(actual) - np.asarray(predicted))))
    )


def ridge_by_least_squares(
    train: pd.DataFrame, features: Sequence[str] = DEFAULT.features
) -> tuple[np.ndarray, Callable[[pd.DataFrame], np.ndarray]]:
    """Fit ridge regression as ordinary least squares with one penalty row per weight."""
    values = train[list(features)].to_numpy(float)
    mean = values.mean(0)
    scale = np.where(np.ptp(values, axis=0) > 0, values.std(0), 1)
    design = np.vstack([(values - mean) / scale, np.sqrt(10) * np.eye(len(features))])
    target = np.append(train.revenue - train.revenue.mean(), np.zeros(len(features)))
    weights = np.linalg.lstsq(design, target)[0]

    def predict(pdf: pd.DataFrame) -> np.ndarray:
        return (
            pdf[list(features)].to_numpy(float) - mean
        ) / scale @ weights + train.revenue.mean()

    return weights, predict


def boost_by_exhaustive_search(
    values: np.ndarray,
    target: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> tuple[np.ndarray, list[list[float]]]:
    """Fit boosted trees by evaluating every candidate split at every node.

    Return the predictions and, for each feature, the squared error reductions of its splits.
    """
    gains: list[list[float]] = [[] for _ in values.T]

    def leaf_score(residuals: np.ndarray) -> float:
        return residuals.sum() ** 2 / (len(residuals) + 1)

    def sse(residuals: np.ndarray) -> float:
        return len(residuals) * residuals.var()

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, remaining_depth: int
    ) -> None:
        splits = [
            (feature, rows[column <= threshold], rows[column > threshold])
            for feature, column in enumerate(values[rows].T)
            for threshold in (np.unique(column)[:-1] if remaining_depth else [])
        ]
        scores = [
            leaf_score(residuals[left]) + leaf_score(residuals[right])
            for _, left, right in splits
        ]
        if not splits or max(scores) <= leaf_score(residuals[rows]):
            prediction[rows] += learning_rate * residuals[rows].sum() / (len(rows) + 1)
            return
        feature, *children = splits[np.argmax(scores)]
        gains[feature].append(
            sse(residuals[rows]) - sum(sse(residuals[c]) for c in children)
        )
        for child in children:
            grow_tree(child, residuals, remaining_depth - 1)

    prediction = np.full(len(target), target.mean())
    for _ in range(n_trees):
        grow_tree(np.arange(len(target)), target - prediction, max_depth)
    return prediction, gains


def shapley_by_permutations(
    model: BoostedModel, train: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute Shapley values by averaging marginal contributions over all feature permutations."""

    def expected_value(
        tree: int, node: int, rows: np.ndarray, coalition: Sequence[int]
    ) -> float:
        if node >= model.feature.shape[1]:
            return model.leaf[tree, node - model.feature.shape[1]]
        feature = model.feature[tree, node]
        threshold = model.threshold[tree, node]
        total = 0.0
        for is_right in (False, True):
            child_rows = rows[(rows[:, feature] > threshold) == is_right]
            is_taken = (row[feature] > threshold) == is_right
            if weight := (
                is_taken if feature in coalition else len(child_rows) / len(rows)
            ):
                total += weight * expected_value(
                    tree, 2 * node + 1 + is_right, child_rows, coalition
                )
        return total

    contributions = []
    for order in permutations(range(len(row))):
        coalition_values = [
            sum(
                expected_value(tree, 0, train, order[:size])
                for tree in range(len(model.leaf))
            )
            for size in range(len(row) + 1)
        ]
        contributions.append(np.diff(coalition_values)[np.argsort(order)])
    return np.mean(contributions, axis=0)
