"""The two phases of a boosting step: building per-block histograms and finding splits on their sum.

A tree is stored as a complete binary tree in level order. A node that does not split sends all
rows left. Histogram entries are complex numbers, residual sum plus row count times ``1j``, so that
one scatter-add and one cumulative sum compute both.

The largest node of a level often holds most of the rows, so it uses histogram subtraction: the
full sample is aggregated by feature bundle, and the other nodes' histograms are subtracted from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from panelcast.models.bundles import FeatureBundles
from panelcast.models.descent import RowSets

MAX_BINS = 256
NO_SPLIT = MAX_BINS - 1


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. The defaults are the tuned values.

    Attributes:
        row_sample: Fraction of rows sampled for each tree.
        feature_sample: Fraction of features that each tree may split on.
        leaf_penalty: L2 penalty on leaf values, equivalent to adding that many zero-residual rows.
    """

    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    leaf_penalty: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        rates = (self.learning_rate, self.row_sample, self.feature_sample)
        if (
            min(self.n_trees, self.max_depth, self.leaf_penalty, *rates) <= 0
            or max(rates) > 1
        ):
            raise ValueError(f"settings must be positive, and rates at most 1: {self}")


class Frontier(NamedTuple):
    """A snapshot of consecutive trees, finished or not, that is sent to tasks. Deepest tree first.

    Attributes:
        depth: Current depth of each tree.
        scrambler, sample_limit: A tree samples a row if its hash multiplier (``scrambler``) times
            the row's seed is within the limit. This makes sampling independent of partitioning.
        largest: The node with the most rows on each tree's last level. Affects performance only.
        may_use: Mask of the features that each tree may split on.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    depth: np.ndarray
    scrambler: np.ndarray
    sample_limit: np.uint64
    starts: np.ndarray
    largest: np.ndarray
    may_use: np.ndarray

    def descend(
        self,
        bins: np.ndarray,
        trees: slice = slice(None),
        row_sets: RowSets | None = None,
    ) -> tuple[list, list]:
        """Return the last-level node index and its value for each tree and row."""
        nodes, values = [], []
        for tree in range(len(self.depth))[trees]:
            depth = int(self.depth[tree])
            nodes.append(
                nodes_reached(bins, self.feature[tree], self.cut[tree], depth, row_sets)
            )
            values.append(
                self.leaf[tree, :: self.leaf.shape[1] >> depth].take(nodes[-1])
            )
        return nodes, values

    def remainder(self, bundles: FeatureBundles, residuals: np.ndarray) -> np.ndarray:
        """Return the residuals after subtracting the finished trees' predictions."""
        remaining = residuals.copy()
        for tree in np.flatnonzero(2**self.depth == self.leaf.shape[1]):
            self._take_off(tree, bundles, remaining)
        return remaining

    def histograms(
        self,
        bins: np.ndarray,
        seeds: np.ndarray,
        residuals: np.ndarray,
        bundles: FeatureBundles | None = None,
        *,
        recount: bool = True,
        all_features: bool = True,
    ) -> np.ndarray:
        """Aggregate sampled rows by feature and bin for each open node of the unfinished trees.

        Each tree uses the residuals of the preceding trees, rounded to integers to keep sums exact.

        Args:
            recount: Whether to recount a tree's full sample at levels below the root. If false, the
                largest node lacks those counts until :meth:`Ensemble.restore_counts` adds them.
            all_features: Whether to also bin the features that a tree may not split on. If false,
                only their total across a node's bins is valid.
        """
        bundles = bundles or FeatureBundles(bins, seeds, np.diff(self.starts))
        active_trees = np.flatnonzero(2**self.depth < self.leaf.shape[1])
        n_open = 2 ** self.depth[active_trees]
        hist = np.zeros((n_open.sum(), self.starts[-1]), complex)
        hist_by_tree = dict(zip(active_trees, np.split(hist, n_open.cumsum())))

        # Sum two trees' samples at once by packing them into the real and imaginary parts.
        remaining = self.remainder(bundles, residuals)
        packed = np.zeros(len(seeds), complex)
        rounded = np.empty(len(seeds))
        for pair in batched(active_trees, 2):
            for tree, weights in zip(pair, (packed.real, packed.imag)):
                sample = bundles.sample(self.scrambler[tree], self.sample_limit)
                np.multiply(
                    np.rint(remaining, out=rounded), sample.is_sampled, out=weights
                )
                tree_hist = hist_by_tree[tree]
                largest = int(self.largest[tree])
                if self.depth[tree]:
                    nodes = self._take_off(tree, bundles, remaining)
                    rows = np.flatnonzero((nodes != largest) & sample.is_sampled)
                    feature_mask = None if all_features else self.may_use[tree]
                    row_stats = rounded.take(rows) + 1j
                    bundles.add_by_node(
                        tree_hist, rows, nodes.take(rows), row_stats, feature_mask
                    )
                    tree_hist[largest] -= tree_hist.sum(0)
                if recount or not self.depth[tree]:
                    tree_hist[largest].imag += bundles.counts(sample)
            sums = bundles.sums(packed)
            for tree, total in zip(pair, (sums.real, sums.imag)):
                hist_by_tree[tree][self.largest[tree]] += total
        return hist.ravel()

    def _take_off(
        self, tree: int, bundles: FeatureBundles, residuals: np.ndarray
    ) -> np.ndarray:
        """Subtract a tree's predictions from the residuals in place and return each row's node."""
        (nodes,), (values,) = self.descend(
            bundles.bins, slice(tree, tree + 1), bundles.sets
        )
        residuals -= values
        return nodes


class Ensemble:
    """The trees of one model during training. Each step adds a level to every active tree.

    A tree starts when the previous one is ``head_start`` levels deep.
    """

    def __init__(
        self, settings: BoostingSettings, n_bins: np.ndarray, head_start: int
    ) -> None:
        self.settings = settings
        self.starts = np.append(0, np.cumsum(n_bins))
        self.first_step = min(head_start, settings.max_depth) * np.arange(
            settings.n_trees
        )
        self.n_steps = int(self.first_step[-1]) + settings.max_depth

        rngs = [
            np.random.default_rng([settings.seed, tree])
            for tree in range(settings.n_trees)
        ]
        self.scrambler = (
            np.array([rng.integers(2**64, dtype=np.uint64) for rng in rngs]) | 1
        )
        n_columns = max(1, int(settings.feature_sample * len(n_bins)))
        self.may_use = np.array(
            [rng.permutation(len(n_bins)) < n_columns for rng in rngs]
        )

        shape = settings.n_trees, 2**settings.max_depth - 1
        self.feature = np.zeros(shape, np.int32)
        self.cut = np.full(shape, NO_SPLIT, np.uint8)
        self.gain = np.zeros(shape)
        self.leaf = np.zeros((settings.n_trees, 2**settings.max_depth))
        self.largest = np.zeros(settings.n_trees, np.intp)
        self._root_counts: dict[int, np.ndarray] = {}

    def n_finished(self, step: int) -> int:
        """Return the number of trees that reach full depth before the given step."""
        return np.count_nonzero(self.first_step + self.settings.max_depth <= step)

    def n_started(self, step: int) -> int:
        """Return the number of trees with at least one level after the given step."""
        return np.count_nonzero(self.first_step <= step)

    def front(self, trees: slice, step: int) -> Frontier:
        """Return a snapshot of the selected trees before the given step."""
        depth = np.minimum(step - self.first_step[trees], self.settings.max_depth)
        limit = np.uint64(int(self.settings.row_sample * 2**64) - 1)
        arrays = (array[trees].copy() for array in (self.feature, self.cut, self.leaf))
        largest = self.largest[trees].copy()
        mask = self.may_use[trees]
        return Frontier(
            *arrays, depth, self.scrambler[trees], limit, self.starts, largest, mask
        )

    def restore_counts(self, step: int, histograms: np.ndarray) -> None:
        """Add cached root counts, in place, to histograms built with ``recount=False``.

        Must be called for every step.
        """
        hist = histograms.reshape(-1, self.starts[-1])
        offset = 0
        root_counts = {}
        for tree in range(self.n_finished(step), self.n_started(step)):
            depth = step - self.first_step[tree]
            if depth:
                root_counts[tree] = self._root_counts[tree]
                hist[offset + self.largest[tree]].imag += root_counts[tree]
            else:
                root_counts[tree] = hist[offset].imag.copy()
            offset += 2**depth
        self._root_counts = root_counts

    def split(self, step: int, histograms: np.ndarray) -> None:
        """Apply the best split to each open node, if it reduces the penalised squared error."""
        settings = self.settings
        penalty = self.settings.leaf_penalty
        active_trees = np.arange(self.n_finished(step), self.n_started(step))
        n_open = 2 ** (step - self.first_step[active_trees])
        hist = histograms.reshape(n_open.sum(), -1)
        totals = hist[:, : self.starts[1]].sum(1)
        nonempty = np.flatnonzero(totals.imag)
        tree_pos = np.searchsorted(n_open.cumsum(), nonempty, side="right")
        tree = active_trees[tree_pos]
        node = nonempty - (n_open.cumsum() - n_open)[tree_pos]

        hist, parent = hist[nonempty], totals[nonempty]
        # Skip empty bins: they produce the same split as the previous bin.
        is_candidate = self.may_use[tree].repeat(np.diff(self.starts), axis=1) & (
            hist.imag > 0
        )
        candidates = np.flatnonzero(is_candidate)
        hist[:, self.starts[1:-1]] -= parent[:, None]
        cumulative = hist.cumsum(1, out=hist)
        scores = np.zeros(hist.shape)
        left_sums = cumulative.take(candidates)
        right_sums = parent.take(candidates // self.starts[-1]) - left_sums
        scores.put(
            candidates,
            _leaf_score(left_sums, penalty) + _leaf_score(right_sums, penalty),
        )
        hist_rows = np.arange(len(cumulative))
        best = scores.argmax(1)
        should_split = scores[hist_rows, best] > _leaf_score(parent, penalty)
        left = np.where(should_split, cumulative[hist_rows, best], parent)
        children = np.column_stack([left, parent - left])

        idx = (tree, n_open[tree_pos] - 1 + node)
        col = self.starts.searchsorted(best, "right") - 1
        self.feature[idx] = col
        self.cut[idx] = np.where(should_split, best - self.starts[col], NO_SPLIT)
        self.gain[idx] = _squared_error_reduction(children)
        leftmost = (2 * node[:, None] + (0, 1)) * (
            self.leaf.shape[1] // 2 // n_open[tree_pos, None]
        )
        shrunk_means = children.real / (children.imag + penalty)
        self.leaf[active_trees] = 0
        self.leaf[tree[:, None], leftmost] = settings.learning_rate * shrunk_means
        sizes = np.zeros((len(active_trees), self.leaf.shape[1]))
        sizes[tree_pos[:, None], 2 * node[:, None] + (0, 1)] = children.imag
        self.largest[active_trees] = sizes.argmax(1)


def route_rows(
    values: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    node: np.ndarray,
    levels: range,
) -> np.ndarray:
    """Route rows down the given levels, going right where a value exceeds the node's threshold."""
    flat = values.ravel()
    row_start = np.arange(0, values.size, values.shape[1])
    for level in levels:
        offset = 2**level - 1
        value = flat.take(row_start + feature[offset:].take(node))
        node = 2 * node + (value > threshold[offset:].take(node))
    return node


def nodes_reached(
    bins: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
    depth: int,
    row_sets: RowSets | None = None,
) -> np.ndarray:
    """Return each row's node index at ``depth`` by splitting row bitsets level by level.

    This tests every row at every node, but bitwise operations make it faster than per-row traversal.
    """
    row_nodes = np.zeros(bins.shape[1], np.min_scalar_type(2**depth - 1))
    if not depth:
        return row_nodes
    # A left child reuses its parent's bitset, and a right child reuses its parent's split mask.
    order = [np.zeros(1, np.intp)] * 2
    for _ in range(1, depth):
        order.append((2 * order[-1] + [[1], [2]]).ravel())
    nodes = np.concatenate(order)
    bitsets = (row_sets or RowSets(bins)).above(feature[nodes], cut[nodes])
    bitsets[0] = 255
    for level in range(depth):
        parents = bitsets[: 2**level]
        right = bitsets[2**level : 2 ** (level + 1)]
        right &= parents
        row_nodes += row_nodes
        row_nodes += np.unpackbits(np.bitwise_or.reduce(right), count=len(row_nodes))
        if level + 1 < depth:
            parents ^= right
    return row_nodes


def _leaf_score(sums: np.ndarray, penalty: float) -> np.ndarray:
    return np.square(sums.real) / (sums.imag + penalty)


def _squared_error_reduction(children: np.ndarray) -> np.ndarray:
    """Return the squared error reduction from fitting a mean per child; 0 if either is empty."""
    sizes = children.imag
    means = children.real / np.maximum(sizes, 1)
    return (
        np.square(means[:, 0] - means[:, 1])
        * sizes.prod(1)
        / np.maximum(sizes.sum(1), 1)
    )
