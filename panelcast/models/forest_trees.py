"""Level-wise random forest training, with one Spark job per level across all trees.

Each task aggregates its rows one tree at a time, so the active histograms stay in the CPU cache.
Spark shuffles the histograms by tree, and only the best splits are collected to the driver. Each
row stores one byte per tree for its bootstrap count; node assignments are recomputed on every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from panelcast.models.descent import RowSets
from panelcast.models.forest_draws import candidate_features, tree_sampling_order
from panelcast.models.trees import nodes_reached
from panelcast.models.workers import PickledWithCode, tune_worker_memory

# Histogram memory budget per pass. Nodes that do not fit are deferred to a later pass.
MAX_PASS_BYTES = 256 * 2**20
_CELL_BYTES = 3 * 8
# Beyond this depth there are so many nodes that per-row traversal is cheaper than using row sets.
_SET_LEVELS = 8

# One partition's training data: bin indices by feature, targets, and bootstrap counts by tree.
Bag = tuple[np.ndarray, np.ndarray, np.ndarray]
# Sparse histograms: a bitmask of non-empty cells, their counts, and ``sum + 1j * sum_of_squares``.
Histograms = tuple[np.ndarray, np.ndarray, np.ndarray]


class Trees(NamedTuple):
    """Flat node arrays for all trees, roots first. Both children of a leaf point to the leaf."""

    n_trees: int
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def leaves(self, tree_id: int, row_sets: RowSets) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's leaf IDs and, for each row in a block, an index into those IDs."""
        levels = [np.array([tree_id])]
        n_levels = min(self.depth, _SET_LEVELS)
        for _ in range(n_levels):
            levels.append(self.children[levels[-1]].ravel())
        top_ids = np.concatenate(levels)
        bins = row_sets.bins
        positions = nodes_reached(
            bins, self.feature[top_ids], self.cut[top_ids], n_levels, row_sets
        )
        if n_levels == self.depth:
            return levels[-1], positions
        node_ids = levels[-1].take(positions)
        for _ in range(n_levels, self.depth):
            goes_right = (
                bins[self.feature[node_ids], np.arange(len(node_ids))]
                > self.cut[node_ids]
            )
            node_ids = self.children[node_ids, goes_right.astype(np.intp)]
        return np.unique(node_ids, return_inverse=True)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the mean prediction across trees for ``bins`` of shape (features, rows)."""
        row_sets = RowSets(bins)
        assignments = (
            self.leaves(tree_id, row_sets) for tree_id in range(self.n_trees)
        )
        return (
            sum(self.value[leaf_ids].take(idx) for leaf_ids, idx in assignments)
            / self.n_trees
        )


class _OpenLeaves(NamedTuple):
    """One tree's open leaves (those to be split), with their candidate features and moments.

    Moments are the count, sum and sum of squares of the bootstrap-sampled targets.
    """

    nodes: np.ndarray
    features: np.ndarray
    moments: np.ndarray


class _Splits(NamedTuple):
    """The best split for each open leaf, with the moments of the leaf and its two children."""

    pays: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    moments: np.ndarray
    sides: np.ndarray


_NODE = np.dtype(
    [(name, np.intp) for name in ("tree", "level", "feature", "cut")]
    + [("children", np.intp, 2), ("moments", float, 3)]
)


def grow_forest(
    bags: RDD[Bag],
    n_bins: np.ndarray,
    *,
    n_trees: int,
    max_depth: int,
    n_tried: int,
    min_leaf_rows: int,
    seed: int,
) -> Trees:
    """Split leaves in LIFO order until they are pure, reach ``max_depth`` or yield no gain."""
    nodes = _make_leaves(0, np.arange(n_trees), 0, 0)
    pending, n_draws = np.arange(n_trees)[::-1], 0
    while len(pending):
        draw_indices = range(n_draws, n_draws + len(pending))
        features = candidate_features(seed, draw_indices, len(n_bins), n_tried)
        cumulative_bytes = _CELL_BYTES * n_bins[features].sum(1).cumsum()
        n_open = max(1, np.count_nonzero(cumulative_bytes <= MAX_PASS_BYTES))
        # The first deferred leaf also consumes a random draw.
        n_draws += min(n_open + 1, len(pending))
        tree_ids, opened = nodes["tree"][pending[:n_open]], {}
        for tree_id in tree_sampling_order(set(tree_ids.tolist())):
            idx = np.flatnonzero(tree_ids == tree_id)
            opened[tree_id] = _OpenLeaves(
                pending[idx], features[idx], nodes["moments"][pending[idx]]
            )

        splits_by_tree = _best_splits(
            bags, _as_trees(nodes, n_trees), opened, n_bins, min_leaf_rows
        )
        splits = _Splits(
            *map(np.concatenate, zip(*(splits_by_tree[tree_id] for tree_id in opened)))
        )
        parents = np.concatenate([open_leaves.nodes for open_leaves in opened.values()])
        children = _apply_splits(nodes, parents, splits, max_depth)
        is_impure = np.abs(_variance(*children["moments"].T)) >= np.finfo(float).eps
        splittable = len(nodes) + np.flatnonzero(
            is_impure & (children["level"] < max_depth)
        )
        nodes = np.append(nodes, children)
        pending = np.append(splittable[::-1], pending[n_open:])
    return _as_trees(nodes, n_trees)


def _best_splits(
    bags: RDD[Bag],
    trees: Trees,
    opened: Mapping[int, _OpenLeaves],
    n_bins: np.ndarray,
    min_rows: int,
) -> dict[int, _Splits]:
    """Find the best splits in one pass, merging partitions in order for deterministic rounding."""
    broadcast = bags.context.broadcast(PickledWithCode((trees, opened)))
    max_bins = int(n_bins.max())

    def build_histograms(
        partition_id: int, partition_bags: Iterable[Bag]
    ) -> Iterator[tuple]:
        tune_worker_memory()
        trees, opened = broadcast.value
        open_idx_by_node = np.full(len(trees.value), -1, np.int32)
        for open_leaves in opened.values():
            open_idx_by_node[open_leaves.nodes] = np.arange(len(open_leaves.nodes))
        for bins, target, weights in partition_bags:
            row_sets = RowSets(bins)
            for tree_id, open_leaves in opened.items():
                bag, (leaf_ids, leaf_idx) = (
                    bins,
                    target,
                    weights[tree_id],
                ), trees.leaves(tree_id, row_sets)
                yield (tree_id, partition_id), _count(
                    bag,
                    leaf_idx,
                    open_idx_by_node[leaf_ids],
                    open_leaves.features,
                    max_bins,
                )

    def select_splits(partials: Iterable[tuple]) -> Iterator[tuple[int, _Splits]]:
        tune_worker_memory()
        _, opened = broadcast.value
        for tree_id, parts in groupby(partials, key=lambda pair: pair[0][0]):
            histograms = _merge_histograms(
                (part for _, part in parts), (*opened[tree_id].features.shape, max_bins)
            )
            yield tree_id, _choose(histograms, opened[tree_id], n_bins, min_rows)

    n_partitions = min(len(opened), max(2, bags.getNumPartitions()))
    histograms_rdd = bags.mapPartitionsWithIndex(
        build_histograms
    ).repartitionAndSortWithinPartitions(n_partitions, partitionFunc=lambda key: key[0])
    splits_by_tree = histograms_rdd.mapPartitions(select_splits).collectAsMap()
    histograms_rdd.cleanShuffleDependencies()
    broadcast.destroy()
    return splits_by_tree


def _count(
    bag: Bag,
    leaf_idx: np.ndarray,
    open_idx: np.ndarray,
    features: np.ndarray,
    max_bins: int,
) -> Histograms:
    """Aggregate one tree's sampled rows by open leaf, candidate feature and bin, in row order.

    ``open_idx`` maps each leaf index to its row in ``features``, or -1 if the leaf is not open.
    """
    bins, target, weights = bag
    rows = np.flatnonzero(weights > 0)
    target = target.take(rows)
    row_counts = weights.take(rows).astype(np.int32)
    row_sums = np.empty(len(rows), complex)
    np.multiply(row_counts, target, out=row_sums.real)
    np.multiply(row_sums.real, target, out=row_sums.imag)

    # Rows in non-open leaves go to a trailing dummy histogram, which is cheaper than filtering.
    n_cells = features.size * max_bins
    cells_per_leaf = features.shape[1] * max_bins
    counts, sums = (
        np.zeros(n_cells + cells_per_leaf, dtype) for dtype in (np.int32, complex)
    )
    offsets = np.where(open_idx < 0, n_cells, open_idx * cells_per_leaf)
    offsets = offsets.astype(np.min_scalar_type(len(counts)))
    for candidate, cell_idx in enumerate(
        _histogram_indices(bins, rows, leaf_idx, offsets, features[open_idx])
    ):
        np.add.at(counts[candidate * max_bins :], cell_idx, row_counts)
        np.add.at(sums[candidate * max_bins :], cell_idx, row_sums)
    counts, sums = counts[:n_cells], sums[:n_cells]
    is_nonempty = counts > 0
    counts = counts.compress(is_nonempty).astype(np.min_scalar_type(counts.max()))
    return np.packbits(is_nonempty), counts, sums.compress(is_nonempty)


def _histogram_indices(
    bins: np.ndarray,
    rows: np.ndarray,
    leaf_idx: np.ndarray,
    offsets: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each row's cell index (leaf offset + bin) per candidate feature, reusing one buffer."""
    cell_idx = np.empty(len(rows), np.intp)
    if len(candidates) == 1:
        for feature in candidates[0]:
            cell_idx[:] = offsets[0] + bins[feature].take(rows)
            yield cell_idx
        return
    sampled_leaf_idx = leaf_idx.take(rows).astype(np.intp)
    row_offsets = offsets.take(sampled_leaf_idx)
    for feature_offsets in candidates.T * bins.shape[1]:
        # Indices are always in range, but only a non-raising mode writes to ``out`` unbuffered.
        feature_offsets.take(sampled_leaf_idx, out=cell_idx, mode="clip")
        cell_idx += rows
        cell_idx[:] = row_offsets + bins.take(cell_idx)
        yield cell_idx


def _merge_histograms(
    parts: Iterable[Histograms], shape: tuple[int, ...]
) -> np.ndarray:
    """Merge sparse partial histograms into dense counts, sums and sums of squares per cell."""
    counts = np.zeros(shape)
    sums = np.zeros(shape, complex)
    for bitmask, partial_counts, partial_sums in parts:
        nonempty_idx = np.flatnonzero(np.unpackbits(bitmask).view(bool))
        counts.ravel()[nonempty_idx] += partial_counts
        sums.ravel()[nonempty_idx] += partial_sums
    return np.array([counts, sums.real, sums.imag])


def _choose(
    histograms: np.ndarray, open_leaves: _OpenLeaves, n_bins: np.ndarray, min_rows: int
) -> _Splits:
    """Select the split with the largest variance reduction per leaf, taking the first on ties."""
    left = histograms.cumsum(3)
    open_idx = np.arange(len(open_leaves.nodes))
    moments = open_leaves.moments
    right = left[..., -1:] - left
    if not moments.any():
        # A root has no parent split to supply its moments, so derive them from the histogram.
        candidate = (n_bins[open_leaves.features] > 1).argmax(1)
        moments = (left + right)[:, open_idx, candidate, 0].T
    n_samples = np.maximum(left[0] + right[0], 1)
    gain = _variance(*moments.T)[:, None, None]
    for side in (left, right):
        gain = gain - side[0] / n_samples * _variance(*side)
    gain[np.minimum(left[0], right[0]) < min_rows] = 0
    candidate, cut = np.divmod(
        gain.reshape(len(open_idx), -1).argmax(1), histograms.shape[3]
    )
    child_moments = np.stack(
        [side[:, open_idx, candidate, cut].T for side in (left, right)], axis=1
    )
    return _Splits(
        gain[open_idx, candidate, cut] > 0,
        open_leaves.features[open_idx, candidate],
        cut,
        moments,
        child_moments,
    )


def _apply_splits(
    nodes: np.ndarray, parents: np.ndarray, splits: _Splits, max_depth: int
) -> np.ndarray:
    """Apply positive-gain splits to ``nodes`` in place and return the new leaves to append."""
    nodes["moments"][parents] = splits.moments
    should_split = splits.pays & (nodes["level"][parents] < max_depth)
    parents = parents[should_split]
    nodes["feature"][parents], nodes["cut"][parents] = (
        splits.feature[should_split],
        splits.cut[should_split],
    )
    nodes["children"][parents] = len(nodes) + np.arange(2 * len(parents)).reshape(-1, 2)
    parent_nodes = nodes[parents.repeat(2)]
    child_moments = splits.sides[should_split].reshape(-1, 3)
    return _make_leaves(
        len(nodes), parent_nodes["tree"], parent_nodes["level"] + 1, child_moments
    )


def _make_leaves(
    first_node_id: int,
    tree_ids: np.ndarray,
    level: np.ndarray | int,
    moments: np.ndarray | int,
) -> np.ndarray:
    leaves = np.zeros(len(tree_ids), _NODE)
    leaves["tree"], leaves["level"], leaves["moments"] = tree_ids, level, moments
    leaves["children"] = first_node_id + np.arange(len(tree_ids))[:, None]
    return leaves


def _as_trees(nodes: np.ndarray, n_trees: int) -> Trees:
    n_samples, sums, _ = nodes["moments"].T
    split_arrays = (nodes[name].copy() for name in ("feature", "cut", "children"))
    return Trees(
        n_trees,
        int(nodes["level"].max()),
        *split_arrays,
        sums / np.maximum(n_samples, 1),
    )


def _variance(
    n_samples: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> np.ndarray:
    n_samples = np.maximum(n_samples, 1)
    return (sum_squares - sums * sums / n_samples) / n_samples
