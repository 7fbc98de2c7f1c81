"""Histogram aggregation over a block's rows, for multiple features and weights at once."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np

from panelcast.models.descent import RowSets

# A joint histogram with this many cells still fits in the CPU's L1 cache.
MAX_JOINT_CELLS = 4096
_LARGEST_SEED = 2**64 - 1

# A block's row counts by feature and bin, and the distinct codes of each low-cardinality bundle.
CountCache = tuple[np.ndarray, list[np.ndarray | None]]


class RowSample(NamedTuple):
    """A boolean mask of sampled rows and its cache key. Samples with equal keys are identical."""

    key: tuple
    is_sampled: np.ndarray


class FeatureBundles:
    """Per-block state shared across models: binned features, row samples and sample counts.

    Adjacent features are bundled into one integer code per row. A single pass aggregates rows by
    that code, and each feature's histogram is a marginal of the resulting joint histogram.

    Args:
        count_cache: The :attr:`tally` from an earlier pass over the same block, to skip recounting.
    """

    def __init__(
        self,
        bins: np.ndarray,
        seeds: np.ndarray,
        n_bins: Sequence[int],
        count_cache: CountCache | None = None,
    ) -> None:
        self.bins = bins
        self._seeds = seeds
        self._n_bins = n_bins
        self.sets = RowSets(bins)
        self.tally = count_cache or self._count_all()
        self._all_counts, self._few_codes = self.tally
        self._samples: dict[tuple, RowSample] = {}
        self._counts: dict[tuple, np.ndarray] = {}

    def sample(self, multiplier: np.uint64, threshold: np.uint64) -> RowSample:
        """Sample the rows whose seed times ``multiplier`` is at most ``threshold``."""
        key = (multiplier, threshold) if threshold < _LARGEST_SEED else ()
        if key not in self._samples:
            self._samples[key] = RowSample(key, multiplier * self._seeds <= threshold)
        return self._samples[key]

    def counts(self, sample: RowSample) -> np.ndarray:
        """Count the sampled rows by feature and bin."""
        if sample.key not in self._counts:
            excluded_rows = np.flatnonzero(~sample.is_sampled)
            self._counts[sample.key] = self._all_counts - self._margins(
                np.bincount(codes.take(excluded_rows), None, math.prod(shape))
                for shape, codes in self._codes
            )
        return self._counts[sample.key]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of all rows by feature and bin."""

        def sum_by_code(codes: np.ndarray, n_cells: int) -> np.ndarray:
            joint_hist = np.zeros(n_cells, weights.dtype)
            np.add.at(joint_hist, codes, weights)
            return joint_hist

        return self._margins(
            sum_by_code(codes, math.prod(shape)) for shape, codes in self._codes
        )

    def add_by_node(
        self,
        histograms: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        weights: np.ndarray,
        feature_mask: np.ndarray | None = None,
    ) -> None:
        """Accumulate the weights of ``rows`` by feature and bin into zeroed per-node ``histograms``.

        A feature excluded by ``feature_mask`` may get a node's total weight in its first bin.
        """
        nodes = nodes.astype(np.min_scalar_type(histograms.size))
        flat_hist = histograms.ravel()
        node_offsets = nodes * histograms.shape[1]
        bin_mask = (
            np.ones(histograms.shape[1], bool)
            if feature_mask is None
            else feature_mask.repeat(self._n_bins)
        )
        for offset, column, code_to_bins in self._columns:
            if code_to_bins is not None:
                joint_hist = np.zeros(
                    (len(histograms), len(code_to_bins)), weights.dtype
                )
                indices = nodes * len(code_to_bins) + column.take(rows)
                np.add.at(joint_hist.ravel(), indices.astype(np.intp), weights)
                np.add.at(
                    histograms,
                    (slice(None), offset + code_to_bins),
                    joint_hist[:, :, None],
                )
            elif bin_mask[offset] or not offset:
                np.add.at(
                    flat_hist[offset:],
                    (node_offsets + column.take(rows)).astype(np.intp),
                    weights,
                )
            else:
                histograms[:, offset] = histograms[:, : self._n_bins[0]].sum(1)

    @cached_property
    def _codes(self) -> list[tuple[list[int], np.ndarray]]:
        """For each bundle, the number of bins per feature and each row's combined bin code."""
        shapes, bundle_codes = [], []
        for column, n_bins in zip(self.bins, map(int, self._n_bins)):
            if shapes and math.prod(shapes[-1]) * n_bins <= MAX_JOINT_CELLS:
                shapes[-1].append(n_bins)
                bundle_codes[-1] = bundle_codes[-1] * n_bins + column
            else:
                shapes.append([n_bins])
                bundle_codes.append(column.astype(np.uint16))
        return [
            (shape, codes.astype(np.intp)) for shape, codes in zip(shapes, bundle_codes)
        ]

    def _count_all(self) -> CountCache:
        joint_hists, sparse_codes = [], []
        for shape, codes in self._codes:
            joint_hists.append(np.bincount(codes, None, math.prod(shape)))
            distinct_codes = np.flatnonzero(joint_hists[-1])
            sparse_codes.append(
                distinct_codes
                if len(shape) > 1 and len(distinct_codes) <= sum(shape)
                else None
            )
        return self._margins(joint_hists), sparse_codes

    @cached_property
    def _columns(self) -> list[tuple[int, np.ndarray, np.ndarray | None]]:
        """Each feature's histogram offset and binned column.

        A low-cardinality bundle, such as calendar features, instead gets a single
        dictionary-encoded column and a lookup from each code to its histogram bins.
        """
        columns = []
        features = zip(np.cumsum([0, *self._n_bins]).tolist(), self.bins)
        for (shape, codes), distinct_codes in zip(self._codes, self._few_codes):
            bundle_features = list(islice(features, len(shape)))
            if distinct_codes is None:
                columns += [
                    (offset, column, None) for offset, column in bundle_features
                ]
                continue
            code_to_bins = np.column_stack(
                np.unravel_index(distinct_codes, shape)
            ) + np.cumsum([0, *shape[:-1]])
            ranks = np.zeros(math.prod(shape), np.min_scalar_type(len(distinct_codes)))
            ranks[distinct_codes] = np.arange(len(distinct_codes))
            columns.append((bundle_features[0][0], ranks.take(codes), code_to_bins))
        return columns

    def _margins(self, joint_hists: Iterable[np.ndarray]) -> np.ndarray:
        marginals = []
        for (shape, _), joint_hist in zip(self._codes, joint_hists):
            for n_bins in shape[:-1]:
                joint_hist = joint_hist.reshape(n_bins, -1)
                marginals.append(joint_hist.sum(1))
                joint_hist = joint_hist.sum(0)
            marginals.append(joint_hist)
        return np.concatenate(marginals)
