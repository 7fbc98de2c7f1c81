"""Cached bitsets of the rows that go right at each split, shared by all trees applied to a block."""

from __future__ import annotations

import numpy as np


class RowSets:
    """Bitsets over a block's rows, with one bit per row. Each is computed lazily and cached."""

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = bins
        self._highest = bins.max(1, initial=0).astype(np.intp)
        self._starts = np.append(0, np.cumsum(self._highest + 1))
        self._sets = np.empty((self._starts[-1], (bins.shape[1] + 7) // 8), np.uint8)
        self._is_known = np.zeros(len(self._sets), bool)

    def above(self, features: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
        """Return, for each split, the bitset of rows whose feature bin exceeds the split bin."""
        indices = self._starts[features] + np.minimum(
            split_bins, self._highest[features]
        )
        cache_misses = np.flatnonzero(~self._is_known[indices])
        for index, split in dict(
            zip(indices[cache_misses].tolist(), cache_misses.tolist())
        ).items():
            self._sets[index] = np.packbits(
                self.bins[features[split]] > int(split_bins[split])
            )
        self._is_known[indices] = True
        return self._sets.take(indices, axis=0)
