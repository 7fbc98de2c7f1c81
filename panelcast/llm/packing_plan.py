"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Items of equal length are interchangeable, so both steps operate on counts and return patterns with
a bin count for each. Runtime and plan size depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A group of ``n_bins`` identical bins, each with ``contents[length]`` items per length."""

    contents: Mapping[int, int]
    n_bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that together pack exactly ``counts[length]`` items of each length."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter[int]]:
    """Fix bins that are guaranteed to appear in some optimal packing (Martello and Toth, 1990).

    Of two bins containing a given item, A dominates B if B's items can be partitioned so that each
    group is no larger than a distinct item of A. A bin of up to three items that dominates all
    others is fixed. Removing items only removes alternatives, so the bin is repeated as often as
    the counts allow. Returns the fixed bins and the remaining item counts.
    """
    remaining, fixed = +Counter(counts), []
    # Four items per length are enough: more would not change any dominance check below.
    items = [
        length for length in sorted(remaining) for _ in range(min(remaining[length], 4))
    ]
    n_fixed = None
    while n_fixed != len(fixed):
        n_fixed = len(fixed)
        for length in sorted(remaining, reverse=True):
            while remaining[length]:
                i = bisect_left(items, length)
                dominant_items = _find_dominant_items(
                    items[:i] + items[i + 1 :], capacity - length
                )
                if dominant_items is None:
                    break
                contents = Counter([length, *dominant_items])
                n_bins = min(remaining[size] // n for size, n in contents.items())
                fixed.append(Pattern(contents, n_bins))
                for size, n in contents.items():
                    remaining[size] -= n * n_bins
                    equal_range = slice(
                        bisect_left(items, size), bisect_right(items, size)
                    )
                    items[equal_range] = [size] * min(remaining[size], 4)
    return fixed, +remaining


def _find_dominant_items(items: list[int], free_space: int) -> list[int] | None:
    """Return a provably dominant set of items that fits ``free_space``, or None if none is found.

    ``items`` must be sorted in ascending order.
    """
    candidates = items[: bisect_right(items, free_space)]
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or sum(candidates[:2]) > free_space
    ):
        return candidates[-1:]
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None

    # Pairs fit but triples do not, so pair each item with the largest preceding item that fits.
    pairs = [
        (larger, candidates[n_feasible - 1])
        for i, larger in enumerate(candidates)
        if (n_feasible := bisect_right(candidates, free_space - larger, hi=i))
    ]
    largest = candidates[-1]
    second = max((smaller for larger, smaller in pairs if larger == largest), default=0)
    if all(
        smaller <= second or larger + smaller <= largest for larger, smaller in pairs
    ):
        return [largest, second] if second else [largest]
    return None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack items longest first, each into the bin where it leaves the least free space."""
    bins: list[tuple[int, Pattern]] = []

    def insert_bins(free_space: int, contents: Mapping[int, int], n_bins: int) -> None:
        if contents and n_bins:
            insort(
                bins,
                (free_space, Pattern(contents, n_bins)),
                key=lambda entry: entry[0],
            )

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            i = bisect_left(bins, length, key=lambda entry: entry[0])
            free_space, best = (
                bins.pop(i) if i < len(bins) else (capacity, Pattern({}, remaining))
            )
            # The chosen bin remains the best fit until no more items of this length fit in it.
            per_bin = min(free_space // length, remaining)
            n_filled = min(best.n_bins, remaining // per_bin)
            insert_bins(free_space, best.contents, best.n_bins - n_filled)
            insert_bins(
                free_space - per_bin * length,
                {**best.contents, length: per_bin},
                n_filled,
            )
            remaining -= per_bin * n_filled
    return [pattern for _, pattern in bins]
