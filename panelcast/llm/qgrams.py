"""Approximate substring search using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of ``m`` characters that matches with at most ``k`` edits shares at
least ``m + 1 - (k + 1) * q`` q-grams with the matched substring, all on ``k + 1`` adjacent
diagonals of the alignment matrix. Counting shared q-grams in diagonal bands that overlap by that
amount therefore produces no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import NormalizedTexts, expand_counts, fold
from panelcast.llm.batches import slices_by_size

# Maximum number of q-gram hits and candidate regions held in memory at once.
MAX_HITS, MAX_REGIONS = 1 << 21, 1 << 14
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchSettings:
    """Approximate matching settings. Case, punctuation and whitespace are always normalized.

    Attributes:
        window: Sliding window size in characters. Windows overlap by half, so an excerpt of 1.5
            times this length is always found. Passages shorter than a window are matched whole.
        error_rate: Edits allowed per window character, capped so that one q-gram stays intact.
        q: Characters per q-gram. Shorter passages cannot be matched reliably and are skipped.
    """

    window: int = 100
    error_rate: float = 0.08
    q: int = 10

    def __post_init__(self) -> None:
        if self.q < 1 or not 0 <= self.max_edits < self.window // self.q:
            raise ValueError(
                f"so many edits could spoil every q-gram of a window: {self}"
            )

    @property
    def max_edits(self) -> int:
        return int(self.error_rate * self.window)


class PassageIndex:
    """Inverted q-gram index over passage windows. Uses about 25 bytes per character."""

    def __init__(self, passages: list[str], settings: MatchSettings) -> None:
        self.matching, q = settings, settings.q
        normalized = fold(passages, _normalize_character)
        self.codes = normalized.codes

        # Per window: passage index, start offset in codes, length, edit budget and q-gram threshold.
        sizes = np.diff(normalized.offsets) - 2
        stride = max(settings.window // 2, 1)
        max_start = np.maximum(sizes - settings.window, 0)
        self.passage, ordinal = expand_counts(
            np.where(sizes < q, 0, -(-max_start // stride) + 1)
        )
        relative_start = np.minimum(ordinal * stride, max_start[self.passage])
        self.start = normalized.offsets[self.passage] + 1 + relative_start
        self.length = np.minimum(sizes[self.passage], settings.window)
        rate_budget = (settings.error_rate * self.length).astype(int)
        self.budget = np.minimum(rate_budget, self.length // q - 1)
        self.min_shared = self.length + 1 - (self.budget + 1) * q

        # Build a posting list of (window, offset) entries for each distinct q-gram.
        window, offset = expand_counts(self.length - q + 1)
        hashes = _qgram_hashes(self.codes, q)[self.start[window] + offset]
        order = np.argsort(hashes)
        self.postings = (window * settings.window + offset)[order].astype(np.int32)
        self.hashes, posting_starts = np.unique(hashes[order], return_index=True)
        self.first_posting = np.append(posting_starts, len(order)).astype(np.int32)
        self.shift = 32 - min(len(self.hashes).bit_length() + 5, 25)
        self.may_have = np.zeros(1 << 32 - self.shift, bool)
        self.may_have[self.hashes >> self.shift] = True

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """Return a list of (passage index, start, end, edit distance) matches for each text.

        Overlapping windows of a passage are merged into one span with their minimum edit distance.
        """
        normalized = fold(texts, _normalize_character)
        spans = [[] for _ in texts]
        regions = np.unique(
            np.hstack([np.empty((3, 0), int), *self._regions(normalized)]), axis=1
        )
        chunks = np.array_split(regions, regions.shape[1] // MAX_REGIONS + 1, axis=1)
        matches = np.hstack([self._align(normalized, *chunk) for chunk in chunks])
        for text, passage, start, end, edits in np.unique(matches, axis=1).T.tolist():
            if (
                spans[text]
                and spans[text][-1][0] == passage
                and start <= spans[text][-1][2]
            ):
                _, start, prev_end, prev_edits = spans[text].pop()
                end = max(end, prev_end)
                edits = min(edits, prev_edits)
            spans[text].append((passage, start, end, edits))
        return spans

    def _regions(self, normalized: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield the window, text and first diagonal of bands that meet the q-gram threshold."""
        hashes = _qgram_hashes(normalized.codes, self.matching.q)
        pos = np.flatnonzero(self.may_have.take(hashes >> self.shift))
        entry = np.minimum(
            np.searchsorted(self.hashes, hashes[pos]), len(self.hashes) - 1
        )
        is_shared = self.hashes[entry] == hashes[pos]
        pos, entry = pos[is_shared], entry[is_shared]
        posting_starts = self.first_posting[entry]
        n_hits = self.first_posting[entry + 1] - posting_starts
        texts = normalized.text_at(pos)

        # Count hits per bin of diagonals; a band is two bins. Pad texts so no band spans two texts.
        bin_width = self.matching.max_edits + 1
        padding = self.matching.window + 2 * bin_width
        padded_starts = normalized.offsets + 2 * padding * np.arange(
            len(normalized.offsets)
        )
        pos = pos + 2 * padding * texts + padding
        n_bins = padded_starts[-1] // bin_width + 1
        for batch in slices_by_size(n_hits, MAX_HITS):
            batch = slice(
                batch.start, np.searchsorted(pos, pos[batch.stop - 1] + padding)
            )
            qgram_idx, hit_idx = expand_counts(n_hits[batch])
            postings = self.postings[posting_starts[batch][qgram_idx] + hit_idx].astype(
                int
            )
            window, offset = np.divmod(postings, self.matching.window)
            bins = window * n_bins + (pos[batch][qgram_idx] - offset) // bin_width
            bins, n_shared = np.unique(bins, return_counts=True)
            n_shared[:-1] += n_shared[1:] * (np.diff(bins) == 1)
            is_candidate = n_shared >= self.min_shared[bins // n_bins]
            window, first_bin = np.divmod(bins[is_candidate], n_bins)
            text = (
                np.searchsorted(padded_starts, first_bin * bin_width, side="right") - 1
            )
            yield np.stack(
                [window, text, first_bin * bin_width - 2 * padding * text - padding]
            )

    def _align(
        self,
        normalized: NormalizedTexts,
        window: np.ndarray,
        text: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Align candidate regions; return text, passage, start, end and edits if within budget."""
        max_edits = self.matching.max_edits
        width = 3 * max_edits + 1
        offsets = np.arange(width)
        band_start = diagonal - max_edits
        first = normalized.offsets[text] + 1
        last = normalized.offsets[text + 1] - 2
        length = self.length[window]

        # Each DP cell packs edits * width + the starting band offset, so one minimum tracks both.
        dp_row = np.tile(offsets, (len(window), 1))
        for row in range(length.max(initial=0)):
            columns = (band_start + row)[:, None] + offsets
            expected = self.codes.take(self.start[window] + row, mode="clip")[:, None]
            is_equal = normalized.codes.take(columns, mode="clip") == expected
            is_equal &= (columns >= first[:, None]) & (columns <= last[:, None])
            next_row = dp_row + width * ~is_equal
            np.minimum(next_row[:, :-1], dp_row[:, 1:] + width, out=next_row[:, :-1])
            next_row = (
                np.minimum.accumulate(next_row - width * offsets, axis=1)
                + width * offsets
            )
            dp_row = np.where((row < length)[:, None], next_row, dp_row)

        edits, start_offset = np.divmod(dp_row.min(1), width)
        start = np.clip(band_start + start_offset, first, last)
        end = np.clip(band_start + dp_row.argmin(1) + length - 1, first, last)
        spans = normalized.original(start, text), normalized.original(end, text) + 1
        is_match = edits <= self.budget[window]
        return np.stack([text, self.passage[window], *spans, edits])[:, is_match]


def _normalize_character(character: str) -> str:
    return character.casefold()[0] if character.isalnum() else " "


def _qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add candidate regions to verify."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes
