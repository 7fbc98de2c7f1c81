"""NumPy representations of text: UTF-8 bytes, token hashes and normalized code points."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
ASCII_WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-dependent hash."""
    return left * _GOLDEN + right


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each entry's group index and zero-based position in its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every token and the offsets that delimit each text's tokens.

    A token is a maximal run of bytes of the same class. Class 0 bytes are separators only.
    """
    data, offsets = utf8_bytes(texts)
    classes = byte_classes[data]
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    tokens = np.flatnonzero(classes[bounds[:-1]])
    starts = bounds[tokens]
    return _hash_spans(data, starts, bounds[tokens + 1] - starts), np.searchsorted(
        starts, offsets
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing position-dependent hashes of its 8-byte lanes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read_lanes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return uint64_windows[positions] << (8 * np.maximum(8 - bytes_left, 0)).view(
            np.uint64
        )

    hashes = mix64(chain(lengths.view(np.uint64), read_lanes(starts, lengths)))
    long_spans = np.flatnonzero(lengths > 8)
    group_ids, lane_indices = expand_counts((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[group_ids]
    lane_offsets = 8 * (lane_indices + 1)
    tail_lanes = read_lanes(
        starts[span_ids] + lane_offsets, lengths[span_ids] - lane_offsets
    )
    np.add.at(hashes, span_ids, mix64(mix64(lane_offsets.view(np.uint64)) + tail_lanes))
    return hashes


class NormalizedTexts(NamedTuple):
    """Concatenated texts as code points, each with one space before, between and after its words.

    Attributes:
        offsets: The start of each text in ``codes``, followed by the end of the last text.
        sources: The position of each entry of ``codes`` before normalization.
    """

    codes: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray

    def as_string(self) -> str:
        return self.codes.tobytes().decode("utf-32-le")

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def original(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Map normalized positions back to code point offsets in their original texts."""
        return self.sources[positions] - self.sources[self.offsets[text_indices]] - 1

    def word_counts(self) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(self.codes == SPACE), self.offsets))
            - 1
        )


def translate(codes: np.ndarray, replace_char: Callable[[str], str]) -> np.ndarray:
    """Map code points through ``replace_char``, called once per value. Empty results become 0."""
    alphabet = [*range(128), *np.unique(codes[codes > 127]).tolist()]
    table = np.zeros(alphabet[-1] + 1, np.uint32)
    table[alphabet] = [ord(replace_char(chr(code)) or "\0") for code in alphabet]
    return table[codes]


def fold(texts: list[str], normalize_char: Callable[[str], str]) -> NormalizedTexts:
    """Normalize texts by replacing or dropping each character. Word separators become a space."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    codes = translate(codes, normalize_char)

    starts = np.cumsum([0, *(len(text) + 2 for text in texts)])
    sources = np.flatnonzero(codes != 0)
    is_space = codes[sources] == SPACE
    keep_mask = np.ones(len(sources), bool)
    keep_mask[1:] = ~(is_space[1:] & is_space[:-1])
    keep_mask[np.searchsorted(sources, starts[:-1])] = True
    sources = sources[keep_mask]
    return NormalizedTexts(codes[sources], np.searchsorted(sources, starts), sources)
