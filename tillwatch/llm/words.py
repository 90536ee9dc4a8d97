"""Vectorized word and shingle hashing for batches of texts within a task.

Texts are UTF-8 bytes. A *folding table* is a byte translation table applied first: any byte it maps to a space is
a word delimiter.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LANE_BYTES = 8
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_folding_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


FOLD_CASE = _build_folding_table(string.whitespace)
FOLD_CASE_AND_PUNCTUATION = _build_folding_table(string.whitespace + string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of ``data`` with one little-endian uint64 per byte offset."""
    return np.ndarray(max(len(data) - LANE_BYTES + 1, 0), "<u8", data, strides=(1,))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in ``data``. The words of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], folding_table: bytes) -> WordSpans:
        data = b" ".join([b"", *texts, b" " * LANE_BYTES]).translate(folding_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = np.ascontiguousarray(word_boundaries[::2])
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(
            data,
            starts,
            word_boundaries[1::2] - starts,
            starts.searchsorted(text_starts),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = mix64(
            self._lane(self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > LANE_BYTES)
        extra_lanes = (lengths[long_idx] - 1) // LANE_BYTES
        word_idx = np.repeat(long_idx, extra_lanes)
        offsets = LANE_BYTES * concatenated_ranges(np.ones_like(long_idx), extra_lanes)
        lane_values = self._lane(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(lane_values) + offsets.astype(np.uint64))
        )
        return hashes

    def _lane(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self.data)[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, LANE_BYTES)]
        )


def shingle_hashes(
    texts: Sequence[bytes], width: int, folding_table: bytes
) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's ``shingle_set`` in ascending order."""
    words = WordSpans.of(texts, folding_table)
    word_counts = np.diff(words.bounds)
    # Zero padding stops shingles from spanning two texts, and completes the single shingle of a short text.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    windows = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows *= GOLDEN_RATIO_64
        windows += padded[offset : offset + len(windows)]
    windows = mix64(windows)

    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_hashes = (
        np.sort(windows[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def shingle_set(
    text: bytes, width: int, folding_table: bytes
) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. A shorter text has one shingle, and a text with no words has none."""
    words = text.translate(folding_table).split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
