"""Content-defined chunking of texts into runs of sliding windows, within a single task.

A *window* is a fixed-length byte substring, and its *anchor* is the smallest hash of the n-grams inside it: its
minimizer (Roberts et al., 2004). Identical windows have the same anchor regardless of position, and adjacent windows
usually share one. Shuffling whole runs by anchor therefore co-locates every window with all of its duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    concatenated_ranges,
    sliding_uint64_view,
    mix64,
    run_starts,
)

MAX_RUN_WINDOWS = 1024
_CHUNK_WINDOWS = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs as parallel arrays: in the text at index ``text``, windows starting in ``[start, end)`` share ``anchor``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    texts: Sequence[bytes], window_size: int
) -> tuple[AnchorRuns, np.ndarray]:
    """Return all ``window_size``-byte windows grouped into runs, and a mask of runs that may contain duplicates."""
    data = b"".join(texts)
    text_sizes = np.array([len(text) for text in texts], np.int64)
    text_starts = np.cumsum(text_sizes) - text_sizes
    window_counts = np.maximum(text_sizes - window_size + 1, 0)
    anchors, ngram_hashes = _compute_anchors(data, window_size)

    boundaries = np.unique(
        np.concatenate([run_starts(anchors), text_starts, text_starts + window_counts])
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    text_indices = text_starts.searchsorted(starts, "right") - 1
    # Drop windows that cross a text boundary, and split long runs, which periodic text produces, into several parts.
    part_counts = np.where(
        starts < (text_starts + window_counts)[text_indices],
        -((starts - ends) // MAX_RUN_WINDOWS),
        0,
    )
    starts = np.repeat(starts, part_counts) + MAX_RUN_WINDOWS * concatenated_ranges(
        np.zeros_like(part_counts), part_counts
    )
    ends, text_indices = np.minimum(
        np.repeat(ends, part_counts), starts + MAX_RUN_WINDOWS
    ), np.repeat(text_indices, part_counts)

    def has_repeated_anchor(run_indices: np.ndarray) -> np.ndarray:
        """Flag runs whose anchor repeats. Identical windows have it at the same offset, so only these can hold both."""
        ngram_counts = (
            ends[run_indices] - starts[run_indices] + len(ngram_hashes) - len(anchors)
        )
        is_anchor = ngram_hashes[
            concatenated_ranges(starts[run_indices], ngram_counts)
        ] == np.repeat(anchors[starts[run_indices]], ngram_counts)
        return (
            np.add.reduceat(
                is_anchor, np.cumsum(ngram_counts) - ngram_counts, dtype=np.int32
            )
            > 1
        )

    run_chunks = np.array_split(np.arange(len(starts)), len(data) // _CHUNK_WINDOWS + 1)
    may_have_duplicates = np.concatenate(
        [has_repeated_anchor(run_indices) for run_indices in run_chunks]
    )
    base_offsets = text_starts[text_indices]
    return (
        AnchorRuns(
            text_indices,
            starts - base_offsets,
            ends - base_offsets,
            anchors[starts].view(np.int64),
        ),
        may_have_duplicates,
    )


def _compute_anchors(data: bytes, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window anchor and the n-gram hash at each byte offset."""
    ngram_size = max(LANE_BYTES, 1 << (window_size // 3).bit_length() - 1)
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    ngram_hashes = np.empty(len(anchors) + window_size - ngram_size, np.uint64)
    # Working in chunks that fit the CPU cache makes the repeated passes several times faster.
    for offset in range(0, len(anchors), _CHUNK_WINDOWS):
        hashes = mix64(
            sliding_uint64_view(
                data[offset : offset + _CHUNK_WINDOWS + window_size - 1]
            ).copy()
        )
        hashed_bytes = LANE_BYTES
        while hashed_bytes < ngram_size:
            hashes = mix64(
                hashes[:-hashed_bytes] * GOLDEN_RATIO_64 + hashes[hashed_bytes:]
            )
            hashed_bytes = 2 * hashed_bytes
        ngram_hashes[offset : offset + len(hashes)] = hashes
        covered_ngrams = 1
        while step := min(
            covered_ngrams, window_size - ngram_size + 1 - covered_ngrams
        ):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered_ngrams = covered_ngrams + step
        anchors[offset : offset + len(hashes)] = hashes
    return anchors, ngram_hashes
