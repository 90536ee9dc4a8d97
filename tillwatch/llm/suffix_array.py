"""Suffix array construction for one text block using DC3, difference cover modulo 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from tillwatch.llm.words import LANE_BYTES, sliding_uint64_view, run_starts

_BITS = 21
MAX_SYMBOLS = (1 << _BITS) - 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbol values and count must be between 1 and ``MAX_SYMBOLS``.

    Positions that are not multiples of 3 form the sample. Its triples are sorted and ranked, and the string of
    ranks is sorted recursively unless all are unique. Any two suffixes reach sampled positions together within
    two steps, so the sample's ranks are enough to sort the remaining suffixes and merge them in.
    """
    size = len(symbols)
    if max(size, symbols.max(initial=0)) > MAX_SYMBOLS:
        raise ValueError(
            f"A block may have at most {MAX_SYMBOLS} symbols, so that a triple fits in one number."
        )
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # The first half may end with an empty suffix as a sentinel, so comparisons never cross into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_triples(text[sample], text[sample + 1], text[sample + 2])
    order = triples.argsort()
    group_starts = run_starts(triples[order])
    if len(group_starts) < len(sample):
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.repeat(
            np.arange(1, len(group_starts) + 1),
            np.diff(group_starts, append=len(sample)),
        )
        order = suffix_array(triple_ranks)
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    one_step_keys = _pack_triples(0, text[:-1], rank[1:])
    two_step_keys = _pack_triples(text[:-2], text[1:-1], rank[2:])
    sorted_mod0 = 3 * one_step_keys[:size:3].argsort()
    is_mod1 = sorted_sample % 3 == 1
    merge_positions = (
        np.arange(len(sorted_mod0))
        + one_step_keys[sorted_sample[is_mod1]].searchsorted(one_step_keys[sorted_mod0])
        + two_step_keys[sorted_sample[~is_mod1]].searchsorted(
            two_step_keys[sorted_mod0]
        )
    )
    merged = np.full(size, -1)
    merged[merge_positions] = sorted_mod0
    merged[merged < 0] = sorted_sample
    return merged


def equal_to_previous(
    data: bytes, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``prefix_length`` bytes (at least 8) match the previous entry's."""
    lanes = sliding_uint64_view(data)
    candidates = np.arange(1, len(suffixes))
    for offset in [
        prefix_length - LANE_BYTES,
        *range(0, prefix_length - LANE_BYTES, LANE_BYTES),
    ]:
        candidates = candidates[
            lanes[suffixes[candidates] + offset]
            == lanes[suffixes[candidates - 1] + offset]
        ]
    is_equal = np.zeros(len(suffixes), bool)
    is_equal[candidates] = True
    return is_equal


def _pack_triples(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return (first << _BITS | second) << _BITS | third
