"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a small combination of length classes that fills a sequence. All patterns are enumerated, their repeat
counts are fitted to the histogram and rounded, and the remaining pieces are packed by best-fit decreasing. Pieces
of equal length are interchangeable, so the cost depends on the capacity rather than the corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

LENGTH_CLASSES = 128
PIECES_PER_PATTERN = 3


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences: ordered ``(length, copies)`` runs, with ``room`` tokens unused."""

    runs: tuple[tuple[int, int], ...]
    repeats: int
    room: int
    from_pattern: bool = False


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    classes: int = LENGTH_CLASSES,
    max_pieces: int = PIECES_PER_PATTERN,
) -> list[Layout]:
    """Return layouts with exactly one slot per piece in ``histogram``, which maps lengths to counts."""
    class_width = math.ceil(capacity / classes)
    unplaced = _UnplacedPieces(histogram)
    layouts = []
    for pattern, repeats in fit_patterns(
        histogram, capacity // class_width, class_width, max_pieces
    ):
        layouts += _instantiate_pattern(
            pattern, repeats, unplaced, capacity, class_width
        )
    return _pack_best_fit_decreasing(layouts, unplaced.counts, capacity)


def enumerate_patterns(
    total: int, max_pieces: int, max_size: int | None = None
) -> Iterator[Pattern]:
    """Yield every integer partition of ``total`` into at most ``max_pieces`` non-increasing parts."""
    if total == 0:
        yield ()
    elif max_pieces:
        for first in range(
            min(total, max_size or total), math.ceil(total / max_pieces) - 1, -1
        ):
            yield from (
                (first, *rest)
                for rest in enumerate_patterns(total - first, max_pieces - 1, first)
            )


def fit_patterns(
    histogram: Mapping[int, int], classes: int, class_width: int, max_pieces: int
) -> list[tuple[Pattern, int]]:
    """Return the selected patterns and their integer repeat counts. Class c covers lengths up to ``c * class_width``.

    Each class's residual is weighted by its length, since a long unplaced piece wastes more than a short one.
    """
    patterns = list(enumerate_patterns(classes, max_pieces))
    packing_matrix = np.column_stack(
        [np.bincount(pattern, minlength=classes + 1) for pattern in patterns]
    )
    class_counts = np.zeros(classes + 2)
    for length, count in histogram.items():
        class_counts[math.ceil(length / class_width)] += count
    weights = np.arange(classes + 1) / classes
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], class_counts[:-1] * weights
        )
    )
    return [(patterns[index], int(repeats[index])) for index in np.flatnonzero(repeats)]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0, using the Lawson-Hanson active set method.

    The solution has no more positive entries than the matrix has rows, so rounding it adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, np.int64)
    tolerance = 1e-10 * np.abs(target @ matrix).max(initial=0)
    for _ in range(10 * len(matrix)):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while (
            infeasible := (
                unconstrained := np.linalg.lstsq(matrix[:, active], target)[0]
            )
            < 0
        ).any():
            current = solution[active]
            steps = np.divide(
                current,
                current - unconstrained,
                out=np.full(len(active), np.inf),
                where=infeasible,
            )
            solution[active] = np.maximum(
                current + steps.min() * (unconstrained - current), 0
            )
            solution[active[steps.argmin()]] = 0
            active = np.delete(active, steps.argmin())
        solution[active] = unconstrained
    return solution


class _UnplacedPieces:
    """Counts, by length, of the pieces not yet assigned to a slot."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = Counter(histogram)
        self._lengths = sorted(+self.counts)

    def longest(self, lower: int, upper: int, reserved: Counter) -> int | None:
        """Return the greatest length in ``(lower, upper]`` with more pieces left than ``reserved``, or ``None``."""
        candidates = self._lengths[
            bisect_right(self._lengths, lower) : bisect_right(self._lengths, upper)
        ]
        return next(
            (
                length
                for length in reversed(candidates)
                if self.counts[length] > reserved[length]
            ),
            None,
        )


def _instantiate_pattern(
    pattern: Pattern,
    repeats: int,
    unplaced: _UnplacedPieces,
    capacity: int,
    class_width: int,
) -> Iterator[Layout]:
    """Yield layouts for a pattern, consuming ``unplaced`` pieces until ``repeats`` is met or a class is exhausted.

    Most pieces are shorter than their class's upper bound, so the last slot takes the longest piece that fits.
    """
    while repeats:
        selected, remaining_capacity = Counter(), capacity
        for slot, length_class in enumerate(pattern, 1):
            max_length = (
                remaining_capacity
                if slot == len(pattern)
                else length_class * class_width
            )
            if (
                length := unplaced.longest(
                    (length_class - 1) * class_width, max_length, selected
                )
            ) is None:
                return
            selected[length] += 1
            remaining_capacity -= length
        n_sequences = min(
            repeats,
            *(unplaced.counts[length] // copies for length, copies in selected.items()),
        )
        unplaced.counts.subtract(
            {length: copies * n_sequences for length, copies in selected.items()}
        )
        repeats -= n_sequences
        yield Layout(
            tuple(selected.items()), n_sequences, remaining_capacity, from_pattern=True
        )


def _pack_best_fit_decreasing(
    layouts: Sequence[Layout], unplaced_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack the remaining pieces, longest first, into the fullest sequences they fit, one whole layout at a time."""
    by_room = attrgetter("room")
    sorted_layouts = sorted(layouts, key=by_room)
    for length, count in sorted(unplaced_counts.items(), reverse=True):
        while count:
            index = bisect_left(sorted_layouts, length, key=by_room)
            best_fit = (
                sorted_layouts.pop(index)
                if index < len(sorted_layouts)
                else Layout((), count, capacity)
            )
            copies = min(best_fit.room // length, count)
            n_sequences = min(best_fit.repeats, count // copies)
            updated = best_fit._replace(
                runs=(*best_fit.runs, (length, copies)),
                repeats=n_sequences,
                room=best_fit.room - length * copies,
            )
            insort(sorted_layouts, updated, key=by_room)
            if best_fit.runs and n_sequences < best_fit.repeats:
                insort(
                    sorted_layouts,
                    best_fit._replace(repeats=best_fit.repeats - n_sequences),
                    key=by_room,
                )
            count -= copies * n_sequences
    return sorted_layouts
