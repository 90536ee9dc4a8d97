"""Exact quantiles by iterative histogram refinement, without a global sort.

Each pass builds an equal-width histogram over a range and narrows the search to the bin containing a target
rank. The search converges in a few passes, shared by all columns and ranks, and only bin counts are shuffled.
By contrast, Spark's exact ``percentile`` collects every distinct value in a single task, and its approximate
version returns results that depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, inline, isnotnull

from tillwatch.functions.linear import double_literal

BINS_PER_RANGE = 8192


class ValueRange(NamedTuple):
    """A column's range from ``low`` to ``high``, containing ``size`` values and preceded by ``below`` values."""

    column: str
    low: float
    high: float
    size: int
    below: int = 0

    def value_at(self, rank: int, slack: float) -> float | None:
        """Return the value at a zero-based rank, or None if it cannot be resolved to within ``slack`` ranks."""
        if rank == self.below:
            return self.low
        if self.low == self.high or self.below + self.size - 1 - rank <= slack:
            return self.high
        return None


def compute_quantiles(
    df: DataFrame,
    ranges: Sequence[ValueRange],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float]]:
    """Compute each column's linearly interpolated quantiles at the given ``probabilities``.

    ``ranges`` must provide each column's non-null count (at least one) and finite bounds.
    A nonzero ``rank_error`` saves passes, but a result's rank may be too high by that fraction of the count.
    """
    positions = {
        col_range: [p * (col_range.size - 1) for p in probabilities]
        for col_range in ranges
    }
    pending = {
        (col_range, rank): col_range
        for col_range, targets in positions.items()
        for position in targets
        for rank in (math.floor(position), math.ceil(position))
    }
    resolved = {}
    while pending:
        histograms = _compute_histograms(df, sorted(set(pending.values())))
        for (col_range, rank), search_range in list(pending.items()):
            pending[col_range, rank] = narrowed_range = _find_bin_at_rank(
                rank, search_range, histograms[search_range]
            )
            if (
                value := narrowed_range.value_at(rank, rank_error * col_range.size)
            ) is not None:
                resolved[col_range, rank] = value
                del pending[col_range, rank]

    def interpolate(col_range: ValueRange, position: float) -> float:
        lower = resolved[col_range, math.floor(position)]
        upper = resolved[col_range, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {
        col_range.column: [interpolate(col_range, pos) for pos in targets]
        for col_range, targets in positions.items()
    }


def _compute_histograms(
    df: DataFrame, ranges: Sequence[ValueRange]
) -> Mapping[ValueRange, pd.DataFrame]:
    """Return each range's non-empty bins in ascending order, at most ``BINS_PER_RANGE + 1`` per range."""
    # A column's ranges never overlap, so each value falls into at most one bin.
    bin_exprs_by_column: dict[str, list[Column]] = {}
    for range_id, search_range in enumerate(ranges):
        bin_exprs_by_column.setdefault(search_range.column, []).append(
            _assign_bin(range_id, search_range)
        )
    bins = (
        df.select(
            inline(
                array(
                    *[
                        coalesce(*bin_exprs)
                        for bin_exprs in bin_exprs_by_column.values()
                    ]
                )
            )
        )
        .filter(isnotnull("range"))
        .groupBy("range", "bin")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("rows"),
        )
        .toArrow()
        .to_pandas()
    )
    return {
        ranges[range_id]: histogram.sort_values("low")
        for range_id, histogram in bins.groupby("range")
    }


def _assign_bin(range_id: int, search_range: ValueRange) -> Column:
    value = f"double(`{search_range.column}`)"
    low = double_literal(search_range.low)
    high = double_literal(search_range.high)
    return expr(f"""CASE WHEN {value} >= {low} AND {value} <= {high} THEN
            struct({range_id} AS range, width_bucket({value}, {low}, {high}, {BINS_PER_RANGE}) AS bin, {value} AS value)
        END""")


def _find_bin_at_rank(
    rank: int, search_range: ValueRange, bins: pd.DataFrame
) -> ValueRange:
    counts = bins["rows"].to_numpy()
    cumulative_counts = search_range.below + counts.cumsum()
    idx = cumulative_counts.searchsorted(rank, side="right")
    low = float(bins["low"].iat[idx])
    high = float(bins["high"].iat[idx])
    return ValueRange(
        search_range.column,
        low,
        high,
        size=int(counts[idx]),
        below=int(cumulative_counts[idx] - counts[idx]),
    )
