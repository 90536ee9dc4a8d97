"""Count, mean, standard deviation, min and max of numeric columns, computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class Moments(NamedTuple):
    """Summary statistics for a column's non-null values. A statistic is None if there are too few values."""

    row_count: int
    mean: float | None
    std: float | None
    min_value: float | None
    max_value: float | None


EMPTY_MOMENTS = Moments(0, None, None, None, None)


def moments_agg(name: str) -> Column:
    """Aggregate a column into a struct of ``Moments`` fields, where ``std`` is the sample standard deviation.

    Merging partial aggregates can give a constant column a standard deviation near 1e-16. Scaling a feature
    by that would amplify floating-point noise, so constant columns get exactly 0.
    """
    value = f"double(`{name}`)"
    is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
    return expr(f"""struct(
            count({value}) AS row_count,
            avg({value}) AS mean,
            if({is_constant}, 0D, stddev_samp({value})) AS std,
            min({value}) AS min_value,
            max({value}) AS max_value
        )""")


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of ``columns``, keyed by column name."""
    if not columns:
        return {}
    stats_row = df.agg(*[moments_agg(name).alias(name) for name in columns]).first()
    return {name: Moments(*stats_row[name]) for name in columns}


def moments_per_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row of moments per group and column (named in ``feature``), using a single aggregation."""
    stats_df = df.groupBy(group_col).agg(
        *[moments_agg(name).alias(name) for name in columns]
    )
    return stats_df.unpivot(group_col, list(columns), "feature", "moments").select(
        group_col, "feature", "moments.*"
    )
