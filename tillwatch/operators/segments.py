"""Spend and item aggregations per segment, shared by batch and streaming queries.

Skewed city keys add no cost: partial aggregation reduces each task's rows to one per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    row_number,
    try_divide,
)

from tillwatch.functions.rules import age_group
from tillwatch.functions.values import is_finite
from tillwatch.schema import SEGMENT_KEY

# Means are rounded to this many decimals so that floating-point summation order cannot affect a ranking.
RANKING_DECIMALS = 6


def fields_for_totals(keys: Sequence[str]) -> list[str]:
    """Return the input columns that ``aggregate_totals`` reads for these grouping keys."""
    return ["age" if key == "age_group" else key for key in keys] + [
        "total_spend",
        "items_purchased",
    ]


def group_by_segment(
    records: DataFrame, keys: Sequence[str] = SEGMENT_KEY
) -> GroupedData:
    """Group records by ``keys``, which may include the derived ``age_group``."""
    return records.groupBy(
        *[age_group().alias(key) if key == "age_group" else key for key in keys]
    )


def total_aggregates() -> list[Column]:
    """Return aggregates for mean spend and total items, plus the sum and count needed to recompute the mean."""
    return [
        avg("total_spend").alias("avg_total_spend"),
        F.sum("items_purchased").alias("total_items_purchased"),
        F.sum("total_spend").alias("spend_sum"),
        count("total_spend").alias("spend_count"),
    ]


def aggregate_totals(
    records: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute any ``extra_aggs``, followed by the ``total_aggregates``."""
    return group_by_segment(records, keys).agg(*extra_aggs, *total_aggregates())


def roll_up(
    partial_totals: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial ``aggregate_totals`` results per group, also summing any ``count_cols``."""
    return partial_totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        try_divide(F.sum("spend_sum"), F.sum("spend_count")).alias("avg_total_spend"),
        *[
            F.sum(name).alias(name)
            for name in ("total_items_purchased", "spend_sum", "spend_count")
        ],
    )


def spend_and_items(records: DataFrame, keys: Sequence[str] = SEGMENT_KEY) -> DataFrame:
    """Return the mean spend and total items purchased per group."""
    return aggregate_totals(records, keys).drop("spend_sum", "spend_count")


def items_per_city_and_tier(records: DataFrame) -> DataFrame:
    """Return the total items purchased per city and membership tier."""
    return spend_and_items(records, ("city", "membership_type")).drop("avg_total_spend")


def top_segments_by_spend(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each tier's ``top_n`` segments by mean finite spend, ranked from 1."""
    segments = aggregate_totals(
        records.filter(is_finite("total_spend")),
        SEGMENT_KEY,
        count("*").alias("row_count"),
    )
    rank_window = Window.partitionBy("membership_type").orderBy(
        F.round("avg_total_spend", RANKING_DECIMALS).desc(),
        "age_group",
        asc_nulls_last("city"),
    )
    return segments.select(
        "membership_type",
        row_number().over(rank_window).alias("spend_rank"),
        "age_group",
        "city",
        "row_count",
        "avg_total_spend",
        "total_items_purchased",
    ).filter(col("spend_rank") <= top_n)
