"""Row-level cleaning and preparation of customer records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, monotonically_increasing_id

from tillwatch.functions.rules import level_from_rating
from tillwatch.functions.values import all_fields_valid
from tillwatch.schema import ATTRIBUTE_FIELDS, ID_FIELD

# Decimal places of the measures in the message format.
MEASURE_DECIMALS = {"total_spend": 2, "average_rating": 1}


def drop_id_and_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop the ID column, then drop rows with a null or NaN in any remaining column."""
    return df.drop(ID_FIELD).dropna()


def filter_valid_rows(
    df: DataFrame, columns: Sequence[str] = ATTRIBUTE_FIELDS
) -> DataFrame:
    """Keep rows that are valid model input: no null, NaN or infinity in ``columns``.

    The ID column is retained, even when null, so results can be traced back to a customer.
    """
    return df.filter(all_fields_valid(*[df.schema[name] for name in columns]))


def with_rounded_measures(df: DataFrame) -> DataFrame:
    """Round spend and rating to their ``MEASURE_DECIMALS`` scale using half-even rounding."""
    return df.withColumns(
        {name: bround(name, scale) for name, scale in MEASURE_DECIMALS.items()}
    )


def with_derived_level(df: DataFrame) -> DataFrame:
    """Add the rating-based ``derived_level`` and an ``agrees`` flag for whether it matches the supplied label."""
    derived_level = level_from_rating()
    return df.withColumns(
        {
            "derived_level": derived_level,
            "agrees": col("satisfaction_level") == derived_level,
        }
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Prepend a unique, non-consecutive ``row_id`` column without a shuffle.

    The IDs depend on the partitioning, so materialize the result before using them as a join key.
    """
    return df.select(monotonically_increasing_id().alias("row_id"), "*")
