"""Predicates for missing and invalid values, and aggregation helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

# The theta sketch retains the 2^14 smallest hashes: exact up to that cardinality, 0.8% standard error above it.
SKETCH_LOG_SIZE = 14


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def is_finite(col_name: str) -> Column:
    """Return true for a number that is neither NaN nor infinite."""
    return expr(_is_finite_sql(col_name))


def is_missing(field: StructField) -> Column:
    """Return true for null or NaN. Empty strings, zero and infinities do not count as missing."""
    is_null = isnull(field.name)
    return is_null | isnan(field.name) if _is_floating(field) else is_null


def all_fields_valid(*fields: StructField) -> Column:
    """Return true where all fields are valid inputs for statistics and models: not null, NaN or infinite."""
    predicates = [
        (
            _is_finite_sql(field.name)
            if _is_floating(field)
            else f"`{field.name}` IS NOT NULL"
        )
        for field in fields
    ]
    return expr(" AND ".join(predicates))


def value_hash(col_name: str) -> Column:
    """Hash values of any type, including empty strings, for use in a sketch. Nulls are preserved."""
    return when(isnotnull(col_name), xxhash64(col_name))


def distinct_estimate(col_name: str) -> Column:
    """Return an aggregate that estimates the distinct count of non-null values in bounded memory.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimate.
    """
    return theta_sketch_estimate(
        theta_sketch_agg(value_hash(col_name), SKETCH_LOG_SIZE)
    )


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once, regardless of how many downstream filters reference it.

    Predicate pushdown inlines an expression at every reference in a filter, so filtering on ten parsed
    fields would parse eleven times. The optimizer cannot push these filters below a generator.
    """
    return explode(array(expression))


def _is_finite_sql(col_name: str) -> str:
    # Spark orders NaN above infinity, so this comparison also excludes NaN.
    return f"abs(`{col_name}`) < double('inf')"


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))
