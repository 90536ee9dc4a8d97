"""Column-level data profiling, driven by the input DataFrame's schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from tillwatch.functions.values import (
    SKETCH_LOG_SIZE,
    is_missing,
    all_fields_valid,
    value_hash,
)
from tillwatch.operators.moments import compute_moments
from tillwatch.operators.quantiles import ValueRange, compute_quantiles
from tillwatch.operators.reshaping import aggregate_to_rows
from tillwatch.runtime import create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# At this size, the quantile sketch's rank error is below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# Each task produces about 1 MB of sketches, so they are pre-aggregated into this many groups before the final merge.
SKETCH_GROUPS = 256

VALUE_COUNTS_SCHEMA = "column_name string, category string, row_count bigint"
NUMERIC_PROFILE_SCHEMA = (
    "column_name string, value_count bigint, mean double, std double, "
    "min_value double, q1 double, median double, q3 double, max_value double"
)


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def first_rows(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows ordered by all columns with nulls last, numbered in ``position``.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    sort_cols = [asc_nulls_last(name) for name in df.columns]
    position = row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(limit).select(position.alias("position"), "*")


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    counts_df = df.agg(
        *[count_if(is_missing(field)).alias(field.name) for field in df.schema],
        F.count("*").alias("_rows"),
    )
    unpivoted_df = counts_df.unpivot(
        "_rows", df.columns, "column_name", "missing_count"
    )
    return unpivoted_df.select(
        "column_name", "missing_count", col("_rows").alias("row_count")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per ``category``, including null, for each of ``columns`` in a single scan."""
    if not columns:
        return create_local_df(df.sparkSession, [], VALUE_COUNTS_SCHEMA)
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "category")
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )


def exact_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: moments and exact quartiles for numeric columns, and the mode for the rest."""
    numeric_cols = numeric_columns(df)
    categorical_cols = [name for name in df.columns if name not in numeric_cols]
    numeric_profile_df = _numeric_profile(_nullify_non_finite(df), numeric_cols)
    return numeric_profile_df.unionByName(
        _categorical_profile(df, categorical_cols), allowMissingColumns=True
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact count and its sketch-based distinct count and quartiles, using a single scan."""
    numeric_cols = numeric_columns(df)
    values_df = _nullify_non_finite(df).select(
        *[col(name).cast("double") for name in numeric_cols],
        *[value_hash(name).alias(f"_hash_{name}") for name in df.columns],
        (spark_partition_id() % SKETCH_GROUPS).alias("_group"),
    )
    sketches_df = values_df.groupBy("_group").agg(
        *[F.count(f"_hash_{name}").alias(f"_count_{name}") for name in df.columns],
        *[
            theta_sketch_agg(f"_hash_{name}", SKETCH_LOG_SIZE).alias(f"_set_{name}")
            for name in df.columns
        ],
        *[
            kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(f"_ranks_{name}")
            for name in numeric_cols
        ],
    )

    def summarize_column(name: str) -> Column:
        count = zeroifnull(F.sum(f"_count_{name}"))
        quartiles = lit(None).cast("array<double>")
        if name in numeric_cols:
            sketch = kll_merge_agg_double(f"_ranks_{name}", QUANTILE_SKETCH_SIZE)
            quartiles = when(
                count > 0,
                kll_sketch_get_quantile_double(sketch, lit(list(QUARTILES.values()))),
            )
        return struct(
            lit(name).alias("column_name"),
            count.alias("value_count"),
            theta_sketch_estimate(
                theta_union_agg(f"_set_{name}", SKETCH_LOG_SIZE)
            ).alias("distinct_estimate"),
            *[
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ],
        )

    return aggregate_to_rows(sketches_df, map(summarize_column, df.columns))


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return df.withColumns(
        {f.name: when(all_fields_valid(f), col(f.name)) for f in df.schema}
    )


def _numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    moments = compute_moments(df, columns)
    ranges = [
        ValueRange(name, m.min_value, m.max_value, m.row_count)
        for name, m in moments.items()
    ]
    quartiles = compute_quantiles(
        df,
        [col_range for col_range in ranges if col_range.size],
        list(QUARTILES.values()),
    )
    null_quartiles = [None] * len(QUARTILES)
    rows = [
        (
            name,
            m.row_count,
            m.mean,
            m.std,
            m.min_value,
            *quartiles.get(name, null_quartiles),
            m.max_value,
        )
        for name, m in moments.items()
    ]
    return create_local_df(df.sparkSession, rows, NUMERIC_PROFILE_SCHEMA)


def _categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Null-category placeholders keep every column in the output for empty input, without affecting the statistics.
    placeholders_df = create_local_df(
        df.sparkSession, [(name, None, 0) for name in columns], VALUE_COUNTS_SCHEMA
    )
    frequency = when(isnotnull("category"), col("row_count"))
    mode_sort_key = when(isnotnull("category"), struct(-frequency, "category"))
    return (
        value_counts(df, columns)
        .unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(frequency.otherwise(0)).alias("value_count"),
            F.count("category").alias("unique_count"),
            min_by("category", mode_sort_key).alias("top_value"),
            F.max(frequency).alias("top_count"),
        )
    )
