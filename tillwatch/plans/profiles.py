"""Data profiling queries for the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profiling
from tillwatch.plans import sql_parts as sql
from tillwatch.runtime import materialize
from tillwatch.sources.console import print_table
from tillwatch.sources.tables import read_customers


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the table's schema and its first ten rows by customer ID, and return those rows."""
    preview_df = materialize(profiling.first_rows(read_customers(spark, data_dir)))
    print_table(preview_df.drop("position"))
    return preview_df


_ALL_COLUMNS_NULLS_LAST = ", ".join(f"{name} NULLS LAST" for name in sql.FIELD_TYPES)
PREVIEW_RECORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_ALL_COLUMNS_NULLS_LAST}))::INTEGER AS position, *
FROM customer_records QUALIFY position <= 10
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: summary statistics and exact quartiles if numeric, otherwise the mode."""
    return profiling.exact_profile(read_customers(spark, data_dir))


COLUMN_PROFILE_SQL = sql.union_all(
    [
        (
            f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM customer_records) WHERE isfinite(v)"""
            if sql_type not in ("VARCHAR", "BOOLEAN")
            else f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
               count(*) AS unique_count, first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
        FROM (SELECT {name}::VARCHAR AS v, count(*) AS n FROM customer_records GROUP BY v) WHERE v IS NOT NULL"""
        )
        for name, sql_type in sql.FIELD_TYPES.items()
    ]
)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns in a single scan, using approximate quartiles and distinct counts."""
    return profiling.approximate_profile(read_customers(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in each column."""
    return profiling.missing_counts(read_customers(spark, data_dir))


NULL_COUNTS_SQL = sql.union_all([f"""SELECT '{name}' AS column_name,
               count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if sql_type == "DOUBLE" else ""}) AS missing_count,
               count(*) AS row_count
        FROM customer_records""" for name, sql_type in sql.FIELD_TYPES.items()])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each string column with their frequencies."""
    customers_df = read_customers(spark, data_dir)
    return profiling.value_counts(customers_df, profiling.string_columns(customers_df))


DISTINCT_VALUES_SQL = sql.union_all(
    [f"""SELECT '{name}' AS column_name, {name} AS category, count(*) AS row_count
        FROM customer_records GROUP BY {name}""" for name in sql.STRING_COLUMNS]
)
