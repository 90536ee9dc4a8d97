"""Data preparation queries for the customer table: cleaning, row IDs and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cleaning
from tillwatch.operators.sampling import split_sizes, with_split, with_split_size
from tillwatch.plans.inputs import read_valid_customers
from tillwatch.runtime import new_scratch_path
from tillwatch.sources.storage import SnapshotTable
from tillwatch.sources.tables import read_customers


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round spend to two decimal places and rating to one, matching the precision used in messages."""
    return cleaning.with_rounded_measures(read_customers(spark, data_dir))


def satisfaction_from_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a satisfaction level from each customer's rating and compare it with the supplied label."""
    ratings_df = read_customers(spark, data_dir).select(
        "customer_id", "average_rating", "satisfaction_level"
    )
    return cleaning.with_derived_level(ratings_df)


SATISFACTION_FROM_RATING_SQL = """
SELECT customer_id, average_rating, satisfaction_level,
       CASE WHEN isnan(average_rating) THEN NULL WHEN average_rating > 4 THEN 'Satisfied'
            WHEN average_rating = 4 THEN 'Neutral' WHEN average_rating < 4 THEN 'Unsatisfied'
       END AS derived_level,
       satisfaction_level = derived_level AS agrees
FROM customer_records
"""


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the customer ID column and any rows with missing values."""
    return cleaning.drop_id_and_incomplete_rows(read_customers(spark, data_dir))


COMPLETE_RECORDS_SQL = """
SELECT * EXCLUDE (customer_id) FROM customer_records
WHERE COLUMNS(* EXCLUDE (customer_id)) IS NOT NULL AND NOT isnan(total_spend) AND NOT isnan(average_rating)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid customer rows deterministically into about 80% train and 20% test, with each split's size."""
    return with_split_size(with_split(read_valid_customers(spark, data_dir)))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid customer rows in the training and test splits."""
    return split_sizes(with_split(read_valid_customers(spark, data_dir)))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to each customer row and store the result so that all readers see the same IDs."""
    indexed_df = cleaning.with_row_ids(read_customers(spark, data_dir))
    return SnapshotTable(spark, new_scratch_path(spark, "numbered")).replace(indexed_df)
