"""Helpers for accessing the query input tables in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.sources.tables import read_customers, get_table_path
from tillwatch.sources.topics import ParquetTopic


def export_location(data_dir: str) -> str:
    """Return the path of the table that holds the raw CSV export lines."""
    return get_table_path(data_dir, "export_lines")


def message_topic(spark: SparkSession, data_dir: str) -> ParquetTopic:
    """Return the retained messages as a topic for batch or streaming reads."""
    return ParquetTopic(spark, get_table_path(data_dir, "topic_messages"))


def read_valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer rows that are valid model input."""
    return filter_valid_rows(read_customers(spark, data_dir))
