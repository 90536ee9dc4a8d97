"""Readers for the shop's tables, stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema

TABLE_SCHEMAS = {
    "customer_records": schema.RECORD_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "segment_log": schema.SEGMENT_LOG_SCHEMA,
    "city_log": schema.CITY_LOG_SCHEMA,
    "at_risk_log": schema.AT_RISK_LOG_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table. ``data_dir`` may be any Hadoop URI."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, avoiding a footer scan for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed customer table."""
    return read_table(spark, data_dir, "customer_records")
