"""Corpus table readers and the id deduplication rule shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    to_json,
)

from tillwatch.runtime import broadcast_if_small
from tillwatch.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def coalesce_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", prefer: str = "text"
) -> DataFrame:
    """Return one row per id. Operators report results by id, so ids must be unique.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``prefer`` value is kept.
    Duplicates are detected from the id column alone, so full rows are not shuffled if there are none.
    """
    non_null_df = df.filter(isnotnull(key))
    duplicate_ids = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return non_null_df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = struct("*")
    preferred_row = max_by(row, struct(prefer, to_json(row))).alias("row")
    deduplicated_df = (
        non_null_df.join(duplicate_ids, key, "semi")
        .groupBy(key)
        .agg(preferred_row)
        .select("row.*")
    )
    return deduplicated_df.unionByName(non_null_df.join(duplicate_ids, key, "anti"))


def select_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the id and ``text`` columns, deduplicated by id. Null texts become empty strings."""
    return deduplicate_by_id(
        df.select(col(key).cast("bigint"), coalesce_to_empty("text").alias("text")), key
    )


def select_utf8_texts(
    df: DataFrame, key: str = "doc_id", lower_case: bool = False
) -> DataFrame:
    """Apply ``select_texts`` and encode the text as UTF-8 bytes, optionally lowercasing it first."""
    text = lower("text") if lower_case else col("text")
    return select_texts(df, key).withColumn("text", text.cast("binary"))


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id is in ``excluded_df``. Rows are shuffled only if there are too many ids to broadcast."""
    excluded_ids = broadcast_if_small(excluded_df.select(col(key).alias("unwanted")))
    return df.join(excluded_ids, df[key] == excluded_ids["unwanted"], "anti")
