"""Operators for change logs and keyed tables: latest row per key, upserts and duplicates from retried batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by

from tillwatch.functions.values import all_true


def latest_per_group(
    changelog_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``batch_id`` in each group, with ``extra_aggs`` as additional columns.

    Uses an aggregation rather than a window, so groups with many versions are reduced before the shuffle.
    """
    latest_cols = [
        max_by(name, "batch_id").alias(name)
        for name in changelog_df.columns
        if name not in keys
    ]
    return changelog_df.groupBy(*keys).agg(*latest_cols, *extra_aggs)


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, treating null keys as equal."""
    join_condition = all_true(
        col(f"mine.{key}").eqNullSafe(col(f"theirs.{key}")) for key in keys
    )
    return left_df.alias("mine").join(
        right_df.alias("theirs"), join_condition, "left_anti"
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` merged with ``updates_df``, replacing rows with matching keys and inserting the rest.

    Keys must be unique within each input. ``updates_df`` is read only once, so it can be a micro-batch.
    """
    versioned_df = target_df.withColumn("batch_id", lit(0)).unionByName(
        updates_df.withColumn("batch_id", lit(1))
    )
    return latest_per_group(versioned_df, keys).select(*updates_df.columns)


def count_duplicates_per_batch(
    stored_df: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Return each batch's row count before and after deduplication, and the number of rows removed."""
    before_df = stored_df.select("batch_id", lit(False).alias("kept"))
    after_df = deduplicated_df.select("batch_id", lit(True).alias("kept"))
    return (
        before_df.unionByName(after_df)
        .groupBy("batch_id")
        .agg(
            count_if(~col("kept")).alias("stored_rows"),
            count_if("kept").alias("kept_rows"),
        )
        .withColumn("removed_rows", col("stored_rows") - col("kept_rows"))
    )
