"""Consecutive row numbering within groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillwatch.runtime import broadcast_if_small, materialize

ROWS_PER_TASK = 200_000


def with_position(
    df: DataFrame,
    group_col: str,
    sort_cols: Sequence[Column],
    row_count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group ordered by ``sort_cols``.

    A window shuffles an entire group to one task, so it is used directly only when ``row_count`` is at most
    ``rows_per_task``. Larger inputs are range-partitioned, numbered within each partition, and offset by
    the group's row count in the preceding partitions.
    """
    if row_count <= rows_per_task:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*sort_cols)
        )
        return df.withColumn("position", row_number.cast("bigint") - 1)

    # Every action resamples the range boundaries, so materialize the partitions before counting their rows.
    partitioned_df = materialize(
        df.repartitionByRange(
            math.ceil(row_count / rows_per_task), group_col, *sort_cols
        )
        .sortWithinPartitions(group_col, *sort_cols)
        .withColumn("_slice", struct(group_col, spark_partition_id().alias("number")))
        .withColumn("_row", monotonically_increasing_id())
    )
    sizes_df = partitioned_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    start = F.sum("size").over(
        Window.partitionBy(f"_slice.{group_col}").orderBy("_slice.number")
    ) - col("size")
    offsets_df = broadcast_if_small(
        sizes_df.select("_slice", (start - col("first_row")).alias("_shift"))
    )
    return partitioned_df.join(offsets_df, "_slice").select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )
