"""Joins and running totals for keys that may hold a large share of all rows. They use built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwatch.runtime import materialize

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALT_BUCKETS = 4096


def group_totals(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """One stored row per key with its ``group_size`` and the named aggregates, ready for ``salted_join``."""
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.groupBy(key).agg(count("*").alias("group_size"), *named))


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the one row of ``groups`` with its key.

    The column ``group_size`` of ``sizes``, by default of ``groups``, counts each key's rows. Those of a large
    group are spread by their ``spread_by`` columns, and the group's row is sent to each part. Large means
    over 1 / ``HOT_KEYS`` of the rows, so fewer keys than that are broadcast.
    """
    sizes = groups if sizes is None else sizes
    salts = least(ceil(col("group_size") / ROWS_PER_SALT), lit(MAX_SALT_BUCKETS))
    total = sizes.agg(F.sum("group_size")).first()[0] or 0
    large = sizes.filter(col("group_size") > max(total // MAX_HOT_KEYS, ROWS_PER_SALT))
    hot = broadcast(large.select(key, salts.alias("_salts")))
    ways = coalesce("_salts", lit(1))
    salted = rows.join(hot, key, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), ways)
    )
    copies = groups.join(hot, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), ways - 1))
    )
    return (
        salted.drop("_salts")
        .join(copies.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    weight: Column,
    identity: Sequence[str],
    group: Sequence[str] = (),
    priority: Column | None = None,
) -> DataFrame:
    """Line up each group's rows, and add ``ahead``: the total ``weight`` of the rows in front.

    The highest ``priority`` goes first, and then a hash of the unique ``identity`` decides, so the order does
    not depend on partitioning. The line is cut into lots that are summed apart, and no window holds much more
    than the square root of the row count. ``rows`` is read three times, so it should be stored.
    """
    draw = xxhash64(*identity)
    lot = struct(
        -(lit(0) if priority is None else priority),
        pmod(draw, lit(math.isqrt(rows.count()) + 1)),
    )
    in_lots = rows.withColumn("_lot", lot)

    def before(
        amount: Column, partition: Sequence[str], *order: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    lots = in_lots.groupBy(*group, "_lot").agg(F.sum(weight).alias("_weight"))
    starts = lots.select(
        *group, "_lot", before(col("_weight"), group, "_lot").alias("_start")
    )
    ahead = col("_start") + before(weight, [*group, "_lot"], draw, *identity)
    return in_lots.join(starts, [*group, "_lot"]).select(
        *rows.columns, ahead.alias("ahead")
    )
