"""Association between an outcome and categorical factors: contingency tables and Pearson's chi-square test."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    try_divide,
)

from tillwatch.runtime import materialize


def compute_associations(
    df: DataFrame,
    factors: Mapping[str, Column],
    outcome_col: str,
    levels: Sequence[str],
) -> DataFrame:
    """Return observed and expected counts per factor, crossing the values and outcome levels present in the data.

    ``chi_square``, ``degrees_of_freedom`` and ``cramers_v`` are repeated on every row of a factor. Null factor
    values form their own category, and rows whose outcome is not in ``levels`` are excluded. All factors share
    a single scan. Factor values stay distributed, and only one row per factor is broadcast.
    """
    factor_cols = [expr.cast("string").alias(name) for name, expr in factors.items()]
    filtered_df = df.filter(col(outcome_col).isin(*levels)).select(
        outcome_col, *factor_cols
    )
    grouped = filtered_df.unpivot(
        outcome_col, list(factors), "factor", "factor_value"
    ).groupBy("factor", "factor_value")
    level_counts = array(*[count_if(col(outcome_col) == level) for level in levels])
    counts_df = materialize(
        grouped.agg(count("*").alias("value_rows"), level_counts.alias("row_count"))
    )

    marginals_df = counts_df.groupBy("factor").agg(
        count("*").alias("values"),
        F.sum("value_rows").alias("n"),
        array(*[F.sum(col("row_count")[i]) for i in range(len(levels))]).alias(
            "level_rows"
        ),
    )
    cell = inline(
        arrays_zip(lit(list(levels)).alias(outcome_col), "row_count", "level_rows")
    )
    cells_df = (
        counts_df.join(broadcast(marginals_df), "factor")
        .select("factor", "factor_value", "value_rows", "values", "n", cell)
        .filter("level_rows > 0")
        .withColumn(
            "expected_count",
            col("value_rows").cast("double") * col("level_rows") / col("n"),
        )
    )

    expected = col("expected_count")
    num_values = F.max("values")
    num_levels = count("*") / F.max("values")
    chi_square = F.sum((col("row_count") - expected) ** 2 / expected)
    stats_df = cells_df.groupBy("factor").agg(
        chi_square.alias("chi_square"),
        ((num_values - 1) * (num_levels - 1))
        .cast("bigint")
        .alias("degrees_of_freedom"),
        sqrt(
            try_divide(chi_square, F.max("n") * (least(num_values, num_levels) - 1))
        ).alias("cramers_v"),
    )
    share = (col("row_count") / col("value_rows")).alias("share_of_value")
    contingency_df = cells_df.select(
        "factor", "factor_value", outcome_col, "row_count", share, expected
    )
    return contingency_df.join(broadcast(stats_df), "factor")
