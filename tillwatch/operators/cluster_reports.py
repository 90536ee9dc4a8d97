"""Summary reports for DataFrames with a ``cluster`` assignment column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    char,
    col,
    concat,
    count,
    count_if,
    lit,
    row_number,
)

from tillwatch.functions.rules import CHURN_RULE, ChurnRule
from tillwatch.operators.risk import spend_at_risk
from tillwatch.runtime import materialize


def cluster_shares(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's name (``Cluster A`` onward), row count and percentage of all rows, sorted by cluster."""
    counts_df = materialize(
        clustered_df.groupBy("cluster").agg(count("*").alias("row_count"))
    )
    summary_df = counts_df.select(
        "cluster",
        concat(lit("Cluster "), char(col("cluster") + ord("A"))).alias("cluster_name"),
        "row_count",
        counts_df.agg(F.sum("row_count")).scalar().alias("total_rows"),
    )
    percent = F.round(100 * col("row_count") / col("total_rows"), 1)
    return summary_df.withColumn("percent", percent).orderBy("cluster")


def top_rows_per_cluster(
    clustered_df: DataFrame, columns: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows of each cluster ordered by ``columns``, numbered in ``sample_no``.

    Spark applies the limit in each task before the shuffle, so entire clusters are not shuffled to one task.
    """
    window = Window.partitionBy("cluster").orderBy(*map(asc_nulls_last, columns))
    ranked_df = clustered_df.select(
        "cluster", row_number().over(window).alias("sample_no"), *columns
    )
    return ranked_df.filter(col("sample_no") <= limit)


def cluster_risk(clustered_df: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Return the count, rate and total spend of at-risk rows in each cluster."""
    risk_df = materialize(
        clustered_df.groupBy("cluster").agg(
            count("*").alias("row_count"),
            count_if(rule.holds()).alias("at_risk_count"),
            (count_if(rule.holds()) / count("*")).alias("at_risk_rate"),
            spend_at_risk(rule).alias("spend_at_risk"),
        )
    )
    return risk_df.withColumn(
        "total_at_risk", risk_df.agg(F.sum("at_risk_count")).scalar()
    )
