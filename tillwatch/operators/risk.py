"""Churn risk filters and aggregations, including spend at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    min_by,
    negative,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.rules import CHURN_RULE, ChurnRule
from tillwatch.functions.values import distinct_estimate, is_finite
from tillwatch.operators.segments import group_by_segment
from tillwatch.runtime import materialize


def filter_at_risk(records: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Return the rows that match the churn rule."""
    return records.filter(rule.holds())


def spend_at_risk(rule: ChurnRule = CHURN_RULE) -> Column:
    """Return an aggregate that sums the finite spend of a group's at-risk rows, or 0 if there are none."""
    return F.sum(
        when(rule.holds() & is_finite("total_spend"), col("total_spend")).otherwise(0.0)
    )


def risk_by_tier(records: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Summarize at-risk rows per membership tier: count, rate, share of all at-risk rows and min/max days inactive."""
    days_inactive = when(rule.holds(), col("days_since_last_purchase"))
    tier_stats = materialize(
        records.groupBy("membership_type").agg(
            count("*").alias("row_count"),
            count(days_inactive).alias("at_risk_count"),
            F.min(days_inactive).alias("min_days"),
            F.max(days_inactive).alias("max_days"),
        )
    )
    total_at_risk = tier_stats.agg(F.sum("at_risk_count")).scalar()
    return tier_stats.select(
        "membership_type",
        "row_count",
        "at_risk_count",
        try_divide("at_risk_count", "row_count").alias("at_risk_rate"),
        try_divide("at_risk_count", total_at_risk).alias("share_of_at_risk"),
        "min_days",
        "max_days",
    )


def risk_by_segment(records: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Aggregate at-risk row counts, distinct at-risk customers and spend at risk per segment."""
    return group_by_segment(records).agg(
        count("*").alias("row_count"),
        count_if(rule.holds()).alias("at_risk_count"),
        count_distinct(when(rule.holds(), col("customer_id"))).alias(
            "at_risk_customers"
        ),
        spend_at_risk(rule).alias("spend_at_risk"),
    )


def alert_counts_by_city(records: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Return the exact alert count and the approximate distinct count of alerted customers per city."""
    return (
        filter_at_risk(records, rule)
        .groupBy("city")
        .agg(
            count("*").alias("alert_count"),
            distinct_estimate("customer_id").alias("customer_estimate"),
        )
    )


def watchlist_entries(alerts: DataFrame) -> DataFrame:
    """Convert each logged alert with a non-null ``customer_id`` to a watchlist row."""
    return alerts.filter(isnotnull("customer_id")).select(
        "customer_id",
        lit(1).cast("bigint").alias("alert_count"),
        col("batch_id").alias("first_batch_id"),
        col("batch_id").alias("last_batch_id"),
        "city",
        "total_spend",
        "days_since_last_purchase",
    )


def merge_watchlist(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per customer with the total alert count, batch range and latest alert's details.

    The result can be merged again with further entries, in any order. The latest alert is chosen by highest
    batch ID, then most days since last purchase, then highest spend, then city ascending; nulls always sort last.
    """
    # Sorts the latest alert first. NaN still sorts highest after negation, so it needs a separate flag.
    sort_key = struct(
        bitwise_not("last_batch_id"),
        isnull("days_since_last_purchase"),
        bitwise_not("days_since_last_purchase"),
        isnull("total_spend"),
        ~isnan("total_spend"),
        negative("total_spend"),
        isnull("city"),
        "city",
    )
    merged = entries.groupBy("customer_id").agg(
        F.sum("alert_count").alias("alert_count"),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
        min_by(
            struct("city", "total_spend", "days_since_last_purchase"), sort_key
        ).alias("_latest"),
    )
    return merged.select("*", "_latest.*").drop("_latest")
