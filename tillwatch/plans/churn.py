"""Churn risk queries over the customer table, the alert log and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.watchlist import merge_alerts
from tillwatch.operators import risk
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.inputs import message_topic
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import ALERT_FIELDS, AT_RISK_LOG_SCHEMA
from tillwatch.sources.storage import BatchLog, SnapshotTable
from tillwatch.sources.tables import read_customers, read_table
from tillwatch.streaming.alerts import AlertSink, start_risk_alerts
from tillwatch.streaming.running import StreamRun, await_queries
from tillwatch.streaming.totals import start_city_risk_counts


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of unsatisfied customers whose last purchase was more than 30 days ago."""
    return risk.filter_at_risk(read_customers(spark, data_dir))


AT_RISK_CUSTOMERS_SQL = f"SELECT * FROM customer_records WHERE {sql.AT_RISK}"


def at_risk_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize at-risk customers and their days since last purchase by membership tier."""
    return risk.risk_by_tier(read_customers(spark, data_dir))


AT_RISK_BY_MEMBERSHIP_SQL = f"""
SELECT membership_type, count(*) AS row_count, count(*) FILTER ({sql.AT_RISK}) AS at_risk_count,
       at_risk_count / row_count AS at_risk_rate,
       at_risk_count / nullif(sum(at_risk_count) OVER (), 0) AS share_of_at_risk,
       min(days_since_last_purchase) FILTER ({sql.AT_RISK}) AS min_days,
       max(days_since_last_purchase) FILTER ({sql.AT_RISK}) AS max_days
FROM customer_records GROUP BY membership_type
"""


def segment_spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the at-risk customer count and spend at risk per segment."""
    return risk.risk_by_segment(read_customers(spark, data_dir))


SEGMENT_SPEND_AT_RISK_SQL = f"""
SELECT membership_type, {sql.AGE_GROUP} AS age_group, city, count(*) AS row_count,
       count(*) FILTER ({sql.AT_RISK}) AS at_risk_count,
       count(DISTINCT customer_id) FILTER ({sql.AT_RISK}) AS at_risk_customers,
       coalesce(sum(total_spend) FILTER ({sql.AT_RISK} AND isfinite(total_spend)), 0) AS spend_at_risk
FROM customer_records GROUP BY ALL
"""


def at_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the alert log into a watchlist with one current row per customer."""
    return merge_alerts(
        read_table(spark, data_dir, "at_risk_log"), new_scratch_path(spark, "watchlist")
    )


AT_RISK_WATCHLIST_SQL = """
SELECT customer_id, count(*) OVER customer AS alert_count, min(batch_id) OVER customer AS first_batch_id,
       batch_id AS last_batch_id, city, total_spend, days_since_last_purchase
FROM (SELECT DISTINCT * FROM at_risk_log WHERE customer_id IS NOT NULL)
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY batch_id DESC, days_since_last_purchase DESC, total_spend DESC NULLS LAST, city NULLS LAST
) = 1
"""


def stream_at_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and emit an alert for every message whose customer is at risk."""
    work_dir = new_scratch_path(spark, "risk-alerts")
    sink = AlertSink(spark, f"{work_dir}/alerts")
    await_queries(
        start_risk_alerts(
            message_topic(spark, data_dir), sink, StreamRun.once_in(work_dir)
        )
    )
    return (
        BatchLog(spark, f"{work_dir}/alerts")
        .read(AT_RISK_LOG_SCHEMA)
        .select(*ALERT_FIELDS)
    )


STREAM_AT_RISK_ALERTS_SQL = f"WITH {sql.MESSAGES_CTES} SELECT {sql.ALERT_COLUMNS} FROM messages WHERE {sql.AT_RISK}"


def stream_at_risk_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running approximate count of distinct at-risk customers per city."""
    work_dir = new_scratch_path(spark, "risk-reach")
    await_queries(
        start_city_risk_counts(
            message_topic(spark, data_dir),
            f"{work_dir}/reach",
            StreamRun.once_in(work_dir),
        )
    )
    return SnapshotTable(spark, f"{work_dir}/reach").read()
