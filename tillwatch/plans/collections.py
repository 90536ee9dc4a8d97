"""Queries for running totals, the collections that store them and the dashboard that reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tillwatch.jobs.dashboard import read_current_rows, refresh_dashboard, union_charts
from tillwatch.jobs.repair import deduplicate_logs
from tillwatch.jobs.workflow import run_workflow
from tillwatch.operators.changes import latest_per_group
from tillwatch.operators.reshaping import union_with_label
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.inputs import export_location, message_topic
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import SEGMENT_KEY
from tillwatch.sources.collections import (
    CITY_SEGMENTS,
    COLLECTIONS,
    ParquetStore,
    LogTableSource,
)
from tillwatch.sources.storage import SnapshotTable
from tillwatch.sources.tables import read_customers, read_table
from tillwatch.sources.topics import ParquetTopic
from tillwatch.streaming.collections import start_collection_writers
from tillwatch.streaming.running import StreamRun, await_queries
from tillwatch.streaming.totals import start_running_totals, start_totals_with_history


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each segment's running spend and item totals from the topic, and return the resulting table."""
    work_dir = new_scratch_path(spark, "segment-totals")
    await_queries(
        start_running_totals(
            message_topic(spark, data_dir),
            f"{work_dir}/totals",
            StreamRun.once_in(work_dir),
        )
    )
    return SnapshotTable(spark, f"{work_dir}/totals").read().drop("message_count")


STREAM_CUSTOMER_SEGMENTS_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT membership_type, {sql.AGE_GROUP} AS age_group, city, {sql.TOTALS} FROM messages GROUP BY ALL
"""


def stream_city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every change to the cities' running totals by batch, and return each city's latest row."""
    work_dir = new_scratch_path(spark, "city-totals")
    topic = message_topic(spark, data_dir)
    store = ParquetStore(spark, work_dir)
    await_queries(
        *start_collection_writers(
            topic, store, StreamRun.once_in(work_dir), [CITY_SEGMENTS]
        )
    )
    return read_current_rows(store, CITY_SEGMENTS).drop("batch_id")


STREAM_CITY_SEGMENTS_SQL = (
    f"WITH {sql.MESSAGES_CTES} SELECT city, {sql.TOTALS} FROM messages GROUP BY city"
)


def stream_segments_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize running segment totals from the customer table, and update them with incoming messages."""
    work_dir = new_scratch_path(spark, "segment-history")
    topic = message_topic(spark, data_dir)
    history = read_customers(spark, data_dir)
    await_queries(
        start_totals_with_history(
            topic, history, f"{work_dir}/totals", StreamRun.once_in(work_dir)
        )
    )
    return (
        SnapshotTable(spark, f"{work_dir}/totals")
        .read()
        .drop("spend_sum", "spend_count")
    )


STREAM_SEGMENTS_WITH_HISTORY_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT membership_type, {sql.AGE_GROUP} AS age_group, city,
       count(*) - count(msg_offset) AS history_count, count(msg_offset) AS message_count, {sql.SPEND_AND_ITEMS}
FROM (FROM customer_records UNION ALL BY NAME FROM messages) GROUP BY ALL
"""


def stream_to_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into all three collections, and return the final state of each."""
    work_dir = new_scratch_path(spark, "collections")
    store = ParquetStore(spark, work_dir)
    await_queries(
        *start_collection_writers(
            message_topic(spark, data_dir), store, StreamRun.once_in(work_dir)
        )
    )
    collection_dfs = {
        collection.name: read_current_rows(store, collection)
        for collection in COLLECTIONS
    }
    return union_with_label(collection_dfs, "collection").drop(
        "batch_id", "spend_sum", "spend_count"
    )


STREAM_TO_COLLECTIONS_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT 'customer_segments' AS collection, membership_type, {sql.AGE_GROUP} AS age_group, city,
       {sql.SPEND_AND_ITEMS}
FROM messages GROUP BY ALL
UNION ALL BY NAME
SELECT 'city_segments' AS collection, city, {sql.SPEND_AND_ITEMS} FROM messages GROUP BY city
UNION ALL BY NAME
SELECT 'at_risk_customers' AS collection, {sql.ALERT_COLUMNS} FROM messages WHERE {sql.AT_RISK}
"""


def current_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest totals and version count from the change log."""
    version_count = count_distinct("batch_id").alias("version_count")
    return latest_per_group(
        read_table(spark, data_dir, "segment_log"), SEGMENT_KEY, version_count
    )


CURRENT_SEGMENT_REPORT_SQL = """
SELECT membership_type, age_group, city, * EXCLUDE (membership_type, age_group, city),
       count(*) OVER segment AS version_count
FROM (SELECT DISTINCT * FROM segment_log)
WINDOW segment AS (PARTITION BY membership_type, age_group, city)
QUALIFY batch_id = max(batch_id) OVER segment
"""


def current_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest totals from the change log."""
    return read_current_rows(LogTableSource(spark, data_dir), CITY_SEGMENTS)


CURRENT_CITY_REPORT_SQL = "SELECT DISTINCT ON (city) city, * EXCLUDE (city) FROM city_log ORDER BY batch_id DESC"


def repair_collection_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried batches in the three logs, and report how many rows were removed."""
    return deduplicate_logs(spark, data_dir, new_scratch_path(spark, "repaired"))


REPAIR_COLLECTION_LOGS_SQL = sql.union_all(
    [
        f"""SELECT '{table}' AS collection, batch_id, sum(copies)::BIGINT AS stored_rows,
               count(*) AS kept_rows, stored_rows - kept_rows AS removed_rows
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY batch_id"""
        for table in ("segment_log", "city_log", "at_risk_log")
    ]
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the data for the dashboard's three charts from the stored logs, and return it."""
    return union_charts(
        refresh_dashboard(
            LogTableSource(spark, data_dir), new_scratch_path(spark, "dashboard")
        )
    )


DASHBOARD_REFRESH_SQL = """
SELECT chart, membership_type, age_group, city, customer_id, days_since_last_purchase, y_value
FROM (
    SELECT 'spend_by_membership_age' AS chart, membership_type, age_group,
           sum(spend_sum) / nullif(sum(spend_count), 0) AS y_value
    FROM (SELECT DISTINCT ON (membership_type, age_group, city) * FROM segment_log ORDER BY batch_id DESC)
    GROUP BY membership_type, age_group
    UNION ALL BY NAME
    SELECT 'items_by_city' AS chart, city, total_items_purchased::DOUBLE AS y_value
    FROM (SELECT DISTINCT ON (city) * FROM city_log ORDER BY batch_id DESC)
    UNION ALL BY NAME
    SELECT 'at_risk_points' AS chart, city, customer_id, days_since_last_purchase, total_spend AS y_value
    FROM (SELECT DISTINCT * FROM at_risk_log)
)
"""


def export_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the CSV export through a topic and the collections to the chart data."""
    work_dir = new_scratch_path(spark, "workflow")
    topic = ParquetTopic(spark, f"{work_dir}/topic")
    store = ParquetStore(spark, f"{work_dir}/collections")
    charts = run_workflow(
        export_location(data_dir),
        topic,
        store,
        f"{work_dir}/checkpoint",
        f"{work_dir}/charts",
    )
    return union_charts(charts)


EXPORT_TO_DASHBOARD_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTES},
published AS (SELECT *, CASE WHEN isfinite(total_spend) THEN total_spend END AS spend FROM exported)
SELECT chart, membership_type, age_group, city, customer_id, days_since_last_purchase, y_value
FROM (
    SELECT 'spend_by_membership_age' AS chart, membership_type, {sql.AGE_GROUP} AS age_group,
           avg(spend) AS y_value
    FROM published GROUP BY membership_type, age_group
    UNION ALL BY NAME
    SELECT 'items_by_city' AS chart, city, sum(items_purchased)::DOUBLE AS y_value FROM published GROUP BY city
    UNION ALL BY NAME
    SELECT 'at_risk_points' AS chart, city, customer_id, days_since_last_purchase, spend AS y_value
    FROM published WHERE {sql.AT_RISK}
)
"""
