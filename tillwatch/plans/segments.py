"""Spend and purchase aggregations by customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import segments
from tillwatch.plans import sql_parts as sql
from tillwatch.schema import CITY_KEY, SEGMENT_KEY
from tillwatch.sources.tables import read_customers


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean spend and total items per membership tier, age group and city."""
    return segments.spend_and_items(read_customers(spark, data_dir), SEGMENT_KEY)


CUSTOMER_SEGMENTS_SQL = f"""
SELECT membership_type, {sql.AGE_GROUP} AS age_group, city, {sql.SPEND_AND_ITEMS}
FROM customer_records GROUP BY ALL
"""


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean spend and total items per city."""
    return segments.spend_and_items(read_customers(spark, data_dir), CITY_KEY)


CITY_SEGMENTS_SQL = (
    f"SELECT city, {sql.SPEND_AND_ITEMS} FROM customer_records GROUP BY city"
)


def items_by_city_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for items purchased per city, with one series per membership tier."""
    return segments.items_per_city_and_tier(read_customers(spark, data_dir))


ITEMS_BY_CITY_MEMBERSHIP_SQL = """
SELECT city, membership_type, sum(items_purchased)::BIGINT AS total_items_purchased
FROM customer_records GROUP BY ALL
"""


def spend_by_membership_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for mean spend per membership tier and age group."""
    group_keys = ("membership_type", "age_group")
    return segments.aggregate_totals(
        read_customers(spark, data_dir), group_keys
    ).select(*group_keys, "avg_total_spend", "spend_count")


SPEND_BY_MEMBERSHIP_AGE_SQL = f"""
SELECT membership_type, {sql.AGE_GROUP} AS age_group,
       avg(total_spend) AS avg_total_spend, count(total_spend) AS spend_count
FROM customer_records GROUP BY ALL
"""


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three segments by mean spend in each membership tier, as marketing targets."""
    return segments.top_segments_by_spend(read_customers(spark, data_dir))


TOP_SEGMENTS_SQL = f"""
WITH segments AS (
    SELECT membership_type, {sql.AGE_GROUP} AS age_group, city, count(*) AS row_count, {sql.SPEND_AND_ITEMS}
    FROM customer_records WHERE isfinite(total_spend) GROUP BY ALL
)
SELECT membership_type,
       (row_number() OVER (
           PARTITION BY membership_type ORDER BY round(avg_total_spend, 6) DESC, age_group, city NULLS LAST
       ))::INTEGER AS spend_rank,
       * EXCLUDE (membership_type)
FROM segments QUALIFY spend_rank <= 3
"""
