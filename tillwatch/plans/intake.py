"""Ingestion queries for CSV exports and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.jobs.ingest import ingest_export, load_with_inferred_schema
from tillwatch.jobs.publish import publish_export
from tillwatch.operators.exports import infer_field_types
from tillwatch.operators.headers import unpivot_values
from tillwatch.operators.messages import CLEAN, decode_records
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.inputs import export_location, message_topic
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import MESSAGE_KEY
from tillwatch.sources.exports import read_export_lines
from tillwatch.sources.storage import BatchLog
from tillwatch.sources.topics import ParquetTopic
from tillwatch.streaming.archive import ARCHIVE_SCHEMA, QUARANTINE_SCHEMA, start_archive
from tillwatch.streaming.running import StreamRun, await_queries


def ingest_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export into a typed table, flagging lines that do not match the record schema."""
    return ingest_export(
        spark, export_location(data_dir), new_scratch_path(spark, "ingest")
    ).records


_TYPE_MISMATCH_PREDICATE = " OR ".join(
    f"fields[{position}] IS NOT NULL AND {name} IS NULL"
    for position, name in enumerate(sql.FIELD_TYPES, 1)
)
INGEST_CUSTOMER_EXPORT_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTES}
SELECT * EXCLUDE (fields), len(fields) <> 11 OR {_TYPE_MISMATCH_PREDICATE} AS malformed FROM exported
"""


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export file and report mismatches with the record schema."""
    return infer_field_types(read_export_lines(spark, export_location(data_dir)))


INFER_EXPORT_SCHEMA_SQL = f"WITH {sql.EXPORT_RECORDS_CTES} " + sql.union_all(
    [
        f"""SELECT file_id, {position} AS position, '{name}' AS field_name,
               CASE count(text) WHEN 0 THEN 'string'
                    WHEN count({sql.cast_csv_field("text", "INTEGER")}) THEN 'int'
                    WHEN count({sql.cast_csv_field("text", "BIGINT")}) THEN 'bigint'
                    WHEN count({sql.cast_csv_field("text", "DOUBLE")}) THEN 'double'
                    WHEN count({sql.cast_csv_field("text", "BOOLEAN")}) THEN 'boolean'
                    ELSE 'string' END AS inferred_type,
               count(text) AS value_count,
               count(text) - count({sql.cast_csv_field("text", sql_type)}) AS mistyped_count
        FROM (SELECT DISTINCT file_id FROM export_lines)
        LEFT JOIN (SELECT file_id, fields[{position}] AS text FROM split_lines) USING (file_id)
        GROUP BY file_id"""
        for position, (name, sql_type) in enumerate(sql.FIELD_TYPES.items(), 1)
    ]
)


def load_export_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export using its headers and inferred types, then unpivot the table to one row per value."""
    return unpivot_values(
        load_with_inferred_schema(
            spark, export_location(data_dir), new_scratch_path(spark, "by-header")
        )
    )


LOAD_EXPORT_BY_HEADER_SQL = f"""
WITH {sql.SPLIT_LINES_CTE},
placed AS (SELECT file_id, line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS place FROM all_lines),
named AS (SELECT file_id, text AS column_name, min(place) AS place FROM placed WHERE line_no = 1 GROUP BY ALL),
typed AS (
    SELECT file_id, line_no, column_name, text,
           CASE count(*) OVER same_column
                WHEN count({sql.cast_csv_field("text", "INTEGER")}) OVER same_column THEN 'int'
                WHEN count({sql.cast_csv_field("text", "BIGINT")}) OVER same_column THEN 'bigint'
                WHEN count({sql.cast_csv_field("text", "DOUBLE")}) OVER same_column THEN 'double'
                WHEN count({sql.cast_csv_field("text", "BOOLEAN")}) OVER same_column THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM placed JOIN named USING (file_id, place)
    WHERE line_no <> 1 AND text IS NOT NULL AND column_name IS NOT NULL
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT * EXCLUDE (text),
       CASE WHEN inferred_type IN ('int', 'bigint') THEN text::BIGINT END AS integer_value,
       CASE WHEN inferred_type = 'double' THEN text::DOUBLE END AS double_value,
       CASE WHEN inferred_type = 'boolean' THEN text::BOOLEAN END AS boolean_value,
       CASE WHEN inferred_type = 'string' THEN text END AS text_value
FROM typed
"""


def publish_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV export to a topic and return each raw message with its decoded record."""
    topic = ParquetTopic(spark, new_scratch_path(spark, "topic"))
    publish_export(export_location(data_dir), topic)
    return decode_records(
        topic.read(), keep=[col("msg_value").cast("string").alias("message")]
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's retained messages into typed records."""
    return decode_records(message_topic(spark, data_dir).read())


DECODE_MESSAGES_SQL = f"WITH {sql.MESSAGES_CTES} SELECT * FROM messages"


def stream_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the archive or quarantine and return its validation status."""
    work_dir = new_scratch_path(spark, "archive")
    archive_path = f"{work_dir}/archive"
    quarantine_path = f"{work_dir}/quarantine"
    await_queries(
        start_archive(
            message_topic(spark, data_dir),
            archive_path,
            quarantine_path,
            StreamRun.once_in(work_dir),
        )
    )

    clean_df = (
        BatchLog(spark, archive_path)
        .read(ARCHIVE_SCHEMA)
        .withColumn("status", lit(CLEAN))
    )
    rejected_df = BatchLog(spark, quarantine_path).read(QUARANTINE_SCHEMA)
    return clean_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *MESSAGE_KEY, "status", "bad_field"
    )


_TYPE_MISMATCH_CASES = " ".join(
    f"WHEN json_type(body, '$.{name}') <> 'NULL' AND {name} IS NULL THEN '{name}'"
    for name in sql.FIELD_TYPES
)
_MISSING_FIELD_CASES = " ".join(
    f"WHEN {name} IS NULL {f'OR isnan({name})' if sql_type == 'DOUBLE' else ''} THEN '{name}'"
    for name, sql_type in sql.FIELD_TYPES.items()
    if name != "customer_id"
)
STREAM_CLEAN_ARCHIVE_SQL = f"""
WITH {sql.MESSAGES_CTES},
checked AS (
    SELECT msg_partition, msg_offset, json_type(body) IS DISTINCT FROM 'OBJECT' AS unreadable,
           CASE {_TYPE_MISMATCH_CASES} END AS mistyped, CASE {_MISSING_FIELD_CASES} END AS missing
    FROM bodies JOIN messages USING (msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset,
       CASE WHEN unreadable THEN 'unreadable' WHEN mistyped IS NOT NULL THEN 'mistyped'
            WHEN missing IS NOT NULL THEN 'incomplete' ELSE 'clean' END AS status,
       CASE WHEN NOT unreadable THEN coalesce(mistyped, missing) END AS bad_field
FROM checked
"""
