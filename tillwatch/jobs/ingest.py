"""Incrementally load CSV exports into a typed table, reloading a file only when its contents change.

A table consists of three logs that share batch ids: ``records``, ``malformed_lines`` and ``files``. A load is
committed once its ``files`` batch is written, and readers see only the latest load of each file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.types import BooleanType, DecimalType, LongType

from tillwatch.operators.changes import latest_per_group
from tillwatch.operators.exports import HEADER_LINE, parse_export
from tillwatch.operators.headers import parse_by_header
from tillwatch.runtime import broadcast_if_small, materialize
from tillwatch.schema import (
    EXPORT_LINE_SCHEMA,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    build_schema,
)
from tillwatch.sources.exports import read_export_lines
from tillwatch.sources.storage import BatchLog, SnapshotTable

LOADED_RECORD_SCHEMA = build_schema(
    EXPORT_LINE_SCHEMA, RECORD_SCHEMA, malformed=BooleanType()
)
LOADED_FILE_SCHEMA = build_schema(file_id=LongType(), checksum=DecimalType(38))


class IngestedTables(NamedTuple):
    """The records and malformed lines from the latest load of each file."""

    records: DataFrame
    malformed_lines: DataFrame


def ingest_export(
    spark: SparkSession, export_path: str, table_path: str
) -> IngestedTables:
    """Load the export's new and changed files into ``table_path``, and return the table's current contents.

    A malformed line still produces a record with the fields that could be parsed. A file that was appended to or
    replaced is reloaded, superseding its earlier rows. Unchanged files are not parsed, so reruns are idempotent,
    and a failed run is recovered by the next one.
    """
    records_log, malformed_log, files_log = _open_batch_logs(spark, table_path)
    lines = read_export_lines(spark, export_path)
    line_hash = xxhash64("line_text", col("line_no") == HEADER_LINE).cast("decimal(28)")
    checksums = lines.groupBy("file_id").agg(F.sum(line_hash).alias("checksum"))
    # Checksums are computed before records are read, so a file that changes in between is reloaded on the next run.
    if files_log.is_empty():
        changed_files = materialize(checksums)
    else:
        changed_files = broadcast_if_small(
            checksums.join(
                _read_latest_loads(files_log), LOADED_FILE_SCHEMA.names, "left_anti"
            )
        )
        lines = lines.join(changed_files, "file_id", "left_semi")

    if files_log.is_empty() or not changed_files.isEmpty():
        batch_id = records_log.next_number()
        text_if_malformed = when(col("malformed"), col("line_text"))
        stored_records = records_log.append(
            parse_export(lines).withColumn("line_text", text_if_malformed), batch_id
        )
        malformed_log.append(
            stored_records.filter("malformed").select(*EXPORT_LINE_SCHEMA.names),
            batch_id,
        )
        files_log.append(changed_files, batch_id)
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> IngestedTables:
    """Read the current rows of a table written by ``ingest_export``."""
    records_log, malformed_log, files_log = _open_batch_logs(spark, table_path)
    records, malformed = records_log.read(LOADED_RECORD_SCHEMA), malformed_log.read(
        EXPORT_LINE_SCHEMA
    )
    if not records_log.numbers() == files_log.numbers() == [0]:
        latest_loads = broadcast_if_small(
            _read_latest_loads(files_log).select("file_id", "batch_id")
        )
        records, malformed = (
            df.join(latest_loads, latest_loads.columns, "left_semi")
            for df in (records, malformed)
        )
    return IngestedTables(
        records.select("file_id", *RECORD_FIELDS, "malformed"),
        malformed.select(*EXPORT_LINE_SCHEMA.names),
    )


def load_with_inferred_schema(
    spark: SparkSession, export_path: str, table_path: str
) -> DataFrame:
    """Overwrite the table at ``table_path`` with the export, inferring the schema from its headers and values."""
    return SnapshotTable(spark, table_path).replace(
        parse_by_header(read_export_lines(spark, export_path))
    )


def _open_batch_logs(spark: SparkSession, table_path: str) -> list[BatchLog]:
    return [
        BatchLog(spark, f"{table_path}/{name}")
        for name in ("records", "malformed_lines", "files")
    ]


def _read_latest_loads(files_log: BatchLog) -> DataFrame:
    return latest_per_group(files_log.read(LOADED_FILE_SCHEMA), ["file_id"])
