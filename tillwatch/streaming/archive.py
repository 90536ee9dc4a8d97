"""Archive the topic's valid records and quarantine invalid messages with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, TimestampType

from tillwatch.operators.messages import CLEAN, validate_messages
from tillwatch.runtime import cached
from tillwatch.schema import (
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    RECORD_SCHEMA,
    build_schema,
)
from tillwatch.sources.storage import BatchLog
from tillwatch.sources.topics import Topic
from tillwatch.streaming.running import StreamRun

ARCHIVE_SCHEMA = build_schema(
    MESSAGE_POSITION_SCHEMA, RECORD_SCHEMA, msg_time=TimestampType()
)
QUARANTINE_SCHEMA = build_schema(
    MESSAGE_SCHEMA, status=StringType(), bad_field=StringType()
)


def start_archive(
    topic: Topic, archive_path: str, quarantine_path: str, runner: StreamRun
) -> StreamingQuery:
    """Route each message to exactly one table: the archive as a typed record, or the quarantine as raw bytes."""
    clean_log = BatchLog(topic.spark, archive_path)
    rejected_log = BatchLog(topic.spark, quarantine_path)
    is_clean = col("status") == CLEAN

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache to parse once for both writes. Only rejected messages need their raw payload.
        with cached(
            batch_df.withColumn("msg_value", when(~is_clean, col("msg_value")))
        ) as validated_df:
            clean_log.append(
                validated_df.filter(is_clean).select(*ARCHIVE_SCHEMA.names), batch_id
            )
            rejected_log.append(
                validated_df.filter(~is_clean).select(*QUARANTINE_SCHEMA.names),
                batch_id,
            )

    return runner.each_batch(
        validate_messages(topic.read_stream()),
        write_batch,
        lambda: clean_log.is_empty() and rejected_log.is_empty(),
    )
