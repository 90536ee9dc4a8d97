"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends expose messages as ``msg_partition``, ``msg_offset``, ``msg_time`` and ``msg_value``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillwatch.schema import MESSAGE_SCHEMA
from tillwatch.sources.storage import NumberedDirectories

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"

# Default limits on micro-batch size when processing a backlog.
FILES_PER_BATCH = 100
MESSAGES_PER_BATCH = 10_000_000

# A Kafka partition with more messages than this in one read is split across several tasks.
MESSAGES_PER_TASK = 1_000_000

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
OFFSETS_PER_DELIVERY = 2**33


class Topic(Protocol):
    """Interface for reading from and publishing to a message topic."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def read_stream(self) -> DataFrame:
        """Read messages as a streaming DataFrame."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each ``msg_value`` without a key. Blocks until all are persisted and raises on failure."""


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic. Each call to ``publish`` atomically adds one ``delivery`` directory."""

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )

    def publish(self, messages_df: DataFrame) -> None:
        delivery_dirs = NumberedDirectories(self.spark, self.path, "delivery")
        delivery_id = delivery_dirs.next_number()
        offset = (
            delivery_id * OFFSETS_PER_DELIVERY
            + monotonically_increasing_id() % OFFSETS_PER_DELIVERY
        )
        delivery_df = messages_df.select(
            spark_partition_id().cast("bigint").alias("msg_partition"),
            offset.alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "msg_value",
        )
        with delivery_dirs.folder(delivery_id).created_whole() as staging_dir:
            delivery_df.write.parquet(staging_dir.uri)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the session's classpath."""

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "earliest"
    messages_per_batch: int = MESSAGES_PER_BATCH

    def read(self) -> DataFrame:
        return self._as_messages(
            self.spark.read.format(KAFKA_FORMAT).options(**self._subscription()).load()
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self._subscription(),
            startingOffsets=self.starting_offsets,
            maxOffsetsPerTrigger=self.messages_per_batch,
        )
        return self._as_messages(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        values_df = messages_df.select(col("msg_value").alias("value"))
        values_df.write.format(KAFKA_FORMAT).options(**options).mode("append").save()

    def _subscription(self) -> dict[str, str | int]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
        }

    @staticmethod
    def _as_messages(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            col("partition").cast("bigint"), "offset", "timestamp", "value"
        ).toDF(*MESSAGE_SCHEMA.names)


def open_topic(
    spark: SparkSession,
    address: str,
    starting_offsets: str = "earliest",
    batch_size: int | None = None,
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a Parquet topic for any other address.

    ``batch_size`` limits each micro-batch, in messages for Kafka and in files for Parquet.
    """
    if not address.startswith(KAFKA_SCHEME):
        return ParquetTopic(spark, address, batch_size or FILES_PER_BATCH)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(
        spark, servers, name, starting_offsets, batch_size or MESSAGES_PER_BATCH
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)
