"""Definitions and storage backends for the three dashboard collections."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, sha2, struct, to_json
from pyspark.sql.types import StructType

from tillwatch.schema import (
    AT_RISK_LOG_SCHEMA,
    CITY_KEY,
    CITY_LOG_SCHEMA,
    MESSAGE_KEY,
    SEGMENT_KEY,
    SEGMENT_LOG_SCHEMA,
)
from tillwatch.sources.storage import BatchLog, SnapshotTable
from tillwatch.sources.tables import read_table
from tillwatch.sources.topics import FILES_PER_BATCH, read_parquet_stream

MONGO_SCHEMES = ("mongodb://", "mongodb+srv://")


@dataclass(frozen=True)
class Collection:
    """A micro-batch log that holds running totals grouped by ``keys``, or alerts if ``keys`` is empty."""

    name: str
    log_table: str
    keys: tuple[str, ...]
    schema: StructType = field(compare=False, repr=False)


CUSTOMER_SEGMENTS = Collection(
    "customer_segments", "segment_log", SEGMENT_KEY, SEGMENT_LOG_SCHEMA
)
CITY_SEGMENTS = Collection("city_segments", "city_log", CITY_KEY, CITY_LOG_SCHEMA)
AT_RISK_CUSTOMERS = Collection(
    "at_risk_customers", "at_risk_log", (), AT_RISK_LOG_SCHEMA
)
COLLECTIONS = (CUSTOMER_SEGMENTS, CITY_SEGMENTS, AT_RISK_CUSTOMERS)


class CollectionSource(Protocol):
    """Read-only interface to a collection backend."""

    spark: SparkSession

    def read(self, collection: Collection) -> DataFrame:
        """Read the collection's log. Superseded totals are included and alerts are deduplicated."""


class CollectionStore(CollectionSource, Protocol):
    """Read-write interface to a collection backend, usable as a streaming sink."""

    def append(
        self, collection: Collection, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Append a micro-batch idempotently."""

    def is_empty(self, collection: Collection) -> bool:
        """Return True if no batch has been appended yet."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the auxiliary collection ``name`` with ``df``."""


@dataclass(frozen=True)
class ParquetStore:
    """Stores each collection as a Parquet table under ``path``, partitioned by batch ID."""

    spark: SparkSession
    path: str

    def log(self, collection: Collection) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/{collection.name}")

    def read(self, collection: Collection) -> DataFrame:
        return self.log(collection).read(collection.schema)

    def append(
        self, collection: Collection, batch_df: DataFrame, batch_id: int
    ) -> None:
        self.log(collection).append(batch_df, batch_id)

    def is_empty(self, collection: Collection) -> bool:
        return self.log(collection).is_empty()

    def replace(self, name: str, df: DataFrame) -> None:
        SnapshotTable(self.spark, f"{self.path}/{name}").replace(df)


@dataclass(frozen=True)
class MongoStore:
    """Stores collections in ``database`` on the server at ``uri``. Requires the MongoDB Spark connector."""

    spark: SparkSession
    uri: str = field(repr=False)
    database: str

    def read(self, collection: Collection) -> DataFrame:
        reader = self.spark.read.format("mongodb").schema(collection.schema)
        return reader.options(**self._options(collection.name)).load()

    def append(
        self, collection: Collection, batch_df: DataFrame, batch_id: int
    ) -> None:
        # Upsert on a deterministic ID so that task and batch retries do not create duplicates.
        upsert_key = (
            struct("batch_id", *collection.keys)
            if collection.keys
            else struct(*MESSAGE_KEY)
        )
        documents_df = batch_df.withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        ).withColumn("_id", sha2(to_json(upsert_key), 256))
        writer = documents_df.write.format("mongodb").mode("append")
        writer.options(
            **self._options(collection.name),
            operationType="replace",
            upsertDocument=True,
        ).save()

    def is_empty(self, collection: Collection) -> bool:
        return self.read(collection).isEmpty()

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.format("mongodb").mode("overwrite").options(
            **self._options(name)
        ).save()

    def _options(self, name: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": name,
        }


@dataclass(frozen=True)
class LogTableSource:
    """Reads collections from append-only tables in ``data_dir``, which may contain duplicates from retries."""

    spark: SparkSession
    data_dir: str

    def read(self, collection: Collection) -> DataFrame:
        log_df = read_table(self.spark, self.data_dir, collection.log_table)
        # Totals need no deduplication because only one row per group is used downstream.
        return log_df if collection.keys else log_df.distinct()


def open_store(
    spark: SparkSession, uri: str, database: str | None = None
) -> CollectionStore:
    """Return a MongoDB store for ``mongodb://host:port/database``, or a Parquet store for any other URI.

    If set, ``database`` overrides the database in a MongoDB URI or selects a subdirectory of a Parquet path.
    """
    if not uri.startswith(MONGO_SCHEMES):
        return ParquetStore(spark, f"{uri}/{database}" if database else uri)
    if not (database := database or urlsplit(uri).path.strip("/")):
        raise ValueError("Name the MongoDB database, in the address or on its own.")
    return MongoStore(spark, uri, database)


def read_log_stream(
    spark: SparkSession,
    path: str,
    collection: Collection,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a collection's Parquet log, taking ``batch_id`` from the partition path if the files lack it."""
    log_df = read_parquet_stream(spark, path, collection.schema, files_per_batch)
    path_batch_id = regexp_extract(
        "_metadata.file_path", r"/batch_id=(\d+)/[^/]+$", 1
    ).try_cast("bigint")
    return log_df.withColumn("batch_id", coalesce("batch_id", path_batch_id))
