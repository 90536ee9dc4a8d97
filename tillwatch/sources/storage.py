"""Parquet outputs that tolerate retries and interrupted writes.

Both layouts use numbered directories, such as ``batch_id=7`` or ``version=3``. Each directory is staged
under a hidden name, renamed when complete, and immutable afterwards. Concurrent writers to the same
output are not supported.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.runtime import create_local_df
from tillwatch.schema import BATCH_SCHEMA, build_schema
from tillwatch.sources.filesystem import HadoopPath


class NumberedDirectories:
    """Manages the directories ``<label>=0``, ``<label>=1`` and so on under a root path."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._prefix = f"{label}="

    def folder(self, number: int) -> HadoopPath:
        return self.root / f"{self._prefix}{number}"

    def numbers(self) -> list[int]:
        """Return the existing directory numbers in ascending order."""
        names = [name for name in self.root.names() if name.startswith(self._prefix)]
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def is_empty(self) -> bool:
        return not self.numbers()


class VersionedStore(NumberedDirectories):
    """Stores an output as versioned snapshots. Readers use the latest version.

    A process deletes only the old versions that it published, retaining a few for in-flight reads.
    Versions from earlier runs are never deleted.
    """

    KEPT_VERSIONS = 3
    _PUBLISHED: ClassVar[dict[str, deque[HadoopPath]]] = defaultdict(deque)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "version")
        self._published = self._PUBLISHED[self.root.uri]

    def current(self) -> HadoopPath:
        """Return the directory of the latest version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved at {self.root.uri}.")
        return self.folder(versions[-1])

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[HadoopPath]:
        """Yield a staging directory, then commit it as ``version``, which defaults to the next version."""
        version_dir = self.folder(self.next_number() if version is None else version)
        with version_dir.created_whole() as staging_dir:
            yield staging_dir
        if any(
            previous_dir.uri == version_dir.uri or not previous_dir.exists()
            for previous_dir in self._published
        ):
            # The path was cleared externally, so the tracked directories may no longer belong to this process.
            self._published.clear()
        self._published.append(version_dir)
        if len(self._published) > self.KEPT_VERSIONS:
            self._published.popleft().discard()


class SnapshotTable(VersionedStore):
    """A Parquet table whose previous snapshot stays readable until the next one is committed."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest snapshot. If ``schema`` is given, a table with no snapshots reads as empty."""
        if schema is None:
            return self.spark.read.parquet(self.current().uri)
        if self.is_empty():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.current().uri)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot and read the table back."""
        with self.publish(version) as staging_dir:
            df.write.parquet(staging_dir.uri)
        return self.read(df.schema)


class BatchLog(NumberedDirectories):
    """A Parquet table partitioned by ``batch_id``, with exactly-once appends."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "batch_id")

    def read(
        self, schema: StructType | None = None, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the log. With a batch ``schema``, a missing log reads as empty and ``batch_ids`` filters batches."""
        if schema is None:
            return self.spark.read.parquet(self.root.uri)
        schema_ = (
            schema if "batch_id" in schema.names else build_schema(BATCH_SCHEMA, schema)
        )
        paths = (
            [self.root.uri]
            if batch_ids is None
            else [self.folder(batch_id).uri for batch_id in batch_ids]
        )
        if not paths or not self.root.exists():
            return create_local_df(self.spark, [], schema_)
        return (
            self.spark.read.schema(schema_)
            .option("basePath", self.root.uri)
            .parquet(*paths)
            .select(*schema_.names)
        )

    def read_batches(self, batch_ids: Iterable[int], schema: StructType) -> DataFrame:
        """Read the given batches without the partition column, and without listing the other partitions."""
        return self.spark.read.schema(schema).parquet(
            *[self.folder(batch_id).uri for batch_id in batch_ids]
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it already exists, then read it back from the log."""
        batch_dir = self.folder(batch_id)
        if batch_dir.exists():
            consume_batch(batch_df)
        else:
            with batch_dir.created_whole() as staging_dir:
                batch_df.write.parquet(staging_dir.uri)
        return self.read_batches([batch_id], batch_df.schema)


def consume_batch(batch_df: DataFrame) -> None:
    """Write a retried micro-batch to the no-op sink, since Spark commits state only when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()
