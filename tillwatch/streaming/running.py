"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.runtime import create_local_df
from tillwatch.sources.filesystem import HadoopPath
from tillwatch.sources.storage import SnapshotTable, consume_batch

POLL_INTERVAL_SECONDS = 1
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamRun:
    """Starts streaming queries with a given checkpoint location and trigger.

    With ``drain``, a query processes the messages available at startup and terminates. Otherwise it runs
    until stopped, triggering a micro-batch every ``interval``.

    Every batch commits one file per state partition, and the partition count is fixed on a checkpoint's
    first run. It defaults to the session's shuffle partition count unless ``state_partitions`` is set.
    """

    checkpoint: str
    drain: bool = False
    interval: str = "0 seconds"
    state_partitions: int | None = None

    @classmethod
    def once_in(cls, job_dir: str) -> StreamRun:
        """Create an ``availableNow`` runner with its checkpoint under ``job_dir``."""
        return cls(f"{job_dir}/checkpoint", drain=True)

    def branch(self, name: str) -> StreamRun:
        """Return a copy that uses the checkpoint subdirectory ``name``, since queries cannot share a checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_is_empty: Callable[[], bool],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` must tolerate retried batches."""
        self._refuse_foreign_output(stream_df.sparkSession, output_is_empty)
        writer = self._writer(stream_df).outputMode(mode).foreachBatch(write_batch)
        return (
            self._start_with_state(stream_df.sparkSession, writer)
            if self.state_partitions
            else writer.start()
        )

    def into_table(
        self,
        stream_df: DataFrame,
        path: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        mode: str = "append",
        opening: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start a query that replaces the table at ``path`` with ``merge(stored_df, batch_df)`` on each batch.

        Version 0 is initialized from ``opening``, which defaults to an empty DataFrame with the stream's
        schema. Version n covers the first n batches, so a retried batch is not merged twice.
        """
        spark = stream_df.sparkSession
        table = SnapshotTable(spark, path)
        opening = (
            create_local_df(spark, [], stream_df.schema) if opening is None else opening
        )
        if table.is_empty():
            table.replace(opening)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_version = table.numbers()[-1]
            if latest_version < batch_id:
                raise ValueError(
                    f"{path} lacks batches that the checkpoint {self.checkpoint} has already passed."
                )
            if latest_version > batch_id:
                consume_batch(batch_df)
            else:
                table.replace(merge(table.read(opening.schema), batch_df))

        return self.each_batch(
            stream_df, write_batch, lambda: table.numbers() == [0], mode
        )

    def into_files(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends to a Parquet directory with exactly-once semantics."""
        spark = stream_df.sparkSession
        self._refuse_foreign_output(
            spark, lambda: not (HadoopPath(spark, path) / "_spark_metadata").names()
        )
        return self._writer(stream_df).format("parquet").start(path)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(availableNow=True)
            if self.drain
            else writer.trigger(processingTime=self.interval)
        )

    def _start_with_state(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Override shuffle partitions only while the query starts, which is when it copies the session config."""
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, self.state_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)

    def _refuse_foreign_output(
        self, spark: SparkSession, output_is_empty: Callable[[], bool]
    ) -> None:
        """Reject a new checkpoint with non-empty output: batch IDs restart at 0 and would be mistaken for retries."""
        if (
            not (HadoopPath(spark, self.checkpoint) / "offsets").names()
            and not output_is_empty()
        ):
            raise ValueError(
                f"The output holds batches that the checkpoint {self.checkpoint} knows nothing of. "
                "Resume with the checkpoint that wrote them, or choose a new output."
            )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
