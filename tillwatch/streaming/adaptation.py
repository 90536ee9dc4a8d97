"""Online updates for the anomaly detector: old trees are replaced with trees trained on recent messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tillwatch.models.detector import AnomalyDetector
from tillwatch.operators.messages import decode_records
from tillwatch.schema import MESSAGE_POSITION_SCHEMA, RECORD_SCHEMA, build_schema
from tillwatch.sources.storage import BatchLog, VersionedStore
from tillwatch.sources.topics import Topic
from tillwatch.streaming.running import StreamRun

TREES_PER_UPDATE = 25

SCORED_MESSAGE_SCHEMA = build_schema(
    MESSAGE_POSITION_SCHEMA,
    RECORD_SCHEMA,
    anomaly_score=DoubleType(),
    threshold=DoubleType(),
    anomaly=IntegerType(),
    detector_version=LongType(),
)


def start_detector_updates(
    topic: Topic,
    model: str,
    output: str,
    runner: StreamRun,
    trees_per_update: int = TREES_PER_UPDATE,
    messages_per_update: int = 0,
) -> StreamingQuery:
    """Write each batch's scores to ``<output>/scores``, then update the detector in ``<output>/detector``.

    The initial detector is loaded from ``model``, which is never modified. An update runs once
    ``messages_per_update`` valid messages have arrived since the last one, and requires at least the
    per-tree sample size. Messages are always scored before they are used for training.
    """
    updater = _DetectorUpdater(
        topic.spark, model, output, trees_per_update, messages_per_update
    )
    return runner.each_batch(
        decode_records(topic.read_stream()), updater.process, updater.scores.is_empty
    )


class _DetectorUpdater:
    """Scores batches and updates the detector. Version n covers the first n batches, so retries are idempotent."""

    def __init__(
        self, spark: SparkSession, model: str, output: str, trees: int, messages: int
    ):
        self.scores = BatchLog(spark, f"{output}/scores")
        self._versions = VersionedStore(spark, f"{output}/detector")
        self._trees, self._messages = trees, messages
        if self._versions.is_empty():
            self._adopt(AnomalyDetector.load(spark, model), version=0)
        else:
            self._version = self._versions.numbers()[-1]
            self._detector = AnomalyDetector.read(self._versions.folder(self._version))
        if not 0 < trees <= self._detector.forest.settings.trees:
            raise ValueError(
                f"An update replaces from 1 to {self._detector.forest.settings.trees} trees."
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = lit(self._version).cast("bigint")
        self.scores.append(
            self._detector.score(batch_df).withColumn("detector_version", version),
            batch_id,
        )
        if batch_id < self._version:
            return

        recent_df = self.scores.read_batches(
            range(self._version, batch_id + 1), RECORD_SCHEMA
        )
        if (
            recent_df.count()
            >= max(self._messages, self._detector.forest.sample_size)
            > 0
        ):
            seed = self._detector.forest.settings.seed + batch_id + 1
            self._adopt(
                self._detector.renewed_on(recent_df, self._trees, seed), batch_id + 1
            )

    def _adopt(self, detector: AnomalyDetector, version: int) -> None:
        with self._versions.publish(version) as staging_dir:
            detector.write(staging_dir)
        self._detector, self._version = detector, version
