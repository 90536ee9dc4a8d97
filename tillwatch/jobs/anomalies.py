"""Train the anomaly detector, evaluate it on held-out rows and run batch scoring."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, when

from tillwatch.models.components import PrincipalComponents
from tillwatch.models.detector import AnomalyDetector, is_anomalous
from tillwatch.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillwatch.operators.changes import latest_per_group
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.operators.messages import decode_records
from tillwatch.operators.sampling import held_out_rows, training_rows, with_split
from tillwatch.runtime import materialize
from tillwatch.schema import ID_FIELD, MESSAGE_KEY
from tillwatch.sources.exports import read_export, stage_export
from tillwatch.sources.storage import BatchLog, SnapshotTable
from tillwatch.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnomalyProjection:
    """A fitted detector and all scored rows (``located``), projected on two principal components of the training set."""

    detector: AnomalyDetector
    located: DataFrame

    @classmethod
    def fit(
        cls, records: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> Self:
        """Split the valid records, fit on the training set, and score each row of both splits once."""
        split_df = with_split(
            filter_valid_rows(records), settings.train_share, settings.seed
        )
        train_df = training_rows(split_df)
        uncalibrated = AnomalyDetector.grown_on(
            train_df, settings.forest, settings.contamination
        )
        projected = PrincipalComponents.fit(train_df, uncalibrated.features).project(
            uncalibrated.features.transform(split_df)
        )
        scored = materialize(
            uncalibrated.score_scaled(projected).select(
                *split_df.columns, "pc1", "pc2", "anomaly_score"
            )
        )
        detector = uncalibrated.calibrated_by(training_rows(scored))
        label = when(is_anomalous(), "Anomaly").otherwise("Normal")
        return cls(detector, detector.flag(scored).withColumn("label", label))

    def chart(self) -> DataFrame:
        """Return the scatter chart dataset, which contains only the held-out rows."""
        return held_out_rows(self.located).select(
            ID_FIELD, "pc1", "pc2", "anomaly_score", "anomaly", "label"
        )


class TrainingResult(NamedTuple):
    """The scored valid records of both splits, and the number of held-out records flagged as anomalies."""

    scored: DataFrame
    held_out_anomalies: int


class ScreeningResult(NamedTuple):
    """The stored anomalies, and the counts of scored and flagged records."""

    anomalies: DataFrame
    scored_count: int
    anomaly_count: int


def train_detector(
    spark: SparkSession,
    export_path: str,
    model_path: str,
    chart_path: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Fit a detector on the training split of the export's valid records and save it, overwriting ``model_path``.

    The held-out split is written as the anomaly map to ``chart_path``, by default ``<model_path>/held_out_map``.
    """
    projection = AnomalyProjection.fit(stage_export(spark, export_path), settings)
    if projection.detector.forest.sample_size:
        projection.detector.save(spark, model_path)
    else:
        log.warning(
            "%s has no usable training records, so the detector at %s is left as it is",
            export_path,
            model_path,
        )

    chart_df = SnapshotTable(spark, chart_path or f"{model_path}/held_out_map").replace(
        projection.chart()
    )
    held_out_count, anomaly_count = chart_df.agg(
        count("*"), count_if(is_anomalous())
    ).first()
    log.info(
        "Flagged %d of %d held-out records as anomalies", anomaly_count, held_out_count
    )
    return TrainingResult(projection.located.drop("pc1", "pc2", "label"), anomaly_count)


def screen_export(
    spark: SparkSession, export_path: str, model_path: str, output_path: str
) -> ScreeningResult:
    """Score the export with the saved detector and write its anomalous records in a single pass."""
    observation = Observation()
    scored = AnomalyDetector.load(spark, model_path).score(
        read_export(spark, export_path)
    )
    observed = scored.observe(
        observation,
        count("*").alias("scored"),
        count_if(is_anomalous()).alias("flagged"),
    )
    anomalies = SnapshotTable(spark, output_path).replace(
        observed.filter(is_anomalous()).drop("anomaly")
    )
    log.info("Flagged %(flagged)d of %(scored)d records as anomalies", observation.get)
    return ScreeningResult(
        anomalies, observation.get["scored"], observation.get["flagged"]
    )


def backfill_scores(topic: Topic, model_path: str, scores_path: str) -> DataFrame:
    """Rescore the retained messages into the table at ``scores_path``, and return them with their stored scores.

    The topic is read and decoded once. Each run appends one batch, which supersedes earlier scores for the same
    messages without reading existing batches. The key is the message's position in the topic, which is unique and
    evenly distributed; customer ids repeat and are heavily skewed by one hot key.
    """
    records = materialize(filter_valid_rows(decode_records(topic.read())))
    scored = AnomalyDetector.load(topic.spark, model_path).score(records)
    score_log = BatchLog(topic.spark, scores_path)
    stored_scores = score_log.append(
        scored.select(*MESSAGE_KEY, "anomaly_score", "anomaly"), score_log.next_number()
    )
    return records.join(stored_scores, list(MESSAGE_KEY))


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """Return the latest score for every backfilled message, including those the topic no longer retains."""
    return latest_per_group(BatchLog(spark, scores_path).read(), MESSAGE_KEY).drop(
        "batch_id"
    )
