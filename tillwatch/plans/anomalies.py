"""Isolation forest anomaly detection queries for customers and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.jobs.anomalies import (
    AnomalyProjection,
    backfill_scores,
    screen_export,
    train_detector,
)
from tillwatch.models.detector import AnomalyDetector, anomalies_per_segment
from tillwatch.models.features import FeatureModel
from tillwatch.models.forest import IsolationForest
from tillwatch.operators.moments import moments_per_group
from tillwatch.operators.profiling import string_columns
from tillwatch.plans.inputs import export_location, message_topic, read_valid_customers
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import ID_FIELD, MESSAGE_KEY
from tillwatch.sources.storage import BatchLog, SnapshotTable
from tillwatch.streaming.alerts import AlertSink, start_anomaly_alerts
from tillwatch.streaming.running import StreamRun, await_queries


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the customer table, save it and return the saved model's nodes."""
    customers = read_valid_customers(spark, data_dir)
    model_path = new_scratch_path(spark, "forest")
    IsolationForest.fit(customers, FeatureModel.fit(customers)).save(spark, model_path)
    return IsolationForest.load(spark, model_path).table(spark)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid customer row with the saved detector, flagging the top 5% as anomalies."""
    customers = read_valid_customers(spark, data_dir)
    return AnomalyDetector.load(spark, _train_and_save_detector(customers)).score(
        customers
    )


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and save the detector's threshold, and count the training rows above and at it."""
    customers = read_valid_customers(spark, data_dir)
    detector, scored = AnomalyDetector.grown_on(customers).calibrate(customers)
    detector.save(spark, new_scratch_path(spark, "detector"))
    return detector.describe(scored)


def anomaly_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate per segment (membership tier, age group and city)."""
    customers = read_valid_customers(spark, data_dir)
    _, scored = AnomalyDetector.grown_on(customers).calibrate(
        customers, keep=["membership_type", "age", "city"]
    )
    return anomalies_per_segment(scored)


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomalous and normal customers by each numeric column's mean, dispersion and range."""
    customers = read_valid_customers(spark, data_dir)
    numeric_cols = customers.drop(ID_FIELD, *string_columns(customers)).columns
    _, scored = AnomalyDetector.grown_on(customers).calibrate(
        customers, keep=numeric_cols
    )
    return moments_per_group(scored, "anomaly", numeric_cols)


def anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project normal and anomalous customers onto two principal components, and save the test set as chart data."""
    projection = AnomalyProjection.fit(read_valid_customers(spark, data_dir))
    SnapshotTable(spark, new_scratch_path(spark, "anomaly-map")).replace(
        projection.chart()
    )
    return projection.located.drop("threshold", "anomaly")


def train_anomaly_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the detector from the CSV export, and return the scores of both splits."""
    return train_detector(
        spark, export_location(data_dir), new_scratch_path(spark, "detector")
    ).scored


def anomalous_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV export with a detector trained on the customer table, and return the anomalies with counts."""
    model_path = _train_and_save_detector(read_valid_customers(spark, data_dir))
    result = screen_export(
        spark,
        export_location(data_dir),
        model_path,
        new_scratch_path(spark, "anomalies"),
    )
    return result.anomalies.withColumns(
        {
            "scored_count": lit(result.scored_count).cast("bigint"),
            "anomaly_count": lit(result.anomaly_count).cast("bigint"),
        }
    )


def anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the topic's retained messages in batch, and join each stored score to its message."""
    model_path = _train_and_save_detector(read_valid_customers(spark, data_dir))
    return backfill_scores(
        message_topic(spark, data_dir), model_path, new_scratch_path(spark, "scores")
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incoming messages with the saved detector, store the anomalies and return every score."""
    model_path = _train_and_save_detector(read_valid_customers(spark, data_dir))
    work_dir = new_scratch_path(spark, "anomaly-alerts")
    sink = AlertSink(spark, f"{work_dir}/alerts", console=False)
    scores_path = f"{work_dir}/scores"
    await_queries(
        start_anomaly_alerts(
            message_topic(spark, data_dir),
            model_path,
            sink,
            StreamRun.once_in(work_dir),
            scores_path,
        )
    )
    return (
        BatchLog(spark, scores_path)
        .read()
        .select(*MESSAGE_KEY, ID_FIELD, "anomaly_score", "threshold", "anomaly")
    )


def _train_and_save_detector(rows: DataFrame) -> str:
    """Train a detector on ``rows``, save it and return the model path."""
    model_path = new_scratch_path(rows.sparkSession, "detector")
    AnomalyDetector.fit(rows).save(rows.sparkSession, model_path)
    return model_path
