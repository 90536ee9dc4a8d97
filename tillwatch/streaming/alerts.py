"""Streaming alerts for customers at risk of churn and for anomalous messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import CHURN_RULE, ChurnRule
from tillwatch.models.detector import AnomalyDetector, is_anomalous
from tillwatch.operators.messages import decode_records
from tillwatch.operators.risk import filter_at_risk
from tillwatch.schema import ALERT_FIELDS
from tillwatch.sources.console import print_lines
from tillwatch.sources.storage import BatchLog
from tillwatch.sources.topics import Topic
from tillwatch.streaming.running import StreamRun


class AlertSink:
    """Prints each batch's alerts to the console and appends them to ``table_path``, if set.

    Console output goes through the driver. For high alert volumes, disable it and read the table instead.
    """

    def __init__(
        self, spark: SparkSession, table_path: str | None = None, console: bool = True
    ):
        if not table_path and not console:
            raise ValueError("Alerts that are not printed need a table.")
        self._log = BatchLog(spark, table_path) if table_path else None
        self._console = console

    def is_empty(self) -> bool:
        return self._log is None or self._log.is_empty()

    def emit(self, alerts_df: DataFrame, batch_id: int) -> None:
        output_df = self._log.append(alerts_df, batch_id) if self._log else alerts_df
        if self._console:
            print_lines(output_df, f"[batch {batch_id}]")


def build_risk_alerts(
    messages_df: DataFrame, rule: ChurnRule = CHURN_RULE
) -> DataFrame:
    """Return the topic position and alert fields of every message whose customer is at risk."""
    return filter_at_risk(decode_records(messages_df, ALERT_FIELDS), rule)


def start_risk_alerts(
    topic: Topic, sink: AlertSink, runner: StreamRun, rule: ChurnRule = CHURN_RULE
) -> StreamingQuery:
    """Emit an alert for every message that matches the churn rule."""
    return runner.each_batch(
        build_risk_alerts(topic.read_stream(), rule), sink.emit, sink.is_empty
    )


def start_anomaly_alerts(
    topic: Topic,
    model_path: str,
    sink: AlertSink,
    runner: StreamRun,
    scores_path: str | None = None,
) -> StreamingQuery:
    """Score every valid message with the detector at ``model_path`` and emit an alert for each anomaly.

    If ``scores_path`` is set, all scored messages are written to a table there, anomalous or not.
    """
    scored_df = AnomalyDetector.load(topic.spark, model_path).score(
        decode_records(topic.read_stream())
    )
    if scores_path is None:
        return runner.each_batch(
            scored_df.filter(is_anomalous()), sink.emit, sink.is_empty
        )

    scores_log = BatchLog(topic.spark, scores_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.emit(
            scores_log.append(batch_df, batch_id).filter(is_anomalous()), batch_id
        )

    return runner.each_batch(
        scored_df, write_batch, lambda: scores_log.is_empty() and sink.is_empty()
    )
