"""Replay a CSV export onto the message topic."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tillwatch.operators.messages import encode_records
from tillwatch.sources.exports import read_export
from tillwatch.sources.topics import Topic

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when the topic does not acknowledge every message. The chained exception identifies the failed sends."""


def publish_export(export_path: str, topic: Topic) -> int:
    """Publish each record of the export as a JSON message, and return the number of acknowledged messages.

    Executors publish their own partitions. A failed send fails its task, which Spark retries; once retries are
    exhausted, the job raises ``PublishError`` rather than dropping the message.
    """
    observation = Observation()
    messages = encode_records(read_export(topic.spark, export_path)).observe(
        observation, count("*").alias("messages")
    )
    try:
        topic.publish(messages)
    except (Py4JJavaError, PySparkException) as exc:
        raise PublishError(
            f"Not every record of {export_path} was acknowledged by the topic."
        ) from exc
    log.info("Published %d messages from %s", observation.get["messages"], export_path)
    return observation.get["messages"]
