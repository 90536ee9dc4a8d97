"""SparkSession factory for the CLI. Library functions always use their caller's session instead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str, config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create the session. Settings such as master and memory come from ``spark-submit`` or ``config``."""
    defaults = {
        "spark.ui.enabled": False,
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": True,
        # Recording a call site for every column expression makes large plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(config or {})})
        .getOrCreate()
    )
