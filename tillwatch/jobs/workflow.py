"""Run the end-to-end pipeline: CSV export to topic, topic to collections, collections to chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.jobs.dashboard import refresh_dashboard
from tillwatch.jobs.publish import publish_export
from tillwatch.sources.collections import CollectionStore
from tillwatch.sources.topics import Topic
from tillwatch.streaming.collections import start_collection_writers
from tillwatch.streaming.running import StreamRun, await_queries


def run_workflow(
    export_path: str,
    topic: Topic,
    store: CollectionStore,
    checkpoint_path: str,
    output_path: str,
) -> dict[str, DataFrame]:
    """Publish the export, consume all available messages and refresh the charts under ``output_path``.

    A later run with the same checkpoint adds its export to the running totals.
    """
    publish_export(export_path, topic)
    await_queries(
        *start_collection_writers(topic, store, StreamRun(checkpoint_path, drain=True))
    )
    return refresh_dashboard(store, output_path)
