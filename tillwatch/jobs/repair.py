"""Remove the duplicates that batch retries left in collections written with non-idempotent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.changes import count_duplicates_per_batch
from tillwatch.operators.reshaping import union_with_label
from tillwatch.runtime import map_concurrently
from tillwatch.sources.collections import COLLECTIONS
from tillwatch.sources.storage import SnapshotTable
from tillwatch.sources.tables import read_table


def deduplicate_logs(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Deduplicate each log table into ``<output_path>/<table>``, and return a report of row counts per batch.

    Rows are duplicates only if they match on all columns, including ``batch_id``, so superseded totals are kept.
    """

    def deduplicate_table(name: str) -> DataFrame:
        original = read_table(spark, data_dir, name)
        deduplicated = SnapshotTable(spark, f"{output_path}/{name}").replace(
            original.distinct()
        )
        return count_duplicates_per_batch(original, deduplicated)

    reports = map_concurrently(
        spark, deduplicate_table, [collection.log_table for collection in COLLECTIONS]
    )
    return union_with_label(reports, "collection")
