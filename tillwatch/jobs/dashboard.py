"""Build the datasets for the dashboard's three charts, one per collection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators.changes import latest_per_group
from tillwatch.operators.reshaping import union_with_label
from tillwatch.operators.segments import roll_up
from tillwatch.runtime import map_concurrently
from tillwatch.sources.collections import (
    AT_RISK_CUSTOMERS,
    CITY_SEGMENTS,
    COLLECTIONS,
    CUSTOMER_SEGMENTS,
    Collection,
    CollectionSource,
    ParquetStore,
)
from tillwatch.sources.storage import BatchLog, SnapshotTable


def read_current_rows(source: CollectionSource, collection: Collection) -> DataFrame:
    """Return a collection's current state: all alerts, or the latest totals for each group."""
    log_df = source.read(collection)
    return latest_per_group(log_df, collection.keys) if collection.keys else log_df


def spend_bars(segments: DataFrame) -> DataFrame:
    """Return mean spend per tier and age group, computed from per-city sums and counts rather than per-city means."""
    keys = ("membership_type", "age_group")
    return roll_up(segments, keys).select(
        *keys, col("avg_total_spend").alias("y_value")
    )


def item_bars(cities: DataFrame) -> DataFrame:
    """Return the total items purchased per city."""
    return cities.select(
        "city", col("total_items_purchased").cast("double").alias("y_value")
    )


def risk_points(alerts: DataFrame) -> DataFrame:
    """Return total spend against days since last purchase, one point per alert."""
    return alerts.select(
        "city",
        "customer_id",
        "days_since_last_purchase",
        col("total_spend").alias("y_value"),
    )


class Chart(NamedTuple):
    """A chart dataset's name and the function that builds it from a collection's current rows."""

    name: str
    build: Callable[[DataFrame], DataFrame]


CHARTS = {
    CUSTOMER_SEGMENTS: Chart("spend_by_membership_age", spend_bars),
    CITY_SEGMENTS: Chart("items_by_city", item_bars),
    AT_RISK_CUSTOMERS: Chart("at_risk_points", risk_points),
}


def refresh_dashboard(
    source: CollectionSource,
    output_path: str,
    collections: Sequence[Collection] = COLLECTIONS,
) -> dict[str, DataFrame]:
    """Refresh ``<output_path>/<chart>`` for each of ``collections``, and return the stored datasets by chart name.

    A ``ParquetStore`` is append-only, so only its new batches are read. Other sources are read in full.
    """

    def refresh_chart(collection: Collection) -> DataFrame:
        name, build = CHARTS[collection]
        if not isinstance(source, ParquetStore):
            return SnapshotTable(source.spark, f"{output_path}/{name}").replace(
                build(read_current_rows(source, collection))
            )
        _refresh_chart_incrementally(source, collection, f"{output_path}/{name}")
        return read_chart(source.spark, output_path, name)

    datasets = map_concurrently(source.spark, refresh_chart, collections)
    return {
        CHARTS[collection].name: dataset for collection, dataset in datasets.items()
    }


def read_chart(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read the current dataset of a chart."""
    chart_log = BatchLog(spark, f"{output_path}/{name}")
    return (
        SnapshotTable(spark, f"{output_path}/{name}").read()
        if chart_log.is_empty()
        else chart_log.read().drop("batch_id")
    )


def _refresh_chart_incrementally(
    store: ParquetStore, collection: Collection, path: str
) -> None:
    """Apply unprocessed batches to the chart at ``path``. Nothing is written if it is already up to date.

    Each chart directory is numbered with the id of the next batch to process. Alerts are appended to their chart.
    Totals are upserted into those saved by the last refresh, and their chart is written as a new snapshot.
    """
    source_log = store.log(collection)
    build = CHARTS[collection].build
    chart_table = (
        SnapshotTable(store.spark, path)
        if collection.keys
        else BatchLog(store.spark, path)
    )
    totals_table = SnapshotTable(store.spark, f"{path}/totals")
    batch_ids = source_log.numbers()
    start_batch_id = max(chart_table.numbers(), default=-1)
    end_batch_id = max(batch_ids, default=-1) + 1
    if (
        end_batch_id < start_batch_id
        or collection.keys
        and totals_table.is_empty()
        and not chart_table.is_empty()
    ):
        raise ValueError(
            f"{path} was not built from the batches of {source_log.root.uri}. Choose a new output."
        )
    if end_batch_id == start_batch_id:
        return

    new_rows = source_log.read(
        collection.schema,
        [batch_id for batch_id in batch_ids if batch_id >= start_batch_id],
    )
    if not collection.keys:
        chart_table.append(build(new_rows), end_batch_id)
        return
    merged = totals_table.replace(
        latest_per_group(
            totals_table.read(collection.schema).unionByName(new_rows), collection.keys
        )
    )
    chart_table.replace(build(merged), end_batch_id)


def union_charts(charts: dict[str, DataFrame]) -> DataFrame:
    """Union all chart datasets into one table with the ``chart`` name, the dimension columns and ``y_value``."""
    combined = union_with_label(charts, "chart")
    return combined.select(
        *[name for name in combined.columns if name != "y_value"], "y_value"
    )
