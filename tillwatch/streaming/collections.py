"""Streaming writers that populate the dashboard collections from the topic."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, grouping, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillwatch.functions.rules import age_group
from tillwatch.operators.changes import latest_per_group
from tillwatch.operators.messages import decode_records
from tillwatch.operators.segments import fields_for_totals, total_aggregates
from tillwatch.runtime import cached
from tillwatch.schema import CITY_KEY, build_schema
from tillwatch.sources.collections import (
    AT_RISK_CUSTOMERS,
    CITY_SEGMENTS,
    COLLECTIONS,
    Collection,
    CollectionStore,
)
from tillwatch.sources.topics import Topic
from tillwatch.streaming.alerts import build_risk_alerts
from tillwatch.streaming.running import StreamRun


def start_collection_writers(
    topic: Topic,
    store: CollectionStore,
    runner: StreamRun,
    collections: Sequence[Collection] = COLLECTIONS,
) -> list[StreamingQuery]:
    """Start the queries that write ``collections``. If one fails to start, stop any already started.

    Reading and parsing the topic dominates the cost, so all running totals share one query. Alerts use
    a separate query and checkpoint because they are stateless and should not wait for the aggregation.
    """
    aggregate_collections = [
        collection for collection in collections if collection.keys
    ]
    queries = []
    with ExitStack() as on_failure:
        if aggregate_collections:
            queries.append(_start_totals(topic, store, runner, aggregate_collections))
            on_failure.callback(queries[0].stop)
        if AT_RISK_CUSTOMERS in collections:
            queries.append(_start_alerts(topic, store, runner))
        on_failure.pop_all()
    return queries


def reconcile_cities(store: CollectionStore) -> DataFrame:
    """Return the latest stored totals and the stored alert count for each city.

    After an outage, the message counts should sum to the number of messages delivered by the topic.
    """
    city_collection = replace(
        CITY_SEGMENTS,
        schema=build_schema(CITY_SEGMENTS.schema, message_count=LongType()),
    )
    city_totals_df = latest_per_group(store.read(city_collection), CITY_KEY)
    alert_counts_df = (
        store.read(AT_RISK_CUSTOMERS).groupBy(col("city").alias("alert_city")).count()
    )
    return city_totals_df.join(
        alert_counts_df, col("city").eqNullSafe(col("alert_city")), "left"
    ).select(
        "city",
        "message_count",
        "avg_total_spend",
        "total_items_purchased",
        zeroifnull("count").alias("alert_count"),
    )


def _start_totals(
    topic: Topic,
    store: CollectionStore,
    runner: StreamRun,
    collections: Sequence[Collection],
) -> StreamingQuery:
    """Start one aggregation with a grouping set per collection. Each batch writes only the groups it updated."""
    keys = sorted({key for collection in collections for key in collection.keys})
    records_df = decode_records(topic.read_stream(), fields_for_totals(keys), keep=())
    if "age_group" in keys:
        records_df = records_df.withColumn("age_group", age_group())
    grouped_by = concat_ws(",", *[when(grouping(key) == 0, key) for key in keys])
    totals_df = records_df.groupingSets(
        [collection.keys for collection in collections], *keys
    ).agg(
        grouped_by.alias("_grouped_by"),
        count("*").alias("message_count"),
        *total_aggregates(),
    )
    measures = totals_df.drop("_grouped_by", *keys).columns

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            for collection in collections:
                collection_df = updates_df.filter(
                    col("_grouped_by") == ",".join(sorted(collection.keys))
                )
                store.append(
                    collection,
                    collection_df.select(*collection.keys, *measures).hint("rebalance"),
                    batch_id,
                )

    query_runner = runner.branch(
        "-".join(sorted(collection.name for collection in collections))
    )
    return query_runner.each_batch(
        totals_df,
        write_batch,
        lambda: all(map(store.is_empty, collections)),
        mode="update",
    )


def _start_alerts(
    topic: Topic, store: CollectionStore, runner: StreamRun
) -> StreamingQuery:
    write = partial(store.append, AT_RISK_CUSTOMERS)
    is_empty = partial(store.is_empty, AT_RISK_CUSTOMERS)
    return runner.branch(AT_RISK_CUSTOMERS.name).each_batch(
        build_risk_alerts(topic.read_stream()), write, is_empty
    )
