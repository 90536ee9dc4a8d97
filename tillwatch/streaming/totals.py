"""Streaming queries that maintain running totals tables, with one current row per group.

Totals are cumulative from the first message and each message counts as a new event, so no data is
considered late and state never expires. State grows with the number of groups, not the number of messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import CHURN_RULE, ChurnRule
from tillwatch.operators.changes import latest_per_group, upsert
from tillwatch.operators.messages import decode_records
from tillwatch.operators.risk import alert_counts_by_city
from tillwatch.operators.segments import fields_for_totals, roll_up, aggregate_totals
from tillwatch.schema import ALERT_FIELDS, CITY_KEY, SEGMENT_KEY
from tillwatch.sources.topics import Topic
from tillwatch.streaming.running import StreamRun


def aggregate_message_totals(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``message_count``, spend and items by ``keys``. Malformed messages are grouped under null keys."""
    records = decode_records(messages, fields_for_totals(keys), keep=())
    return aggregate_totals(records, keys, count("*").alias("message_count"))


def start_running_totals(
    topic: Topic, table: str, runner: StreamRun, keys: Sequence[str] = SEGMENT_KEY
) -> StreamingQuery:
    """Start a query that upserts each group's running spend and item totals into ``table``."""
    return _start_upserts(
        aggregate_message_totals(topic.read_stream(), keys), keys, table, runner
    )


def start_city_risk_counts(
    topic: Topic, table: str, runner: StreamRun, rule: ChurnRule = CHURN_RULE
) -> StreamingQuery:
    """Upsert alert and at-risk customer counts per city into ``table``, using a sketch as the only state."""
    city_counts = alert_counts_by_city(
        decode_records(topic.read_stream(), ALERT_FIELDS, keep=()), rule
    )
    return _start_upserts(city_counts, CITY_KEY, table, runner)


def start_totals_with_history(
    topic: Topic,
    history: DataFrame,
    table: str,
    runner: StreamRun,
    keys: Sequence[str] = SEGMENT_KEY,
) -> StreamingQuery:
    """Start a query that maintains the combined totals of ``history`` and all messages in ``table``.

    The table is the query's only state: each micro-batch's totals are added to it. It is initialized
    with the historical totals, so ``history`` is read once and is not reread after a restart.
    """
    count_columns = ("history_count", "message_count")
    initial_totals = aggregate_totals(
        history,
        keys,
        count("*").alias("history_count"),
        lit(0).cast("bigint").alias("message_count"),
    )

    def add_batch_totals(existing: DataFrame, batch: DataFrame) -> DataFrame:
        batch_totals = aggregate_message_totals(batch, keys).withColumn(
            "history_count", lit(0)
        )
        return roll_up(existing.unionByName(batch_totals), keys, count_columns)

    return runner.into_table(
        topic.read_stream(), table, add_batch_totals, opening=initial_totals
    )


def start_log_upserts(
    updates: DataFrame, keys: Sequence[str], table: str, runner: StreamRun
) -> StreamingQuery:
    """Upsert a changelog stream of totals into ``table``. Only a higher ``batch_id`` replaces a group's row."""

    def keep_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_group(existing.unionByName(batch), keys)

    reordered_updates = updates.select(*keys, *updates.drop(*keys).columns)
    return runner.into_table(reordered_updates, table, keep_latest)


def _start_upserts(
    aggregates: DataFrame, keys: Sequence[str], table: str, runner: StreamRun
) -> StreamingQuery:
    return runner.into_table(
        aggregates,
        table,
        lambda existing, updates: upsert(existing, updates, keys),
        mode="update",
    )
