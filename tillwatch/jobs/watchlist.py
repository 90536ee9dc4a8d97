"""Maintain a watchlist table with one current row per at-risk customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillwatch.operators.changes import latest_per_group, anti_join_null_safe
from tillwatch.operators.risk import merge_watchlist, watchlist_entries
from tillwatch.runtime import broadcast_if_small
from tillwatch.schema import AT_RISK_LOG_SCHEMA, ID_FIELD, build_schema
from tillwatch.sources.storage import BatchLog

LEDGER_ENTRY_SCHEMA = build_schema(alert=AT_RISK_LOG_SCHEMA)


def merge_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Merge logged alerts into ``<path>/watchlist``, and return the watchlist.

    Retried batches arrive late and in parts, so counting each alert exactly once requires tracking those already
    processed. New alerts are therefore appended to ``<path>/ledger`` first. Watchlist batch n covers ledger
    batches up to n, so a run that fails between the two writes is recovered by the next one. Each batch contains
    rows only for customers with new alerts; other customers are not re-aggregated or rewritten.
    """
    spark = alerts.sparkSession
    ledger = BatchLog(spark, f"{path}/ledger")
    watchlist = BatchLog(spark, f"{path}/watchlist")

    batch_id = ledger.next_number()
    min_alert_batch_id = alerts.agg(F.min("batch_id")).scalar()
    existing_alerts = (
        ledger.read(LEDGER_ENTRY_SCHEMA)
        .select("alert.*")
        .filter(col("batch_id") >= min_alert_batch_id)
    )
    new_alerts = anti_join_null_safe(
        alerts.select(*AT_RISK_LOG_SCHEMA.names).distinct(),
        existing_alerts,
        AT_RISK_LOG_SCHEMA.names,
    )
    ledger.append(new_alerts.select(struct("*").alias("alert")), batch_id)

    pending_alerts = ledger.read(LEDGER_ENTRY_SCHEMA).filter(
        col("batch_id") >= watchlist.next_number()
    )
    new_entries = watchlist_entries(pending_alerts.select("alert.*"))
    affected_ids = broadcast_if_small(new_entries.select(ID_FIELD).distinct())
    existing_entries = _latest_per_customer(
        watchlist.read(new_entries.schema).join(affected_ids, ID_FIELD, "left_semi")
    )
    watchlist.append(
        merge_watchlist(existing_entries.unionByName(new_entries)), batch_id
    )
    return read_watchlist(spark, path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest row for each customer whose alerts have been merged at ``path``."""
    return _latest_per_customer(BatchLog(spark, f"{path}/watchlist").read())


def _latest_per_customer(changes: DataFrame) -> DataFrame:
    return latest_per_group(changes, [ID_FIELD]).drop("batch_id")
