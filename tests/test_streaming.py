"""Tests for streaming queries across multiple micro-batches, restarts and batch retries."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.serializers import CPickleSerializer
from pyspark.sql.functions import col, when

from tests.made_up import make_customer, make_at_risk_customer, generate_customers
from tests.support import (
    MicroBatchSource,
    as_pandas,
    assert_same_rows,
    column,
    delete_last_commit,
    make_dataframe,
)
from tillwatch.jobs.dashboard import read_current_rows
from tillwatch.models.categories import CategoryEncoder
from tillwatch.models.detector import AnomalyDetector
from tillwatch.operators.messages import decode_records
from tillwatch.plans.churn import stream_at_risk_alerts
from tillwatch.schema import CITY_KEY
from tillwatch.sources.collections import (
    AT_RISK_CUSTOMERS,
    CITY_SEGMENTS,
    CUSTOMER_SEGMENTS,
    ParquetStore,
    read_log_stream,
)
from tillwatch.sources.console import iter_pages
from tillwatch.sources.storage import BatchLog, SnapshotTable, VersionedStore
from tillwatch.streaming import totals
from tillwatch.streaming.adaptation import start_detector_updates
from tillwatch.streaming.alerts import (
    AlertSink,
    start_anomaly_alerts,
    start_risk_alerts,
)
from tillwatch.streaming.archive import start_archive
from tillwatch.streaming.collections import reconcile_cities, start_collection_writers
from tillwatch.streaming.drift import compute_feature_drift, start_drift_monitor
from tillwatch.streaming.running import StreamRun, await_queries

# Synthetic payload that cannot be parsed as a JSON object.
MALFORMED_JSON = b'{"cut off'


@pytest.fixture
def inbox(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "topic")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), drain=True, state_partitions=2)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("detector"))
    AnomalyDetector.fit(make_dataframe(spark, generate_customers(500))).save(
        spark, model_path
    )
    return model_path


def printed_alerts(capsys) -> list[dict]:
    return [
        json.loads(line.partition("] ")[2])
        for line in capsys.readouterr().out.splitlines()
    ]


def test_prints_all_alerts_untruncated_across_restarts(spark, inbox, run, capsys):
    long_city = "far " * 500
    inbox.send(
        MALFORMED_JSON, make_customer(), *[make_at_risk_customer(city=long_city)] * 30
    )
    inbox.send()
    await_queries(start_risk_alerts(inbox.topic, AlertSink(spark), run))
    assert [alert["city"] for alert in printed_alerts(capsys)] == [long_city] * 30

    inbox.send(make_at_risk_customer(customer_id=None))
    await_queries(start_risk_alerts(inbox.topic, AlertSink(spark), run))
    assert [alert["customer_id"] for alert in printed_alerts(capsys)] == [None]


def test_alert_query_prints_one_line_per_returned_row(spark, odd_dir, capsys):
    returned_ids = column(stream_at_risk_alerts(spark, odd_dir), "customer_id")
    assert len(returned_ids) > 100
    assert Counter(alert["customer_id"] for alert in printed_alerts(capsys)) == Counter(
        returned_ids
    )


def test_alert_sink_writes_only_to_table_when_console_disabled(
    spark, inbox, run, output, capsys
):
    inbox.send(*[make_at_risk_customer()] * 5)
    await_queries(
        start_risk_alerts(inbox.topic, AlertSink(spark, output, console=False), run)
    )
    assert not printed_alerts(capsys) and BatchLog(spark, output).read().count() == 5


def test_large_partition_is_paginated_for_console_output(spark):
    pages = list(
        iter_pages(
            spark.range(10_000, 20_000, numPartitions=1).selectExpr(
                "string(id) AS line"
            ),
            5000,
        )
    )
    assert sorted("\n".join(pages).split()) == [
        str(number) for number in range(10_000, 20_000)
    ]
    assert max(map(len, pages)) < 7500


def test_serialized_alerts_are_much_smaller_than_printed_output(
    spark, inbox, run, capsys, monkeypatch
):
    payload_sizes = []
    original_loads = CPickleSerializer.loads

    def spy_loads(serializer, payload):
        payload_sizes.append(len(payload))
        return original_loads(serializer, payload)

    monkeypatch.setattr(CPickleSerializer, "loads", spy_loads)
    fields = ("customer_id", "city", "total_spend")
    sent_records = [
        {name: row[name] for name in fields} for row in generate_customers(5000)
    ]
    inbox.send(*[make_at_risk_customer(**record) for record in sent_records])
    await_queries(start_risk_alerts(inbox.topic, AlertSink(spark), run))

    alerts = sorted(printed_alerts(capsys), key=lambda alert: alert["customer_id"])
    assert [{name: alert[name] for name in fields} for alert in alerts] == sent_records
    assert 0 < sum(payload_sizes) < len(json.dumps(alerts)) / 8


def test_pagination_preserves_duplicate_and_oversized_lines(spark):
    duplicate_line = "\N{CITYSCAPE}" * 5
    oversized_line = "far " * 500
    lines_df = spark.range(3001, numPartitions=2).select(
        when(col("id") == 700, oversized_line).otherwise(duplicate_line)
    )
    pages = list(iter_pages(lines_df.toDF("line"), 1000))
    assert Counter("\n".join(pages).split("\n")) == {
        duplicate_line: 3000,
        oversized_line: 1,
    }
    assert max(len(page.encode()) for page in pages if page != oversized_line) <= 1000


def test_collection_writers_log_only_changes_and_are_idempotent_on_retry(
    spark, inbox, run, output
):
    store = ParquetStore(spark, output)
    inbox.send(
        make_at_risk_customer(total_spend=10.0),
        make_customer(city="Brill"),
        MALFORMED_JSON,
    )
    inbox.send(make_at_risk_customer(total_spend=30.0))
    await_queries(*start_collection_writers(inbox.topic, store, run))
    for checkpoint in Path(run.checkpoint).iterdir():
        delete_last_commit(checkpoint)
    inbox.send(make_customer(total_spend=50.0))
    await_queries(*start_collection_writers(inbox.topic, store, run))

    assert_same_rows(
        store.read(CITY_SEGMENTS).select("batch_id", "city", "avg_total_spend"),
        [
            (0, "Ashby", 10.0),
            (0, "Brill", 100.0),
            (0, None, None),
            (1, "Ashby", 20.0),
            (2, "Ashby", 30.0),
        ],
    )
    assert read_current_rows(store, CUSTOMER_SEGMENTS).count() == 3
    assert_same_rows(
        reconcile_cities(store),
        [
            ("Ashby", 3, 30.0, 15, 2),
            ("Brill", 1, 100.0, 5, 0),
            (None, 1, None, None, 0),
        ],
    )


def test_starting_stream_does_not_modify_session_config(
    spark, inbox, tmp_path, output, monkeypatch
):
    inbox.send(make_customer())
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"{args} was set")
    )
    await_queries(
        totals.start_running_totals(
            inbox.topic, output, StreamRun.once_in(str(tmp_path))
        )
    )
    assert SnapshotTable(spark, output).read().count() == 1


def test_collection_writer_failure_stops_all_queries(spark, inbox, tmp_path, output):
    class FailingStore(ParquetStore):
        def append(self, collection, batch_df, batch_id):
            if collection == AT_RISK_CUSTOMERS:
                raise OSError("made-up fault")
            super().append(collection, batch_df, batch_id)

    inbox.send(make_at_risk_customer())
    interval_runner = StreamRun(str(tmp_path / "checkpoint"), interval="1 second")
    queries = start_collection_writers(
        inbox.topic, FailingStore(spark, output), interval_runner
    )
    with pytest.raises(StreamingQueryException, match="made-up fault"):
        await_queries(*queries)
    assert not any(query.isActive for query in queries)


def test_rejects_new_checkpoint_when_output_has_batches(spark, inbox, run, output):
    store = ParquetStore(spark, output)
    store.append(AT_RISK_CUSTOMERS, make_dataframe(spark, [make_at_risk_customer()]), 0)
    with pytest.raises(ValueError, match="knows nothing of"):
        start_collection_writers(inbox.topic, store, StreamRun(run.checkpoint))
    assert not spark.streams.active


def test_rejects_new_checkpoint_when_output_was_written_by_another_stream(
    inbox, run, output
):
    inbox.send(make_customer())
    await_queries(run.branch("first").into_files(inbox.topic.read_stream(), output))
    with pytest.raises(ValueError, match="knows nothing of"):
        run.branch("second").into_files(inbox.topic.read_stream(), output)


def test_rejects_existing_checkpoint_when_output_is_missing_batches(inbox, run, output):
    inbox.send(make_customer())
    await_queries(totals.start_running_totals(inbox.topic, f"{output}/first", run))
    inbox.send(make_customer(city="Brill"))
    with pytest.raises(StreamingQueryException, match="lacks batches"):
        await_queries(totals.start_running_totals(inbox.topic, f"{output}/second", run))


def test_applies_state_partitions_without_modifying_session_config(
    spark, inbox, run, output
):
    inbox.send(make_customer())
    await_queries(totals.start_running_totals(inbox.topic, output, run))
    state_dir = Path(run.checkpoint) / "state" / "0"
    assert sorted(path.name for path in state_dir.iterdir() if path.name.isdigit()) == [
        "0",
        "1",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_totals_upsert_includes_null_keys_and_is_idempotent_on_retry(
    spark, inbox, run, output
):
    inbox.send(MALFORMED_JSON, make_customer(city="Brill"), make_customer())
    await_queries(totals.start_running_totals(inbox.topic, output, run))
    delete_last_commit(run.checkpoint)
    inbox.send(MALFORMED_JSON, make_customer(total_spend=math.nan))
    await_queries(totals.start_running_totals(inbox.topic, output, run))
    assert_same_rows(
        SnapshotTable(spark, output)
        .read()
        .select("city", "message_count", "avg_total_spend"),
        [(None, 2, None), ("Brill", 1, 100.0), ("Ashby", 2, math.nan)],
    )


def test_history_is_counted_once_across_restarts(spark, inbox, run, output):
    history_df = make_dataframe(
        spark, [make_customer(total_spend=10.0), make_customer(city="Brill")]
    )
    inbox.send(make_customer(total_spend=20.0))
    await_queries(
        totals.start_totals_with_history(inbox.topic, history_df, output, run)
    )
    delete_last_commit(run.checkpoint)
    inbox.send(make_customer(total_spend=60.0), make_customer(city=None))
    await_queries(
        totals.start_totals_with_history(inbox.topic, history_df, output, run)
    )
    assert_same_rows(
        SnapshotTable(spark, output)
        .read()
        .select("city", "history_count", "message_count", "avg_total_spend"),
        [("Ashby", 1, 2, 30.0), ("Brill", 1, 0, 100.0), (None, 0, 1, 100.0)],
    )


def test_distinct_customer_count_deduplicates_across_restarts(
    spark, inbox, run, output
):
    for customer_ids in ([1, 2, None], [2, 3]):
        inbox.send(
            *[
                make_at_risk_customer(customer_id=customer_id)
                for customer_id in customer_ids
            ],
            make_at_risk_customer(customer_id=None, city=None),
        )
        await_queries(totals.start_city_risk_counts(inbox.topic, output, run))
    assert_same_rows(
        SnapshotTable(spark, output).read(), [("Ashby", 5, 3), (None, 2, 0)]
    )


def test_log_upserts_ignore_stale_and_duplicate_updates(spark, tmp_path, run, output):
    log_source = MicroBatchSource(spark, tmp_path / "log", "city_log")
    latest_update = dict(batch_id=7, city=None, spend_sum=None, spend_count=0)
    log_source.add(
        [
            dict(batch_id=2, city=None, spend_sum=5.0, spend_count=1),
            dict(batch_id=2, city="", spend_count=4),
        ]
    )
    log_source.add([latest_update, latest_update])
    log_source.add([dict(batch_id=3, city=None, spend_sum=9.0, spend_count=2)])
    updates_df = read_log_stream(
        spark, str(tmp_path / "log"), CITY_SEGMENTS, files_per_batch=1
    )
    await_queries(totals.start_log_upserts(updates_df, CITY_KEY, output, run))
    snapshot_df = (
        SnapshotTable(spark, output)
        .read()
        .select("city", "batch_id", "spend_sum", "spend_count")
    )
    assert_same_rows(snapshot_df, [(None, 7, None, 0), ("", 2, None, 4)])


def test_log_upserts_support_collection_partitioned_by_batch_id(
    spark, tmp_path, run, output
):
    store = ParquetStore(spark, str(tmp_path))
    for batch_id in (10, 9):
        store.append(
            CITY_SEGMENTS,
            spark.sql(f"SELECT 'Ashby' AS city, {batch_id}L AS spend_count"),
            batch_id,
        )
    updates_df = read_log_stream(
        spark, store.log(CITY_SEGMENTS).root.uri, CITY_SEGMENTS
    )
    await_queries(totals.start_log_upserts(updates_df, CITY_KEY, output, run))
    assert_same_rows(
        SnapshotTable(spark, output).read().select("batch_id", "spend_count"),
        [(10, 10)],
    )


def test_each_message_is_archived_or_quarantined_exactly_once(
    spark, inbox, run, output
):
    archive_path = f"{output}/archive"
    quarantine_path = f"{output}/quarantine"
    inbox.send(make_customer(), MALFORMED_JSON)
    await_queries(start_archive(inbox.topic, archive_path, quarantine_path, run))
    delete_last_commit(run.checkpoint)
    inbox.send(b"{}", make_customer(age=77))
    await_queries(start_archive(inbox.topic, archive_path, quarantine_path, run))
    assert_same_rows(
        spark.read.parquet(archive_path).select("msg_offset", "age"), [(0, 30), (3, 77)]
    )
    quarantined_df = spark.read.parquet(quarantine_path).select("msg_value", "status")
    assert_same_rows(
        quarantined_df, [(MALFORMED_JSON, "unreadable"), (b"{}", "incomplete")]
    )


def test_category_encoder_supports_streams_above_broadcast_threshold(
    spark, inbox, run, output
):
    encoder = CategoryEncoder.fit(
        make_dataframe(spark, generate_customers(200)),
        ["city", "gender"],
        broadcast_bytes=300,
    )
    inbox.send(
        *generate_customers(50, seed=1), make_customer(city="Unseen"), MALFORMED_JSON
    )
    await_queries(
        run.into_files(
            encoder.encode(decode_records(inbox.topic.read_stream())), output
        )
    )
    assert_same_rows(
        spark.read.parquet(output), encoder.encode(decode_records(inbox.topic.read()))
    )


def test_anomaly_alerts_include_customer_id_and_match_batch_scoring(
    spark, inbox, run, model, capsys
):
    inbox.send(
        make_customer(customer_id=66, age=120, total_spend=9e4, items_purchased=900),
        *generate_customers(40, seed=5),
    )
    inbox.send(MALFORMED_JSON)
    await_queries(start_anomaly_alerts(inbox.topic, model, AlertSink(spark), run))
    inbox.send(
        make_customer(customer_id=67, age=120, total_spend=9e4, items_purchased=900)
    )
    await_queries(start_anomaly_alerts(inbox.topic, model, AlertSink(spark), run))

    alerts = printed_alerts(capsys)
    anomalies_df = (
        AnomalyDetector.load(spark, model)
        .score(decode_records(inbox.topic.read()))
        .filter("anomaly = -1")
    )
    assert {66, 67} <= {alert["customer_id"] for alert in alerts}
    assert_same_rows([alert.values() for alert in alerts], anomalies_df)


def test_streaming_drift_matches_batch_drift(spark, inbox, run, output, model):
    inbox.send(make_customer(age=99), MALFORMED_JSON)
    inbox.send(*generate_customers(20, seed=6))
    await_queries(start_drift_monitor(inbox.topic, model, output, run))
    drift_df = SnapshotTable(spark, output).read()
    features = AnomalyDetector.load(spark, model).features
    assert_same_rows(
        drift_df, compute_feature_drift(decode_records(inbox.topic.read()), features)
    )
    assert column(drift_df.filter(col("feature") == "age"), "outside_count") == [1]


def test_updated_detector_adapts_to_distribution_shift(
    spark, inbox, run, output, model
):
    def generate_shifted_customers(count, seed):
        return [
            row | dict(age=row["age"] + 60, total_spend=row["total_spend"] * 5)
            for row in generate_customers(count, seed)
        ]

    inbox.send(*generate_shifted_customers(30, seed=1))
    inbox.send(*generate_shifted_customers(400, seed=2))
    await_queries(
        start_detector_updates(inbox.topic, model, output, run, trees_per_update=20)
    )
    delete_last_commit(run.checkpoint)
    inbox.send(*generate_shifted_customers(400, seed=3))
    await_queries(
        start_detector_updates(
            inbox.topic,
            model,
            output,
            run,
            trees_per_update=20,
            messages_per_update=500,
        )
    )

    scores_pdf = as_pandas(BatchLog(spark, f"{output}/scores").read())
    anomaly_stats = (
        (scores_pdf.anomaly == -1)
        .groupby(scores_pdf.detector_version)
        .agg(["size", "mean"])
    )
    assert anomaly_stats["size"].to_dict() == {0: 430, 2: 400}
    assert anomaly_stats["mean"][0] > 0.3 and 0.01 < anomaly_stats["mean"][2] < 0.1
    assert VersionedStore(spark, f"{output}/detector").numbers() == [0, 2]

    old_nodes, new_nodes = (
        AnomalyDetector.load(spark, path).forest.nodes
        for path in (model, f"{output}/detector")
    )
    assert list(new_nodes.query("tree_id < 80").split_value) == list(
        old_nodes.query("tree_id >= 20").split_value
    )
    assert list(new_nodes.tree_id.unique()) == list(range(100))


def test_rejects_trees_per_update_above_forest_size(inbox, run, output, model):
    with pytest.raises(ValueError, match="from 1 to 100 trees"):
        start_detector_updates(inbox.topic, model, output, run, trees_per_update=101)
