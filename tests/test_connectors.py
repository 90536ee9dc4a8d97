"""Kafka and MongoDB connector tests, using fake Python data sources backed by a local directory.

The addresses are placeholders, and no connections are made to them.
"""

import json
import sys
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.made_up import make_customer, make_at_risk_customer, messages, write_csv
from tests.support import assert_same_rows, column, make_dataframe
from tillwatch.jobs.dashboard import read_current_rows
from tillwatch.jobs.publish import PublishError, publish_export
from tillwatch.operators.messages import decode_records
from tillwatch.schema import MESSAGE_SCHEMA
from tillwatch.sources.collections import (
    AT_RISK_CUSTOMERS,
    CITY_SEGMENTS,
    ParquetStore,
    open_store,
)
from tillwatch.sources.topics import ParquetTopic, open_topic
from tillwatch.streaming.alerts import build_risk_alerts
from tillwatch.streaming.running import StreamRun, await_queries
from tillwatch.streaming.totals import aggregate_message_totals

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAKE_KAFKA_FORMAT = "kafka_stand_in"
BOOTSTRAP_SERVERS = "one.invalid:9092,two.invalid:9092"
MONGODB_URI = "mongodb://db.invalid:27017/shop"


class FakeBatchReader(DataSourceReader):
    def __init__(self, rows):
        self.rows = rows

    def read(self, partition):
        return iter(self.rows)


class FakeStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, rows):
        self.rows = rows

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        return iter(self.rows[start["next"] :]), {"next": len(self.rows)}

    def readBetweenOffsets(self, start, end):
        return iter(self.rows[start["next"] : end["next"]])


class FakeFileWriter(DataSourceWriter):
    def __init__(self, folder, as_file):
        self.folder, self.as_file = folder, as_file

    def write(self, rows):
        self.folder.mkdir(exist_ok=True)
        for filename, content in map(self.as_file, rows):
            (self.folder / filename).write_bytes(content)
        return WriterCommitMessage()


def make_fake_kafka_source(root: Path):
    class Kafka(DataSource):
        @classmethod
        def name(cls):
            return FAKE_KAFKA_FORMAT

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def retained(self):
            assert self.options["kafka.bootstrap.servers"] == BOOTSTRAP_SERVERS
            files = sorted((root / self.options["subscribe"]).iterdir())
            return [
                (None, path.read_bytes(), 0, offset, None)
                for offset, path in enumerate(files)
            ]

        def reader(self, schema):
            return FakeBatchReader(self.retained())

        def simpleStreamReader(self, schema):
            assert self.options["startingOffsets"] == "earliest" and int(
                self.options["maxOffsetsPerTrigger"]
            )
            return FakeStreamReader(self.retained())

        def writer(self, schema, overwrite):
            assert schema.names == ["value"] and self.options["kafka.acks"] == "all"
            return FakeFileWriter(
                root / self.options["topic"], lambda row: (uuid.uuid4().hex, row.value)
            )

    return Kafka


def make_fake_mongodb_source(root: Path):
    class MongoDb(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            documents = [
                json.loads(path.read_text())
                for path in (root / self.options["collection"]).glob("*")
            ]
            return FakeBatchReader(
                [
                    tuple(document.get(name) for name in schema.names)
                    for document in documents
                ]
            )

        def writer(self, schema, overwrite):
            assert self.options["connection.uri"] == MONGODB_URI and not overwrite
            assert (self.options["operationType"], self.options["upsertDocument"]) == (
                "replace",
                "true",
            )
            return FakeFileWriter(
                root / self.options["collection"],
                lambda row: (row["_id"], json.dumps(row.asDict()).encode()),
            )

    return MongoDb


@pytest.fixture(autouse=True)
def kafka_format(monkeypatch):
    """Use the fake format name, since Spark reserves "kafka" for the real connector even when it is not installed."""
    monkeypatch.setattr("tillwatch.sources.topics.KAFKA_FORMAT", FAKE_KAFKA_FORMAT)


def test_export_round_trips_through_kafka_in_batch_and_streaming_modes(spark, tmp_path):
    spark.dataSource.register(make_fake_kafka_source(tmp_path))
    topic = open_topic(spark, f"kafka://{BOOTSTRAP_SERVERS}/customers")
    records = [make_customer(), make_at_risk_customer(city=None)]
    assert publish_export(write_csv(tmp_path / "export.csv", records), topic) == 2
    assert topic.read().schema == MESSAGE_SCHEMA
    assert_same_rows(
        decode_records(topic.read(), keep=()), make_dataframe(spark, records)
    )

    output_dir = str(tmp_path / "streamed")
    await_queries(
        StreamRun.once_in(str(tmp_path)).into_files(topic.read_stream(), output_dir)
    )
    assert_same_rows(spark.read.parquet(output_dir), topic.read())


def test_failed_send_raises_publish_error(spark, tmp_path):
    spark.dataSource.register(make_fake_kafka_source(tmp_path / "unreachable"))
    with pytest.raises(PublishError) as exc_info:
        publish_export(
            write_csv(tmp_path / "export.csv", [make_customer()]),
            open_topic(spark, f"kafka://{BOOTSTRAP_SERVERS}/t"),
        )
    assert "unreachable" in str(exc_info.value.__cause__)


def test_mongodb_batch_retry_is_idempotent_and_preserves_identical_alerts(
    spark, tmp_path
):
    spark.dataSource.register(make_fake_mongodb_source(tmp_path))
    store = open_store(spark, MONGODB_URI)
    messages_df = make_dataframe(
        spark,
        messages(
            [make_at_risk_customer(), make_at_risk_customer(), make_customer(city=None)]
        ),
        MESSAGE_SCHEMA,
    ).coalesce(1)
    assert store.is_empty(CITY_SEGMENTS)
    for attempt in range(2):
        store.append(AT_RISK_CUSTOMERS, build_risk_alerts(messages_df), batch_id=0)
        store.append(
            CITY_SEGMENTS,
            aggregate_message_totals(messages_df, CITY_SEGMENTS.keys),
            batch_id=attempt,
        )

    assert column(store.read(AT_RISK_CUSTOMERS), "customer_id") == [1, 1]
    assert_same_rows(
        read_current_rows(store, CITY_SEGMENTS).select("city", "batch_id"),
        [("Ashby", 1), (None, 1)],
    )
    assert MONGODB_URI not in repr(store)


def test_other_uri_schemes_fall_back_to_parquet(spark):
    assert open_topic(spark, "hdfs:///topic") == ParquetTopic(spark, "hdfs:///topic")
    assert open_store(spark, "hdfs:///collections") == ParquetStore(
        spark, "hdfs:///collections"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, f"kafka://{BOOTSTRAP_SERVERS}")


def test_mongodb_store_requires_database_name(spark):
    server_uri = "mongodb://db.invalid:27017/?tls=true"
    assert (
        open_store(spark, MONGODB_URI).database
        == open_store(spark, server_uri, "shop").database
        == "shop"
    )
    with pytest.raises(ValueError, match="database"):
        open_store(spark, server_uri)
