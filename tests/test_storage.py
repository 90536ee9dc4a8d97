from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col

from tests.made_up import make_customer
from tests.support import assert_same_rows, column, make_dataframe
from tillwatch.operators.messages import encode_records
from tillwatch.runtime import (
    map_concurrently,
    materialize,
    get_shared_dir,
    new_scratch_path,
)
from tillwatch.schema import MESSAGE_KEY
from tillwatch.sources.filesystem import HadoopPath
from tillwatch.sources.storage import BatchLog, SnapshotTable
from tillwatch.sources.topics import ParquetTopic


def failing_rows(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    return spark.range(0, 100, 1, 4).filter(
        assert_true(col("id") < 99, "made-up fault").isNull()
    )


def list_file_names(directory):
    return sorted(path.name for path in directory.iterdir())


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(failing_rows(spark))
    assert sorted(column(table.read(), "id")) == [0, 1]
    assert table.numbers() == [0]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    spark.range(1).write.parquet(str(tmp_path / "version=0"))
    for row_count in range(2, 7):
        table = SnapshotTable(spark, tmp_path.as_uri())
        table.replace(spark.range(row_count))
    assert list_file_names(tmp_path) == [
        "notes.txt",
        "version=0",
        "version=3",
        "version=4",
        "version=5",
    ]
    assert table.read().count() == 6


def test_unmanaged_directory_is_not_deleted_or_overwritten(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    unmanaged_dir = HadoopPath(spark, str(tmp_path)) / "theirs"
    with pytest.raises(PermissionError):
        unmanaged_dir.discard()
    with pytest.raises(FileExistsError), unmanaged_dir.created_whole() as staging_dir:
        (staging_dir / "file").write_text("mine")
    assert list_file_names(tmp_path) == ["theirs"] and not list_file_names(
        tmp_path / "theirs"
    )


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "absent"))
    assert table.read(spark.range(1).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_append_is_idempotent_after_failed_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(spark.range(1), 0)
    with pytest.raises(Exception, match="made-up fault"):
        log.append(failing_rows(spark), 1)
    for _ in range(2):
        log.append(spark.range(5, 7), 1)
    assert_same_rows(log.read(spark.range(1).schema), [(0, 0), (1, 5), (1, 6)])


def test_partition_offset_pairs_are_unique_across_publishes(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(encode_records(make_dataframe(spark, [make_customer()] * 20)))
    assert topic.read().select(*MESSAGE_KEY).distinct().count() == 40


def test_scratch_paths_and_checkpoints_use_configured_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "job").startswith(shared_dir) and new_scratch_path(
        spark, "job"
    ) != new_scratch_path(spark, "job")
    checkpoint_dir = HadoopPath(spark, spark.sparkContext.getCheckpointDir())
    existing_names = set(checkpoint_dir.names())
    materialized_df = materialize(spark.range(3))
    assert (
        shared_dir in checkpoint_dir.uri
        and set(checkpoint_dir.names()) - existing_names
    )
    assert materialized_df.count() == 3


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tillwatch.test", "inherited")
    try:
        results = map_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("tillwatch.test")), [1, 2]
        )
    finally:
        sc.setLocalProperty("tillwatch.test", None)
    assert list(results.values()) == [(1, "inherited"), (2, "inherited")]
