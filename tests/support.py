"""Test helpers for building DataFrames and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tests import made_up
from tillwatch.runtime import create_local_df
from tillwatch.schema import RECORD_SCHEMA
from tillwatch.sources.tables import TABLE_SCHEMAS, get_table_path
from tillwatch.sources.topics import ParquetTopic


def make_dataframe(spark, rows: list[dict], schema=RECORD_SCHEMA) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets, within floating-point tolerance. NaN equals NaN but not null."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


class MicroBatchSource:
    """File-based streaming source that delivers each added file, in order, as one micro-batch."""

    def __init__(self, spark, source_dir: Path, table: str = "topic_messages"):
        source_dir.mkdir()
        self.topic = ParquetTopic(spark, str(source_dir), files_per_batch=1)
        self._folder, self._table = source_dir, table
        self._files = self._rows = 0

    def add(self, rows: list[dict]) -> None:
        path = made_up.write_table(
            self._folder / f"{self._files}.parquet", self._table, rows
        )
        mtime = made_up.SENT_AT.timestamp() + self._files
        os.utime(path, (mtime, mtime))
        self._files += 1
        self._rows += len(rows)

    def send(self, *payloads) -> None:
        self.add(made_up.messages(payloads, first_offset=self._rows))


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch is written, forcing a retry."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def _to_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right
