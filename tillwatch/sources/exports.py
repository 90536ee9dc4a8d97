"""Readers for CSV exports of customer records."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillwatch.operators.exports import parse_export_records
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import EXPORT_LINE_SCHEMA, RECORD_SCHEMA


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's raw lines as ``file_id``, ``line_no`` and ``line_text``.

    ``path`` is a CSV file with a header, a directory or glob of such files, or a ``.parquet`` table of
    archived lines. For a CSV file, ``file_id`` is a hash of its path and the first line is number 1,
    regardless of content. Large files are read in splits, so line numbers increase but may have gaps.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(EXPORT_LINE_SCHEMA).parquet(path)

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number each split's lines starting from its byte offset. Built-in functions would require a shuffle."""
        current_split, last_line_no = None, 0
        for batch in filter(len, batches):
            split_keys = np.column_stack([batch["file_id"], batch["line_no"]])
            boundaries = (
                np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
            )
            line_numbers = np.empty(len(batch), np.int64)
            for start, end in pairwise([0, *boundaries, len(batch)]):
                if tuple(split_keys[start]) != current_split:
                    current_split = _, offset = tuple(split_keys[start])
                    last_line_no = offset + 1 if offset else 0
                line_numbers[start:end] = last_line_no + 1 + np.arange(end - start)
                last_line_no += end - start
            yield batch.set_column(1, "line_no", pa.array(line_numbers))

    lines_df = spark.read.text(path).select(
        xxhash64("_metadata.file_path"), "_metadata.file_block_start", "value"
    )
    return lines_df.toDF(*EXPORT_LINE_SCHEMA.names).mapInArrow(
        add_line_numbers, EXPORT_LINE_SCHEMA
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as CSV with a header, using the record schema."""
    return parse_export_records(read_export_lines(spark, path))


def stage_export(spark: SparkSession, path: str) -> DataFrame:
    """Stage an export as Parquet and read it back, so that multi-pass jobs parse it only once."""
    staging_path = new_scratch_path(spark, "export")
    read_export(spark, path).write.parquet(staging_path)
    return spark.read.schema(RECORD_SCHEMA).parquet(staging_path)
