"""Helpers for running NumPy code over text with bounded memory and disk usage."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.words import run_starts
from tillwatch.runtime import materialize

Columns = Sequence[Sequence]

SLICE_BYTES = 1 << 19
_ROW_BYTES = 64

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield batches of columns matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain the peak memory of their largest task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of text each. The ``text`` column must have no nulls.

    A text is never split, so task memory scales with the longest text rather than the partition size.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, end in pairwise(
            [*run_starts(end_offsets // slice_bytes), len(batch)]
        ):
            yield batch[start:end]


def map_texts(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Call ``func`` on each text slice with one list per column. It must return columns matching ``schema``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(*(column.to_pylist() for column in batch.columns))
            for batch in slice_text_batches(batches)
        )

    return map_partitions(df, process_slices, schema)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its upstream shuffle files to free disk space for the next step.

    Spark would otherwise retain them until garbage collection triggers a cleanup.
    """
    materialized_df = materialize(df)
    rdd = df.rdd
    # Only dependencies that have been resolved are cleaned up; toDebugString() resolves the whole lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df
