"""Deterministic train/test splits and random samples, independent of row order and partitioning.

Randomness comes from a seeded hash of each row (its fingerprint), so a recomputed task selects the same
rows. Duplicate rows share a fingerprint and a row may be heavily duplicated, so duplicates are counted
and each occurrence is sampled separately.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwatch.runtime import BROADCAST_ROWS, materialize

SEED = 42
TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.8

# Chunk size for numbering a row's duplicates, and the target number of chunks per task.
COPIES_PER_RUN = 100_000
RUNS_PER_TASK = 20

# Sampled rows are located using row counts per fingerprint-prefix bucket. The prefix starts at this length, and
# each pass extends it as far as possible while keeping the number of buckets within MAX_BUCKETS.
INITIAL_PREFIX_BITS = 16
MAX_BUCKETS = 2**21
# Sampled buckets are refined until they average at most this many rows, or together cover at most this
# fraction of the table.
ROWS_PER_BUCKET = 16
FETCH_FRACTION = 1e-4


def with_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``train`` for about ``train_share`` of the rows, and ``test`` for the rest.

    Every row, including each duplicate, is assigned independently. Duplicates are detected by counting
    fingerprints, and only they are shuffled for numbering, unless their fingerprints are too many to broadcast.
    """
    if not 0 <= train_share <= 1:
        raise ValueError("The training share lies between 0 and 1.")
    hashed_df = _with_fingerprint(df, seed)
    duplicate_counts = materialize(
        hashed_df.groupBy("_fingerprint").count().filter("count > 1")
    )
    num_duplicate_keys, num_duplicate_rows = duplicate_counts.agg(
        count("*"), F.sum("count")
    ).first()
    numbered_df = hashed_df.withColumn("_copy", lit(0).cast("bigint"))
    if num_duplicate_keys > BROADCAST_ROWS:
        numbered_df = _number_copies(hashed_df, hashed_df.count())
    elif num_duplicate_keys:
        duplicate_keys = broadcast(duplicate_counts.drop("count"))
        numbered_df = numbered_df.join(
            duplicate_keys, "_fingerprint", "left_anti"
        ).unionByName(
            _number_copies(
                hashed_df.join(duplicate_keys, "_fingerprint", "left_semi"),
                num_duplicate_rows,
            )
        )

    random_value = uniform("_fingerprint", "_copy")
    return numbered_df.select(
        *df.columns,
        when(random_value < train_share, TRAIN).otherwise(TEST).alias("split"),
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set from the output of ``with_split``."""
    return split_df.filter(col("split") == TRAIN)


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the test set from the output of ``with_split``."""
    return split_df.filter(col("split") == TEST)


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Return a single row with the ``train_rows`` and ``test_rows`` counts."""
    return split_df.agg(
        *[
            count_if(col("split") == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ]
    )


def with_split_size(split_df: DataFrame) -> DataFrame:
    """Add a ``split_rows`` column with the row count of the split that each row belongs to."""
    n_train, n_test = split_sizes(split_df).first()
    return split_df.withColumn(
        "split_rows",
        when(col("split") == TRAIN, n_train).otherwise(n_test).cast("bigint"),
    )


def draw_samples(
    df: DataFrame, num_samples: int, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Draw ``num_samples`` samples of ``sample_size`` rows (all rows if there are fewer), keyed by ``sample_id``.

    Each sample is drawn from the whole table without replacement, and every row, including each duplicate, is
    equally likely. Row positions in fingerprint order are sampled first. Only the small hash buckets that
    contain a sampled position are then shuffled, with their duplicates aggregated to a count.
    """
    hashed_df = _with_fingerprint(df, seed)
    locations = _locate_samples(hashed_df, num_samples, sample_size, seed)
    # The broadcast holds only three integers per sampled row, regardless of table size.
    positions = pa.table(
        {
            "sample_id": locations.sample_ids,
            "_cell": locations.cells,
            "_offset": locations.offsets,
        }
    )
    positions_df = broadcast(df.sparkSession.createDataFrame(positions))
    hashed_df = hashed_df.withColumn("_cell", _hash_bucket(locations.bits))
    bucket_window = Window.partitionBy("_cell").orderBy("_fingerprint", *df.columns)
    return (
        hashed_df.join(positions_df, "_cell", "left_semi")
        .groupBy(*hashed_df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_end",
            F.sum("_copies").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .join(positions_df, "_cell")
        .filter(col("_offset").between(col("_end") - col("_copies"), col("_end") - 1))
        .select("sample_id", *df.columns)
    )


def uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) derived from a hash of the columns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _with_fingerprint(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("_fingerprint", xxhash64(lit(seed), *df.columns))


def _number_copies(df: DataFrame, row_count: int) -> DataFrame:
    """Add ``_copy``, a zero-based index among identical rows, spreading heavily duplicated rows across tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(row_count / (COPIES_PER_RUN * RUNS_PER_TASK))
    )
    chunk_start = col("_first")
    last_index = col("_copies") - 1
    chunks = materialize(
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(0), last_index, lit(COPIES_PER_RUN)))
        )
        .repartition(num_partitions, "_fingerprint", "_first")
    )
    indices = sequence(
        chunk_start, least(chunk_start + (COPIES_PER_RUN - 1), last_index)
    )
    return chunks.select(*df.columns, explode(indices).alias("_copy"))


class _SampleLocations(NamedTuple):
    """The hash bucket (``cells``) and in-bucket offset of each sampled row, for a fingerprint prefix of ``bits``."""

    sample_ids: np.ndarray
    cells: np.ndarray
    offsets: np.ndarray
    bits: int

    def narrowed(self, bucket_counts: pa.Table, bits: int) -> _SampleLocations:
        """Remap the locations to finer buckets, given sorted row counts for the current buckets' sub-buckets."""
        buckets = bucket_counts["_cell"].to_numpy()
        sizes = bucket_counts["count"].to_numpy()
        starts = sizes.cumsum() - sizes
        positions = (
            starts[buckets.searchsorted(self.cells << bits - self.bits)] + self.offsets
        )
        bucket_indices = starts.searchsorted(positions, side="right") - 1
        return _SampleLocations(
            self.sample_ids,
            buckets[bucket_indices],
            positions - starts[bucket_indices],
            bits,
        )


def _locate_samples(
    hashed_df: DataFrame, num_samples: int, sample_size: int, seed: int
) -> _SampleLocations:
    bucket_counts = _collect_bucket_counts(hashed_df, INITIAL_PREFIX_BITS)
    total_rows = int(bucket_counts["count"].to_numpy().sum())
    rng = np.random.default_rng(seed)
    size = min(sample_size, total_rows)
    positions = np.concatenate(
        [rng.choice(total_rows, size, replace=False) for _ in range(num_samples)]
    )
    initial = _SampleLocations(
        np.arange(num_samples, dtype=np.int32).repeat(size),
        np.zeros_like(positions),
        positions,
        0,
    )

    locations = initial.narrowed(bucket_counts, INITIAL_PREFIX_BITS)
    while (
        total_rows >> locations.bits > ROWS_PER_BUCKET
        and len(positions) > FETCH_FRACTION * 2**locations.bits
    ):
        buckets = hashed_df.sparkSession.createDataFrame(
            pa.table({"_drawn": np.unique(locations.cells)})
        )
        candidates = hashed_df.join(
            broadcast(buckets),
            _hash_bucket(locations.bits) == col("_drawn"),
            "left_semi",
        )
        bits = locations.bits + max((MAX_BUCKETS // len(positions)).bit_length() - 1, 1)
        locations = locations.narrowed(_collect_bucket_counts(candidates, bits), bits)
    return locations


def _hash_bucket(bits: int) -> Column:
    return shiftrightunsigned("_fingerprint", 64 - bits)


def _collect_bucket_counts(hashed_df: DataFrame, bits: int) -> pa.Table:
    return (
        hashed_df.groupBy(_hash_bucket(bits).alias("_cell"))
        .count()
        .toArrow()
        .sort_by("_cell")
    )
