"""Encode string categories as integer codes, ordered by descending frequency.

Spark's ``StringIndexer`` collects every category in one process and sends all of them to every task.
Cities are free text, so here the codes stay in a DataFrame and only a size-limited subset is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.values import all_true
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.operators.moments import EMPTY_MOMENTS, Moments
from tillwatch.operators.profiling import value_counts
from tillwatch.operators.ranking import with_position
from tillwatch.runtime import create_local_df, materialize
from tillwatch.sources.filesystem import HadoopPath

CODE_TABLE_SCHEMA = "column_name string, category string, code int, row_count bigint"

# The broadcast size limit per column, and the size of each entry excluding its category string.
MAX_BROADCAST_BYTES = 4 * 2**20
ENTRY_OVERHEAD_BYTES = 64

# Up to this many categories, searching an array literal is faster than a join.
MAX_INLINE_CATEGORIES = 16

# The number of salted join keys for each category that is not broadcast.
RARE_SALT_BUCKETS = 32


class VocabularyStats(NamedTuple):
    """The number of categories in a column and their total size in bytes."""

    size: int = 0
    total_bytes: int = 0


def index_name(column: str) -> str:
    """Return the name of the output column that holds a string column's codes."""
    return f"{column}_index"


class CategoryEncoder(PersistableModel):
    """Assign zero-based codes per column by descending frequency, breaking ties by ascending category.

    Null and unseen values get the next code, which equals the number of categories in the column.
    The lowest codes that fit in ``broadcast_bytes`` are considered common, and the rest are rare.
    """

    def __init__(
        self,
        codes: DataFrame,
        vocabularies: Mapping[str, VocabularyStats],
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.vocabularies = dict(vocabularies)
        oversized = [
            name
            for name, stats in vocabularies.items()
            if stats.total_bytes > broadcast_bytes
        ]
        self._first_rare: dict[str, int] = {}
        if oversized:
            self._codes = materialize(codes)
            self._first_rare = {
                name: self._fitting_codes(name, broadcast_bytes) for name in oversized
            }
            common_codes = self._codes.filter(
                all_true(~self._is_rare(name) for name in self._first_rare)
            ).toArrow()
        else:
            common_codes = codes.toArrow()
            self._codes = codes.sparkSession.createDataFrame(common_codes)

        self._inline_codes: dict[str, Column] = {}
        self._broadcast_codes: dict[str, DataFrame] = {}
        for name in vocabularies:
            col_codes = (
                common_codes.filter(pc.field("column_name") == name)
                .sort_by("code")
                .select(["category", "code"])
            )
            if len(col_codes) <= MAX_INLINE_CATEGORIES:
                position = array_position(
                    lit(col_codes["category"].to_pylist()), col(name)
                )
                self._inline_codes[index_name(name)] = (nullifzero(position) - 1).cast(
                    "int"
                )
            else:
                lookup = codes.sparkSession.createDataFrame(
                    col_codes.rename_columns(["_category", index_name(name)])
                )
                self._broadcast_codes[name] = broadcast(lookup)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> Self:
        """Fit the codes for all ``columns`` in a single scan of ``df``."""
        counts = materialize(value_counts(df, columns).filter(isnotnull("category")))
        stats_df = counts.groupBy("column_name").agg(
            F.count("*"), F.sum(_entry_bytes())
        )
        vocabularies = dict.fromkeys(columns, VocabularyStats())
        vocabularies.update(
            {name: VocabularyStats(*sizes) for name, *sizes in stats_df.collect()}
        )

        n_categories = sum(stats.size for stats in vocabularies.values())
        ranked = with_position(
            counts, "column_name", [desc("row_count"), asc("category")], n_categories
        )
        codes = ranked.select(
            "column_name",
            "category",
            col("position").cast("int").alias("code"),
            "row_count",
        )
        return cls(codes, vocabularies, broadcast_bytes)

    def table(self) -> DataFrame:
        """Return every category with its code and frequency, plus a null-category row per column for unseen values."""
        unseen_rows = [
            (name, None, stats.size, 0) for name, stats in self.vocabularies.items()
        ]
        return self._codes.unionByName(
            create_local_df(self._codes.sparkSession, unseen_rows, CODE_TABLE_SCHEMA)
        )

    def moments(self) -> dict[str, Moments]:
        """Compute the moments of each ``<column>_index`` over the training data, using only category frequencies."""
        code = col("code").cast("double")
        weight = col("row_count")
        count = F.sum("row_count")
        mean = F.sum(code * weight) / count
        variance = try_divide(
            F.sum(code * code * weight) - count * mean * mean, count - 1
        )
        stats_df = self._codes.groupBy("column_name").agg(
            count, mean, sqrt(variance), F.min(code), F.max(code)
        )
        moments_by_column = {
            name: Moments(*values) for name, *values in stats_df.collect()
        }
        return {
            index_name(name): moments_by_column.get(name, EMPTY_MOMENTS)
            for name in self.vocabularies
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each fitted column to a batch or streaming DataFrame."""
        encoded = df.withColumns(self._inline_codes)
        for column, lookup in self._broadcast_codes.items():
            encoded = encoded.join(
                lookup, col(column) == col("_category"), "left"
            ).drop("_category")
        for column in self._first_rare:
            encoded = self._with_rare_code(encoded, column)
        unseen_codes = {
            index_name(column): stats.size
            for column, stats in self.vocabularies.items()
        }
        return encoded.fillna(unseen_codes) if unseen_codes else encoded

    def is_unseen(self, column: str) -> Column:
        """Return a predicate matching encoded rows whose value in ``column`` is not a fitted category."""
        return col(index_name(column)) == self.vocabularies[column].size

    def write(self, directory: HadoopPath) -> None:
        write_settings(
            directory,
            "categories",
            {name: stats._asdict() for name, stats in self.vocabularies.items()},
        )
        self._codes.hint("rebalance").write.parquet((directory / "codes").uri)

    @classmethod
    def read(cls, directory: HadoopPath) -> Self:
        codes = directory.spark.read.schema(CODE_TABLE_SCHEMA).parquet(
            (directory / "codes").uri
        )
        return cls(
            codes,
            {
                name: VocabularyStats(**stats)
                for name, stats in read_settings(directory, "categories").items()
            },
        )

    def _fitting_codes(self, column: str, max_bytes: int) -> int:
        """Return how many of the column's lowest codes fit within a total of ``max_bytes``."""
        lowest = self._codes.filter(
            (col("column_name") == column)
            & (col("code") < max_bytes // ENTRY_OVERHEAD_BYTES)
        )
        sizes = (
            lowest.select("code", _entry_bytes().alias("bytes"))
            .toArrow()
            .sort_by("code")["bytes"]
        )
        return int(sizes.to_numpy().cumsum().searchsorted(max_bytes, side="right"))

    def _is_rare(self, column: str) -> Column:
        return (col("column_name") == column) & (
            col("code") >= self._first_rare[column]
        )

    def _with_rare_code(self, df: DataFrame, column: str) -> DataFrame:
        """Fill in the codes of rare categories with a single salted shuffle join.

        A rare or unseen value may have become a hot key since fitting, so each rare code is replicated across
        ``RARE_SALT_BUCKETS`` join keys. Rows that need no lookup match nothing and are spread across all partitions.
        """
        index_column = index_name(column)
        salts = explode(sequence(lit(0).cast("bigint"), lit(RARE_SALT_BUCKETS - 1)))
        lookup = self._codes.filter(self._is_rare(column)).select(
            "category", salts, "code"
        )
        join_key = when(isnull(index_column), col(column))
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        salt = when(isnull(join_key), row_hash).otherwise(
            pmod(row_hash, lit(RARE_SALT_BUCKETS))
        )
        salted = df.withColumns({"_category": join_key, "_salt": salt})
        joined = salted.join(
            lookup.toDF("_category", "_salt", "_code").hint("merge"),
            ["_category", "_salt"],
            "left",
        )
        return joined.withColumn(index_column, coalesce(index_column, "_code")).select(
            *df.columns
        )


def _entry_bytes() -> Column:
    return octet_length("category") + ENTRY_OVERHEAD_BYTES
