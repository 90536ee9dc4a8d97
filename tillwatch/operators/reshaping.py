"""Helpers for reshaping columns into rows and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, lit


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates in a single pass, even when the input is empty."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline_outer("rows"))


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` by column name, prepending each one's key as ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
