"""Parse CSV lines with schema inference, taking column names from the headers and types from the values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField

from tillwatch.functions.csv_fields import split_all_fields, infer_narrowest_type
from tillwatch.functions.values import evaluate_once
from tillwatch.operators.exports import HEADER_LINE, COMPATIBLE_TYPES, is_record
from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import materialize

LINE_KEY = ("file_id", "line_no")

# Capped because column names are collected to the driver and embedded in the query plan.
MAX_COLUMNS = 4096
# Broadcast threshold for the header position lookup, which holds one position per file and column.
BROADCAST_POSITIONS = 4_000_000

# Maps each data type to its output column in ``unpivot_values``.
VALUE_COLUMNS = {
    "bigint": "integer_value",
    "double": "double_value",
    "boolean": "boolean_value",
    "string": "text_value",
}


def parse_by_header(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, with ``file_id``, ``line_no`` and the union of all files' header columns.

    Columns are matched across files by exact name. Fields whose name is empty, missing or a duplicate of an
    earlier one in the same header are ignored. Each column is cast to the first of int, bigint, double and
    boolean that fits all its values, falling back to string. Names that would be ambiguous in Spark are suffixed
    with underscores; the original name is kept in the ``header`` column metadata.
    """
    fields = evaluate_once(split_all_fields(col("line_text"))).alias("fields")
    headers_df = materialize(
        lines_df.filter(col("line_no") == HEADER_LINE).select("file_id", fields)
    )
    names = _ordered_column_names(headers_df)
    positions = transform(
        lit(names).cast("array<string>"),
        lambda name: array_position("fields", name).cast("int"),
    )
    positions_df = headers_df.select("file_id", positions.alias("places"))

    records_df = lines_df.filter(is_record())
    if headers_df.count() * (len(names) + 1) <= BROADCAST_POSITIONS:
        records_df = records_df.join(broadcast(positions_df), "file_id", "left")
    else:
        records_df = salted_join(
            records_df,
            positions_df,
            "file_id",
            ["line_no"],
            "left",
            sizes=group_totals(lines_df, "file_id"),
        )
    aligned_values = transform("places", lambda position: get("fields", position - 1))
    raw_df = records_df.select("*", fields).select(
        *LINE_KEY, evaluate_once(aligned_values).alias("texts")
    )

    dtypes = _infer_column_types(raw_df, len(names))
    typed_cols = [
        col("texts")[i].cast(dtype).alias(unique_name, metadata={"header": name})
        for i, (name, unique_name, dtype) in enumerate(
            zip(names, _make_names_unique(names), dtypes)
        )
    ]
    return raw_df.select(*LINE_KEY, *typed_cols)


def unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot ``parse_by_header`` output to one row per non-null value, in its type's ``VALUE_COLUMNS`` column."""

    def build_cell(field: StructField) -> Column:
        dtype = field.dataType.simpleString()
        value = col("_record")[field.name]
        widened_type = "bigint" if dtype == "int" else dtype
        values = [
            (value if widened_type == target_type else lit(None)).cast(target_type)
            for target_type in VALUE_COLUMNS
        ]
        return when(
            value.isNotNull(),
            struct(lit(field.metadata["header"]), lit(dtype), *values),
        )

    fields_ddl = ", ".join(f"{name}: {dtype}" for dtype, name in VALUE_COLUMNS.items())
    cells = array(*map(build_cell, df.schema.fields[len(LINE_KEY) :]))
    named_cells = cells.cast(
        f"array<struct<column_name: string, inferred_type: string, {fields_ddl}>>"
    )
    return df.select(*LINE_KEY, struct("*").alias("_record")).select(
        *LINE_KEY, inline(array_compact(named_cells))
    )


def _ordered_column_names(headers_df: DataFrame) -> list[str]:
    names_df = headers_df.select(posexplode("fields").alias("place", "name")).dropna()
    rows = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name more than {MAX_COLUMNS} columns; do the files have headers?"
        )
    return [name for name, _ in rows]


def _make_names_unique(names: Sequence[str]) -> Iterator[str]:
    used_names = set(LINE_KEY)
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield name


def _infer_column_types(raw_df: DataFrame, num_columns: int) -> list[str]:
    values_df = raw_df.select(posexplode("texts").alias("at", "text")).dropna()
    seen_types = defaultdict(set)
    for i, dtype in (
        values_df.select("at", infer_narrowest_type(col("text"))).distinct().collect()
    ):
        seen_types[i].add(dtype)
    return [
        next(
            (
                dtype
                for dtype, allowed in COMPATIBLE_TYPES.items()
                if seen_types[i] <= set(allowed)
            ),
            "string",
        )
        for i in range(num_columns)
    ]
