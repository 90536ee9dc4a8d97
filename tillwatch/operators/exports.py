"""Parse CSV export lines into typed customer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillwatch.functions.csv_fields import (
    CORRUPT_RECORD_FIELD,
    is_blank,
    infer_narrowest_type,
    split_line,
    try_cast_field,
)
from tillwatch.functions.values import all_true, evaluate_once
from tillwatch.schema import RECORD_SCHEMA, RECORD_FIELDS

HEADER_LINE = 1

# Maps each column type, in order of preference, to the inferred value types it can hold.
COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "boolean": ("boolean",),
}


def parse_export(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header, non-blank line into a typed record, keeping the input columns.

    Empty, missing or mistyped fields become null without affecting other fields. ``malformed`` flags lines
    with a type mismatch or the wrong number of fields.
    """
    split_df = lines_df.filter(is_record()).select(
        "*", evaluate_once(_split_fields()).alias("_text")
    )
    typed_cols = [
        try_cast_field(col(f"_text.{field.name}"), field.dataType.simpleString()).alias(
            field.name
        )
        for field in RECORD_SCHEMA
    ]
    typed_df = split_df.select("*", inline(array(struct(*typed_cols))))
    types_valid = all_true(
        isnull(f"_text.{name}") | isnotnull(name) for name in RECORD_FIELDS
    )
    return typed_df.withColumn(
        "malformed", isnotnull(f"_text.{CORRUPT_RECORD_FIELD}") | ~types_valid
    ).drop("_text")


def parse_export_records(lines_df: DataFrame) -> DataFrame:
    """Parse the export and return only the eleven record fields."""
    return parse_export(lines_df).select(*RECORD_FIELDS)


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer each field's type per file and count the values that do not match the declared type.

    Header and blank lines are kept as all-null rows, so files with no records still appear in the result.
    """
    split_df = lines_df.select(
        "file_id", evaluate_once(when(is_record(), _split_fields())).alias("_text")
    )
    raw_values = array(*[f"_text.{name}" for name in RECORD_FIELDS])
    type_counts_df = (
        split_df.select("file_id", posexplode(raw_values).alias("index", "text"))
        .groupBy("file_id", "index", infer_narrowest_type(col("text")).alias("kind"))
        .agg(count("text").alias("values"))
        .groupBy("file_id", "index")
        .agg(
            F.sum("values").alias("value_count"),
            *[
                _count_values_of_types(types).alias(type_name)
                for type_name, types in COMPATIBLE_TYPES.items()
            ],
        )
    )

    index = col("index")
    value_count = col("value_count")
    declared_type = lit([field.dataType.simpleString() for field in RECORD_SCHEMA])[
        index
    ]
    candidate_types = [
        when((value_count > 0) & (col(name) == value_count), name)
        for name in COMPATIBLE_TYPES
    ]
    mismatch_counts = [
        when(declared_type == name, value_count - col(name))
        for name in COMPATIBLE_TYPES
    ]
    return type_counts_df.select(
        "file_id",
        (index + 1).alias("position"),
        lit(list(RECORD_FIELDS))[index].alias("field_name"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        "value_count",
        coalesce(*mismatch_counts, lit(0)).alias("mistyped_count"),
    )


def is_record() -> Column:
    """Return a predicate matching lines that are neither headers nor blank."""
    return (col("line_no") != HEADER_LINE) & ~is_blank(col("line_text"))


def _split_fields() -> Column:
    return split_line(col("line_text"), RECORD_FIELDS)


def _count_values_of_types(types: tuple[str, ...]) -> Column:
    return F.sum(when(col("kind").isin(*types), col("values")).otherwise(0))
