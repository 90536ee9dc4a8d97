"""Strict CSV field parsing.

Lines are split into string fields and cast afterwards. Spark's typed CSV parsing is more lenient than the
export format: it would accept ``12f`` as a spend amount, and it cannot report which field was invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

CORRUPT_RECORD_FIELD = "_ragged"

# Validation patterns for raw field values, by data type.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DOUBLE_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}

INT_RANGE = (-(2**31), 2**31 - 1)

# Spark's CSV parser fails the task on a line with more fields than this.
PARSER_FIELD_LIMIT = 20480


def is_blank(line: Column) -> Column:
    """Return true for an empty or whitespace-only line."""
    return ~line.rlike(r"(?U)\S")


def split_line(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings, with null for empty or missing fields.

    The ``CORRUPT_RECORD_FIELD`` field is non-null when the field count differs from ``len(field_names)``.
    """
    stripped_line = _strip_carriage_return(line)
    truncation_pattern = rf'(?s)\A((?:(?:"[^"]*+"|[^,"]++)*+,){{{len(field_names)}}}).*'
    parsable_line = when(
        octet_length(line) < PARSER_FIELD_LIMIT, stripped_line
    ).otherwise(regexp_replace(stripped_line, truncation_pattern, "$1"))
    schema = ", ".join(
        f"`{name}` string" for name in [*field_names, CORRUPT_RECORD_FIELD]
    )
    return from_csv(
        parsable_line,
        schema,
        {"escape": '"', "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def split_all_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of strings, with null for empty fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    stripped_line = _strip_carriage_return(line)
    raw_fields = regexp_extract_all(
        concat(stripped_line, lit(",")), lit(r'("(?:[^"]++|"")*+"|[^,]*+),')
    )
    fields = when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(stripped_line, ",", -1)
    )
    return transform(fields, lambda field: when(field != "", field))


def try_cast_field(raw_value: Column, type_name: str) -> Column:
    """Cast a string field to ``type_name``, returning null if the value is invalid for that type."""
    if type_name == "string":
        return raw_value
    return when(
        raw_value.rlike(PATTERNS_BY_TYPE[type_name]), raw_value.try_cast(type_name)
    )


def infer_narrowest_type(raw_value: Column) -> Column:
    """Return the first matching type among int, bigint, double, boolean and string, or null for null input."""
    bigint_value = raw_value.try_cast("bigint")
    integer_type = when(bigint_value.between(*INT_RANGE), "int").when(
        bigint_value.isNotNull(), "bigint"
    )
    return (
        when(raw_value.rlike(INTEGER_PATTERN), integer_type.otherwise("double"))
        .when(raw_value.rlike(DOUBLE_PATTERN), "double")
        .when(raw_value.rlike(BOOLEAN_PATTERN), "boolean")
        .when(raw_value.isNotNull(), "string")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
