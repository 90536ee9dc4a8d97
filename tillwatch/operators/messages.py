"""Serialize and deserialize customer records as JSON topic messages, for batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillwatch.functions.values import is_missing, all_fields_valid, evaluate_once
from tillwatch.schema import (
    ATTRIBUTE_FIELDS,
    MESSAGE_KEY,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    project_record_schema,
    build_schema,
)

CLEAN = "clean"
INCOMPLETE = "incomplete"
MISTYPED = "mistyped"
UNREADABLE = "unreadable"

_CORRUPT_RECORD_COLUMN = "_rejected_text"


def encode_records(records_df: DataFrame) -> DataFrame:
    """Serialize each record as a UTF-8 JSON object in ``msg_value``.

    Every field is included, even when null. JSON does not support NaN or infinity, so they are written as null.
    """
    fields = [
        when(all_fields_valid(field), col(field.name)).alias(field.name)
        for field in RECORD_SCHEMA
    ]
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return records_df.select(payload.cast("binary").alias("msg_value"))


def decode_records(
    messages_df: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    keep: Sequence[str | Column] = MESSAGE_KEY,
) -> DataFrame:
    """Deserialize messages, returning the ``keep`` columns followed by the requested record ``fields``.

    Missing or mistyped fields become null, and a payload that is not a JSON object yields an all-null record.
    The parser skips fields that are not requested.
    """
    parsed_df = messages_df.select(
        *keep,
        evaluate_once(_parse_message_json(project_record_schema(*fields))).alias(
            "_record"
        ),
    )
    return parsed_df.select("*", "_record.*").drop("_record")


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add each message's parsed record, validation ``status`` and the first ``bad_field`` that caused it.

    Parsing with the typed schema cannot distinguish a mistyped field from a null one. The few rejected
    messages are reparsed with an all-string schema, whose fields accept any JSON value.
    """
    corrupt_field = {_CORRUPT_RECORD_COLUMN: StringType()}
    string_schema = build_schema(
        **dict.fromkeys(RECORD_FIELDS, StringType()), **corrupt_field
    )
    parsed_df = (
        messages_df.select(
            "*",
            evaluate_once(
                _parse_message_json(build_schema(RECORD_SCHEMA, **corrupt_field))
            ).alias("_record"),
        )
        .select("*", "_record.*")
        .select(
            "*",
            evaluate_once(
                when(
                    isnotnull(_CORRUPT_RECORD_COLUMN),
                    _parse_message_json(string_schema),
                )
            ).alias("_text"),
        )
    )

    is_unreadable = isnull("_record") | isnotnull(f"_text.{_CORRUPT_RECORD_COLUMN}")
    mistyped_field = _first_invalid_field(
        RECORD_FIELDS, lambda name: isnotnull(f"_text.{name}") & isnull(name)
    )
    missing_field = _first_invalid_field(
        ATTRIBUTE_FIELDS, lambda name: is_missing(RECORD_SCHEMA[name])
    )
    status = (
        when(is_unreadable, UNREADABLE)
        .when(mistyped_field.isNotNull(), MISTYPED)
        .when(missing_field.isNotNull(), INCOMPLETE)
        .otherwise(CLEAN)
    )
    bad_field = when(~is_unreadable, coalesce(mistyped_field, missing_field))
    return parsed_df.select(
        *messages_df.columns,
        *RECORD_FIELDS,
        status.alias("status"),
        bad_field.alias("bad_field"),
    )


def _parse_message_json(schema: StructType) -> Column:
    options = {
        "allowSingleQuotes": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return from_json(col("msg_value").cast("string"), schema, options)


def _first_invalid_field(
    names: Sequence[str], is_invalid: Callable[[str], Column]
) -> Column:
    return coalesce(*[when(is_invalid(name), name) for name in names])
