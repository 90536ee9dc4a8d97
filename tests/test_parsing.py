"""Tests for parsing CSV lines and JSON messages. All malformed inputs are synthetic."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import made_up
from tests.made_up import csv_line, make_customer
from tests.support import assert_same_rows, column, make_dataframe
from tillwatch.operators.exports import infer_field_types, parse_export
from tillwatch.operators.messages import (
    decode_records,
    encode_records,
    validate_messages,
)
from tillwatch.schema import EXPORT_LINE_SCHEMA, MESSAGE_SCHEMA, RECORD_FIELDS
from tillwatch.sources.exports import read_export, read_export_lines

NULL_RECORD = dict.fromkeys(RECORD_FIELDS)


def records_strategy(text):
    ints = st.integers(-(2**31), 2**31 - 1)
    doubles = st.floats(allow_nan=False, allow_infinity=False)
    identifiers = st.integers(-(2**63), 2**63 - 1)
    strategies = [
        identifiers,
        text,
        ints,
        text,
        text,
        doubles,
        ints,
        doubles,
        st.booleans(),
        ints,
        text,
    ]
    record = st.fixed_dictionaries(
        {
            name: st.none() | strategy
            for name, strategy in zip(RECORD_FIELDS, strategies, strict=True)
        }
    )
    return st.lists(record, min_size=25, max_size=25)


few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def parse(spark, *lines):
    rows = (
        parse_export(
            make_dataframe(spark, made_up.export_lines(list(lines)), EXPORT_LINE_SCHEMA)
        )
        .orderBy("line_no")
        .collect()
    )
    return [
        ({name: row[name] for name in RECORD_FIELDS}, row.malformed) for row in rows
    ]


def make_messages_df(spark, *payloads):
    return make_dataframe(spark, made_up.messages(payloads), MESSAGE_SCHEMA)


@few_examples
@given(
    records_strategy(
        st.text(st.characters(codec="utf-8", exclude_characters="\r\n"), min_size=1)
    )
)
def test_records_round_trip_through_csv(spark, records):
    assert parse(spark, *map(csv_line, records)) == [
        (record, False) for record in records
    ]


@few_examples
@given(records_strategy(st.text()))
def test_records_round_trip_through_json_messages(spark, records):
    decoded_df = decode_records(encode_records(make_dataframe(spark, records)), keep=())
    assert [row.asDict() for row in decoded_df.collect()] == records


def test_parses_alternative_field_formats(spark):
    cases = [
        ("age", "+007", 7),
        ("total_spend", "5", 5.0),
        ("total_spend", "-.5E1", -5.0),
    ]
    cases += [
        ("total_spend", "5.", 5.0),
        ("discount_applied", "fAlSe", False),
        ("city", " padded ", " padded "),
    ]
    parsed = parse(
        spark,
        *[csv_line(make_customer(**{name: text})) + "\r" for name, text, _ in cases],
    )
    assert parsed == [
        (make_customer(**{name: value}), False) for name, _, value in cases
    ]


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    cases = [
        ("age", "n/a"),
        ("age", "5.0"),
        ("age", str(2**31)),
        ("age", "\N{ARABIC-INDIC DIGIT FOUR}"),
    ]
    cases += [
        ("customer_id", str(2**63)),
        ("total_spend", "$3"),
        ("total_spend", "12f"),
        ("total_spend", "nan"),
    ]
    cases += [
        ("total_spend", "1,000"),
        ("discount_applied", "1"),
        ("discount_applied", "yes"),
    ]
    parsed = parse(
        spark, *[csv_line(make_customer(**{name: text})) for name, text in cases]
    )
    assert parsed == [(make_customer(**{name: None}), True) for name, _ in cases]


def test_wrong_field_count_is_malformed_and_blank_lines_are_skipped(spark):
    valid_line = csv_line(make_customer())
    assert parse(
        spark,
        "",
        " \t\r",
        "7,Male",
        valid_line + ",",
        valid_line + ",x" * 30_000,
        ",,,,,,,,,,",
    ) == [
        (NULL_RECORD | dict(customer_id=7, gender="Male"), True),
        (make_customer(), True),
        (make_customer(), True),
        (NULL_RECORD, False),
    ]


def test_csv_files_and_archived_lines_parse_identically(spark, tmp_path):
    records, invalid_lines = made_up.edge_case_customers(), [
        "",
        "#4,not a comment",
        '"8",Male',
    ]
    made_up.write_csv(tmp_path / "export" / "a.csv", records, *invalid_lines)
    made_up.write_csv(tmp_path / "export" / "b.csv", [make_customer()])
    made_up.write_csv(tmp_path / "export" / "header-only.csv", [])
    lines = made_up.export_lines(
        [*map(csv_line, records), *invalid_lines], [csv_line(make_customer())]
    )
    archive_path = made_up.write_table(
        tmp_path / "lines.parquet", "export_lines", lines
    )

    assert_same_rows(
        read_export(spark, str(tmp_path / "export")), read_export(spark, archive_path)
    )
    assert (
        read_export_lines(spark, str(tmp_path / "export"))
        .select("file_id")
        .distinct()
        .count()
        == 3
    )


@pytest.mark.parametrize("header", ["", "  ", "\r", csv_line(make_customer())])
def test_first_line_is_always_treated_as_header(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [header, csv_line(make_customer()), csv_line(make_customer(customer_id=2))]
        )
    )
    assert column(read_export(spark, str(tmp_path)), "customer_id") == [1, 2]


def test_multi_partition_read_drops_only_the_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    export = made_up.write_csv(
        tmp_path / "a.csv", [make_customer(customer_id=i) for i in range(200)]
    )
    lines_df = read_export_lines(session, export)
    assert (
        lines_df.rdd.getNumPartitions() > 3
        and len(set(column(lines_df, "line_no"))) == 201
    )
    assert column(parse_export(lines_df).orderBy("line_no"), "customer_id") == list(
        range(200)
    )


def test_infers_first_type_compatible_with_all_column_values(spark):
    lines = made_up.export_lines(
        [f"1,1,{2**31},true,1,1,5.5,,TRUE,{2**63}", "2,x,1,FALSE,true,NaN,1,,7,1"], []
    )
    inferred_df = infer_field_types(
        make_dataframe(spark, lines, EXPORT_LINE_SCHEMA)
    ).orderBy("position")
    populated_file_df, empty_file_df = (
        inferred_df.filter(col("file_id") == file_id) for file_id in (1, 2)
    )
    assert " ".join(column(populated_file_df, "inferred_type")) == (
        "int string bigint boolean string double double string string double string"
    )
    assert column(populated_file_df, "mistyped_count") == [
        0,
        0,
        1,
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        0,
    ]
    assert [tuple(row)[3:] for row in empty_file_df.collect()] == [
        ("string", 0, 0)
    ] * 11


def test_decode_matches_only_exact_top_level_keys(spark):
    payload = b'{"City": "Upper", "referrer": {"city": "Nested", "age": 9}, "average_rating": NaN, "age": 41}'
    row = decode_records(make_messages_df(spark, payload)).first()
    assert (row.city, row.age, math.isnan(row.average_rating)) == (None, 41, True)


def test_truncated_message_decodes_to_all_nulls(spark):
    payload = made_up.message_value(make_customer(age="mistyped", city="a}b"))
    decoded_df = decode_records(
        make_messages_df(spark, *[payload[:end] for end in range(len(payload))]),
        keep=(),
    )
    assert [row.asDict() for row in decoded_df.distinct().collect()] == [NULL_RECORD]


def test_message_validation_assigns_first_matching_status(spark):
    cases = [
        (make_customer(customer_id=None, city="", age=-4, extra=[1]), "clean", None),
        (make_customer(gender=None, age="41", discount_applied=1), "mistyped", "age"),
        (make_customer(customer_id="guest"), "mistyped", "customer_id"),
        (make_customer(total_spend=""), "mistyped", "total_spend"),
        (
            make_customer(average_rating=math.nan, satisfaction_level=None),
            "incomplete",
            "average_rating",
        ),
        (b"{}", "incomplete", "gender"),
        *[
            (payload, "unreadable", None)
            for payload in (
                None,
                b"",
                b" ",
                b"null",
                b"7",
                b'[{"age": 1}]',
                b"\xff\xfe",
            )
        ],
    ]
    validated_df = validate_messages(
        make_messages_df(spark, *[payload for payload, _, _ in cases])
    )
    assert [(row.status, row.bad_field) for row in validated_df.collect()] == [
        case[1:] for case in cases
    ]
