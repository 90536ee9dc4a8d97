"""Test customers, export lines and messages. All data, including the malformed records, is synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.schema import RECORD_FIELDS
from tillwatch.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(RECORD_FIELDS)
SENT_AT = datetime(2026, 3, 2, tzinfo=UTC)

# The same word in NFC and NFD form, and two characters whose UTF-16 order is the reverse of their code point order.
COMPOSED = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "Cafe\N{COMBINING ACUTE ACCENT}"
LOWER_CODE_POINT = "\N{FULLWIDTH TILDE}"
HIGHER_CODE_POINT = "\N{CITYSCAPE}"


def make_customer(**overrides) -> dict:
    """Return a default customer record that is not at risk, with field overrides applied."""
    defaults = dict(
        customer_id=1,
        gender="Female",
        age=30,
        city="Ashby",
        membership_type="Gold",
        total_spend=100.0,
        items_purchased=5,
        average_rating=4.5,
        discount_applied=True,
        days_since_last_purchase=10,
        satisfaction_level="Satisfied",
    )
    return defaults | overrides


def make_at_risk_customer(**overrides) -> dict:
    """Return an at-risk customer record, with field overrides applied."""
    return (
        make_customer(days_since_last_purchase=45, satisfaction_level="Unsatisfied")
        | overrides
    )


def generate_customers(count: int, seed: int = 0) -> list[dict]:
    """Generate realistic customers: spend increases with tier, and satisfaction loosely correlates with rating."""
    rng = random.Random(seed)

    def generate_customer(index: int) -> dict:
        tier_index = rng.choice([0, 0, 1, 1, 2])
        spend = round(rng.gauss(300 + 450 * tier_index, 60 + 70 * tier_index), 2)
        rating = round(rng.uniform(2.5, 5.0), 1)
        satisfaction = rating + rng.gauss(0, 0.5)
        return make_customer(
            customer_id=5_000_000_000 + index,
            gender=rng.choice(["Female", "Male"]),
            age=rng.randint(18, 70),
            city=f"Town {int(rng.expovariate(0.25))}",
            membership_type=["Bronze", "Silver", "Gold"][tier_index],
            total_spend=spend,
            items_purchased=max(1, int(spend / 60 + rng.gauss(0, 2))),
            average_rating=rating,
            discount_applied=rng.random() < 0.4,
            days_since_last_purchase=rng.randint(3, 60),
            satisfaction_level=(
                "Satisfied"
                if satisfaction > 4.1
                else "Neutral" if satisfaction > 3.4 else "Unsatisfied"
            ),
        )

    return [generate_customer(index) for index in range(count)]


def edge_case_customers() -> list[dict]:
    cities = [
        "",
        " Ashby",
        "ASHBY",
        "Port, East",
        'The "Old" Mill',
        "C:\\town",
        "long " * 2000,
    ]
    cities += [COMPOSED, DECOMPOSED, LOWER_CODE_POINT, HIGHER_CODE_POINT]
    spends = [math.nan, math.inf, -math.inf, -40.5, 0.0, 10.125, 9000.0]
    return [
        dict.fromkeys(RECORD_FIELDS),
        *[make_at_risk_customer(**{name: None}) for name in RECORD_FIELDS],
        *[make_at_risk_customer(city=city) for city in cities],
        *[
            make_at_risk_customer(total_spend=spend, city=f"Spend {spend}")
            for spend in spends
        ],
        *[
            make_customer(average_rating=rating)
            for rating in (math.nan, math.inf, 4.0, 4.25, 0.0)
        ],
        *[make_customer(age=age) for age in (-1, 34, 35, 50, 51, 130)],
        *[
            make_customer(membership_type=tier)
            for tier in ("Platinum", "gold", "Silver ")
        ],
        *[
            make_at_risk_customer(satisfaction_level=level)
            for level in ("unsatisfied", "Unsatisfied ", "")
        ],
        *[
            make_at_risk_customer(days_since_last_purchase=days)
            for days in (30, 31, 31)
        ],
        make_customer(satisfaction_level=None, city="Never labelled"),
    ]


def csv_line(record: dict) -> str:
    """Serialize a record as a CSV export line. The format does not support infinities, so they become empty fields."""

    def format_field(value):
        if isinstance(value, float) and not math.isfinite(value):
            return "NaN" if math.isnan(value) else None
        return str(value).upper() if isinstance(value, bool) else value

    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [format_field(record[name]) for name in RECORD_FIELDS]
    )
    return buffer.getvalue()


def write_csv(path: Path, records: list[dict], *extra_lines: str) -> str:
    """Write a CSV export with CRLF line endings and no trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "\r\n".join([HEADER, *map(csv_line, records), *extra_lines]).encode()
    )
    return str(path)


def export_lines(*files: list[str]) -> list[dict]:
    """Return one row per line, prepending a header line to each file."""
    return [
        dict(file_id=file_id, line_no=line_no, line_text=text)
        for file_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def message_value(payload: dict | bytes | None) -> bytes | None:
    """Serialize a record as JSON, omitting infinite values. Return other payloads unchanged."""
    if not isinstance(payload, dict):
        return payload
    return json.dumps(
        {name: v for name, v in payload.items() if v not in (math.inf, -math.inf)}
    ).encode()


def messages(payloads: list, first_offset: int = 0) -> list[dict]:
    return [
        dict(
            msg_partition=offset % 3,
            msg_offset=offset,
            msg_time=SENT_AT,
            msg_value=message_value(payload),
        )
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    hot_key_record = generate_customers(1, seed=9)[0] | dict(
        days_since_last_purchase=40, satisfaction_level="Unsatisfied"
    )

    def generate_records(seed: int) -> list[dict]:
        rows = (
            generate_customers(900, seed)
            + edge_case_customers()
            + [hot_key_record] * 475
        )
        return random.Random(seed).sample(rows, len(rows))

    malformed_lines = [
        "",
        " \t\r",
        "page 2 continues",
        "7,Male",
        csv_line(make_at_risk_customer()) + ",surplus",
        ",,,,,,,,,,",
    ]
    malformed_lines += ["C-7,Male,n/a,Ashby,Gold,$3.5,5.5,12f,yes,3000000000,Neutral\r"]
    malformed_messages = [
        None,
        b"",
        b"null",
        b"[1, 2]",
        b"heartbeat",
        b"\x1f\x8b\xfe",
        b'{"age": 4',
        b"{}",
    ]
    malformed_messages += [
        make_at_risk_customer(age="41"),
        make_at_risk_customer(items_purchased=7.5),
        make_at_risk_customer(total_spend={"amount": 1}),
    ]
    malformed_messages += [
        make_customer(days_since_last_purchase=2**31),
        make_customer(referrer={"city": "Elsewhere"}),
    ]

    rng = random.Random(4)
    cities = ["Ashby", "ashby", "", None]

    def make_totals_row(batch_id: int, **keys) -> dict:
        count = rng.randint(0, 3)
        spend = rng.choice([10.0, 25.5, 70.0, math.nan]) if count else None
        measures = dict(
            avg_total_spend=spend and spend / count, spend_sum=spend, spend_count=count
        )
        return dict(
            batch_id=batch_id,
            total_items_purchased=rng.choice([None, 3, 8]),
            **measures,
            **keys,
        )

    def sample_with_retries(rows: list[dict]) -> list[dict]:
        sampled = rng.sample(rows, len(rows) * 2 // 3)
        return sampled + sampled[::4]

    segments = [
        make_totals_row(batch_id, membership_type=tier, age_group=group, city=city)
        for batch_id in (0, 1, 5)
        for tier in ("Gold", None)
        for group in ("Under 35", "Over 50")
        for city in cities
    ]
    alerts = [
        make_at_risk_customer(
            batch_id=rng.choice([0, 1, 5]),
            customer_id=rng.choice([None, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8]),
            city=rng.choice(cities),
            total_spend=rng.choice([None, math.nan, -5.0, 80.0, math.inf]),
            days_since_last_purchase=rng.choice([31, 60]),
        )
        for _ in range(300)
    ]
    return dict(
        customer_records=generate_records(1),
        export_lines=export_lines(
            [csv_line(record) for record in generate_records(2)], [], malformed_lines
        ),
        topic_messages=messages(generate_records(3) + malformed_messages),
        segment_log=sample_with_retries(segments),
        city_log=sample_with_retries(
            [
                make_totals_row(batch_id, city=city)
                for batch_id in range(6)
                for city in cities
            ]
        ),
        at_risk_log=sample_with_retries(alerts),
    )


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )
    return str(path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table to the data directory as Parquet. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)
