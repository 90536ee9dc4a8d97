"""SQL fragments shared by the DuckDB reference queries.

They deliberately reimplement the business rules so that a bug in the Spark code does not also affect the reference.
"""

AGE_GROUP = "CASE WHEN age < 35 THEN 'Under 35' WHEN age <= 50 THEN 'Between 35-50' ELSE 'Over 50' END"

AT_RISK = "days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied'"

ALERT_COLUMNS = (
    "customer_id, city, total_spend, days_since_last_purchase, satisfaction_level"
)

SPEND_AND_ITEMS = "avg(total_spend) AS avg_total_spend, sum(items_purchased)::BIGINT AS total_items_purchased"

TOTALS = f"{SPEND_AND_ITEMS}, sum(total_spend) AS spend_sum, count(total_spend) AS spend_count"

IS_VALID_ROW = """gender IS NOT NULL AND age IS NOT NULL AND city IS NOT NULL AND membership_type IS NOT NULL
    AND isfinite(total_spend) AND items_purchased IS NOT NULL AND isfinite(average_rating)
    AND discount_applied IS NOT NULL AND days_since_last_purchase IS NOT NULL
    AND satisfaction_level IS NOT NULL"""

FIELD_TYPES = {
    "customer_id": "BIGINT",
    "gender": "VARCHAR",
    "age": "INTEGER",
    "city": "VARCHAR",
    "membership_type": "VARCHAR",
    "total_spend": "DOUBLE",
    "items_purchased": "INTEGER",
    "average_rating": "DOUBLE",
    "discount_applied": "BOOLEAN",
    "days_since_last_purchase": "INTEGER",
    "satisfaction_level": "VARCHAR",
}
STRING_COLUMNS = [
    name for name, sql_type in FIELD_TYPES.items() if sql_type == "VARCHAR"
]
MEASURE_COLUMNS = [
    "age",
    "total_spend",
    "items_purchased",
    "discount_applied",
    "average_rating",
    "days_since_last_purchase",
]

_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "VARCHAR": "'VARCHAR'",
}
_CSV_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "INTEGER": r"[+-]?\d+",
    "DOUBLE": r"NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "BOOLEAN": "(?i)true|false",
    "VARCHAR": "(?s).+",
}


def union_all(selects: list[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({select})" for select in selects)


def cast_csv_field(field_expr: str, sql_type: str) -> str:
    """Return SQL that casts the CSV field ``field_expr`` to ``sql_type``, yielding NULL for invalid values."""
    return f"CASE WHEN regexp_full_match({field_expr}, '{_CSV_PATTERNS[sql_type]}') THEN try_cast({field_expr} AS {sql_type}) END"


def _extract_json_field(name: str, sql_type: str) -> str:
    type_check = f"json_type(body, '$.{name}') IN ({_JSON_TYPES[sql_type]})"
    return f"CASE WHEN {type_check} THEN try_cast(json_extract_string(body, '$.{name}') AS {sql_type}) END AS {name}"


# Defines ``bodies``, where ``body`` is NULL unless it is valid JSON, and ``messages`` with the record fields.
MESSAGES_CTES = f"""
texts AS (SELECT msg_partition, msg_offset, try(decode(msg_value)) AS text FROM topic_messages),
bodies AS (SELECT msg_partition, msg_offset, CASE WHEN json_valid(text) THEN text END AS body FROM texts),
messages AS (
    SELECT msg_partition, msg_offset, {", ".join(_extract_json_field(*field) for field in FIELD_TYPES.items())}
    FROM bodies
)"""

_CSV_FIELD_EXPRS = [
    f"{cast_csv_field(f'fields[{position}]', sql_type)} AS {name}"
    for position, (name, sql_type) in enumerate(FIELD_TYPES.items(), start=1)
]

# Defines ``all_lines``: one row per header or data line, with ``file_id``, ``line_no`` and the raw string ``fields``.
SPLIT_LINES_CTE = r"""
all_lines AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM export_lines
    WHERE line_no = 1 OR regexp_matches(line_text, '[^\s\v\pZ]')
)"""

# Defines ``exported``: one row per data line, with ``file_id``, the raw string ``fields`` and the typed record fields.
EXPORT_RECORDS_CTES = f"""{SPLIT_LINES_CTE},
split_lines AS (SELECT file_id, fields FROM all_lines WHERE line_no <> 1),
exported AS (SELECT file_id, fields, {", ".join(_CSV_FIELD_EXPRS)} FROM split_lines)"""

# Defines ``training`` (the valid customer rows) and ``codes`` (their category indices).
CATEGORY_CODES_CTES = f"""
training AS (SELECT * FROM customer_records WHERE {IS_VALID_ROW}),
codes AS (
    SELECT column_name, category, count(*) AS row_count,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS code
    FROM ({union_all([f"SELECT '{name}' AS column_name, {name} AS category FROM training" for name in STRING_COLUMNS])})
    GROUP BY column_name, category
)"""


def select_encoded_features(table: str) -> str:
    """Return a SELECT over ``table`` that encodes string columns using ``codes`` and casts all features to DOUBLE."""
    numeric_exprs = [f"{name}::DOUBLE AS {name}" for name in MEASURE_COLUMNS]
    encoded_exprs = [f"""coalesce(
            (SELECT code FROM codes WHERE column_name = '{name}' AND category = r.{name}),
            (SELECT count(*) FROM codes WHERE column_name = '{name}')
        )::DOUBLE AS {name}""" for name in STRING_COLUMNS]
    return (
        f"SELECT * REPLACE ({', '.join(numeric_exprs + encoded_exprs)}) FROM {table} r"
    )


def stddev_or_null(column: str, table: str) -> str:
    """Return a subquery for the sample standard deviation of ``column``, yielding NULL if it is 0 or undefined."""
    return f"(SELECT CASE WHEN min({column}) < max({column}) THEN stddev_samp({column}) END FROM {table})"
