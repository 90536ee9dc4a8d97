"""Schemas and key columns for the customer record and related tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = build_schema(
    customer_id=LongType(),
    gender=StringType(),
    age=IntegerType(),
    city=StringType(),
    membership_type=StringType(),
    total_spend=DoubleType(),
    items_purchased=IntegerType(),
    average_rating=DoubleType(),
    discount_applied=BooleanType(),
    days_since_last_purchase=IntegerType(),
    satisfaction_level=StringType(),
)

ID_FIELD = "customer_id"
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
ATTRIBUTE_FIELDS = tuple(name for name in RECORD_FIELDS if name != ID_FIELD)
ALERT_FIELDS = (
    "customer_id",
    "city",
    "total_spend",
    "days_since_last_purchase",
    "satisfaction_level",
)

SEGMENT_KEY = ("membership_type", "age_group", "city")
CITY_KEY = ("city",)
MESSAGE_KEY = ("msg_partition", "msg_offset")


def project_record_schema(*names: str) -> StructType:
    """Return a schema with the named fields of ``RECORD_SCHEMA``, in the order given."""
    return StructType([RECORD_SCHEMA[name] for name in names])


EXPORT_LINE_SCHEMA = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

MESSAGE_POSITION_SCHEMA = build_schema(msg_partition=LongType(), msg_offset=LongType())
MESSAGE_SCHEMA = build_schema(
    MESSAGE_POSITION_SCHEMA, msg_time=TimestampType(), msg_value=BinaryType()
)

# Store the sum and count with the mean so that totals can be rolled up without averaging averages.
TOTALS_SCHEMA = build_schema(
    avg_total_spend=DoubleType(),
    total_items_purchased=LongType(),
    spend_sum=DoubleType(),
    spend_count=LongType(),
)

BATCH_SCHEMA = build_schema(batch_id=LongType())
SEGMENT_SCHEMA = build_schema(
    membership_type=StringType(), age_group=StringType(), city=StringType()
)
SEGMENT_LOG_SCHEMA = build_schema(BATCH_SCHEMA, SEGMENT_SCHEMA, TOTALS_SCHEMA)
CITY_LOG_SCHEMA = build_schema(
    BATCH_SCHEMA, project_record_schema(*CITY_KEY), TOTALS_SCHEMA
)
AT_RISK_LOG_SCHEMA = build_schema(BATCH_SCHEMA, project_record_schema(*ALERT_FIELDS))
