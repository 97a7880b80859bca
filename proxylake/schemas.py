"""Schemas for the input tables and the archive. All timestamps are TIMESTAMP_NTZ values in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The ten columns that the proxy logs for a request.
REQUEST_SCHEMA = build_schema(
    id=BIGINT,
    method=TEXT,
    path=TEXT,
    status_code=INT,
    duration_ms=BIGINT,
    response_size=BIGINT,
    upstream=TEXT,
    client_ip=TEXT,
    user_agent=TEXT,
    created_at=TIME,
)
REQUEST_COLUMNS = tuple(REQUEST_SCHEMA.names)

# Lineage of archived rows that did not come from an extract: the source dump line or feed message.
ORIGIN_SCHEMA = build_schema(dump=TEXT, line_no=BIGINT, feed_seq=BIGINT)

PARTITION_SCHEMA = build_schema(year=INT, month=INT, day=INT)
PARTITION_COLUMNS = tuple(PARTITION_SCHEMA.names)

# Summaries replace raw requests with a few grouping keys and additive measures.
MEASURE_COLUMNS = (
    "requests",
    "errors",
    "response_bytes",
    "timed_requests",
    "total_duration_ms",
)
SUMMARY_SCHEMA = build_schema(
    grain=TEXT,
    requested_at=TIME,
    duration_ms=BIGINT,
    upstream=TEXT,
    **dict.fromkeys(MEASURE_COLUMNS, BIGINT)
)
# Data quality attributes of the requests aggregated into an expired summary row, used by the pre-publish checks.
GRADE_SCHEMA = build_schema(faulty=BOOLEAN, repeated_id=BOOLEAN, fate=TEXT)

TABLE_SCHEMAS = {
    "requests": REQUEST_SCHEMA,
    "raw_requests": build_schema(REQUEST_SCHEMA, PARTITION_SCHEMA),
    "clean_archive": build_schema(REQUEST_SCHEMA, PARTITION_SCHEMA),
    "extract_runs": build_schema(
        run_seq=BIGINT,
        run_id=TEXT,
        data_interval_start=TIME,
        data_interval_end=TIME,
        state=TEXT,
    ),
    "extract_rows": build_schema(build_schema(run_seq=BIGINT), REQUEST_SCHEMA),
    "request_feed": build_schema(
        build_schema(feed_seq=BIGINT, received_at=TIME), REQUEST_SCHEMA
    ),
    "request_history": build_schema(
        line_no=BIGINT, **dict.fromkeys(REQUEST_COLUMNS, TEXT)
    ),
    "alert_log": build_schema(line_no=BIGINT, line=TEXT),
    "check_rules": build_schema(
        rule_id=BIGINT,
        column_name=TEXT,
        check_type=TEXT,
        accepted_values=ArrayType(TEXT),
    ),
}
