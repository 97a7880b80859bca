"""Strict parsing of strings into typed values. Invalid input returns null instead of raising.

Spark's built-in casts are too lenient here: they accept a bare year as a timestamp and ignore
trailing content after a JSON object.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from proxylake.functions.clock import to_utc_ntz
from proxylake.schemas import BIGINT, build_schema

# Accepted input formats. The cast validates that the date exists and the offset is within 18 hours.
_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DUMP_DATETIME_PATTERN = _DATETIME_PATTERN + r"(?:\.[0-9]{1,9})?"
_DUMP_TIMESTAMP_PATTERN = _DUMP_DATETIME_PATTERN + r"\z"
_DUMP_ZONED_TIMESTAMP_PATTERN = (
    _DUMP_DATETIME_PATTERN + r"(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)\z"
)
# ISO 8601 with optional separators, at hour, minute, second or fractional (point or comma) precision.
_ISO_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})-?([0-9]{2})-?([0-9]{2})[ T]([01][0-9]|2[0-3])"
    r"(?::?([0-5][0-9])(?::?([0-5][0-9])(?:[.,]([0-9]+))?)?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0+)?\z"


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer that fits ``data_type``, allowing a zero fractional part such as ``12.0``."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)


def _try_parse_utc(text: Column) -> Column:
    return to_utc_ntz(text.try_cast("timestamp_ltz"))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset into UTC, truncated to microseconds."""
    normalized = regexp_replace(
        text, _ISO_ZONED_TIMESTAMP_PATTERN, r"$1-$2-$3 $4:$5:$6.$7\0$8"
    )
    return when(
        text.rlike(_ISO_ZONED_TIMESTAMP_PATTERN),
        _try_parse_utc(regexp_replace(normalized, ":(?=[:.])", ":00")),
    )


def parse_dump_timestamp(text: Column) -> Column:
    """Parse a database dump timestamp into UTC, truncated to microseconds. No offset means UTC."""
    naive_timestamp = when(
        text.rlike(_DUMP_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    return naive_timestamp.when(
        text.rlike(_DUMP_ZONED_TIMESTAMP_PATTERN), _try_parse_utc(text)
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` if it is exactly one JSON object; fields of the wrong type become null.

    The input is wrapped in an array, followed by a sentinel object containing the input's hash.
    Truncated input or trailing content prevents the sentinel from parsing as the second element.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        wrapped_json, ArrayType(build_schema(schema, _seal=BIGINT)), strict_options
    )
    validated = transform(
        array(parsed),
        lambda objects: when(get(objects, 1)["_seal"] == sentinel, get(objects, 0)),
    )
    return validated[0]
