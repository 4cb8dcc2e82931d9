"""Helpers for record headers, which hold metadata separately from the payload."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, timestamp_micros, try_element_at

HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"

# The stable record ID set by the publisher, and the event time as a decimal string of epoch microseconds.
RECORD_ID_HEADER = "record-id"
RECORD_TIME_HEADER = "record-time"


def get_header(name: str) -> Column:
    """Return the binary value of the last header with exactly this name, or null if there is none."""
    matching_headers = F.filter("headers", lambda header: header["header_key"] == name)
    return try_element_at(matching_headers, lit(-1))["header_value"]


def get_int_header(name: str) -> Column:
    """Parse a header as a decimal integer, returning null if it is missing or invalid."""
    return get_header(name).cast("string").try_cast("long")


def get_record_time() -> Column:
    """Return the event time set by the publisher."""
    return timestamp_micros(get_int_header(RECORD_TIME_HEADER))


def make_headers(values: Mapping[str, Column]) -> Column:
    """Build a headers array, casting each value to string and then to binary."""
    headers = [
        struct(
            lit(name).alias("header_key"),
            value.cast("string").cast("binary").alias("header_value"),
        )
        for name, value in values.items()
    ]
    return array(*headers) if headers else array().cast(HEADERS_TYPE)
