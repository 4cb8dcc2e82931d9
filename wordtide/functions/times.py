"""Exact timestamp arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
EPOCH = "1970-01-01"


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def window_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned window containing ``timestamp``; negative before 1970."""
    return floor_divide(unix_micros(timestamp), window_seconds * MICROS_PER_SECOND)


def window_start_from_index(index: Column, window_seconds: int) -> Column:
    """Return the start timestamp of the window with the given index."""
    return timestamp_seconds(index * window_seconds)


def window_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``."""
    return window_start_from_index(
        window_index(timestamp, window_seconds), window_seconds
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    elapsed = (timestamp_ntz - lit(EPOCH).cast("timestamp_ntz")).cast("decimal(20,6)")
    return timestamp_seconds(elapsed)


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    seconds = unix_micros(timestamp).cast("decimal(20,0)") / MICROS_PER_SECOND
    elapsed = seconds.cast("decimal(20,6)").cast("interval second")
    return lit(EPOCH).cast("timestamp_ntz") + elapsed


def format_utc_hour(timestamp: Column) -> Column:
    """Format the UTC date and hour as a path-safe string, e.g. ``2024-02-29T23``."""
    return regexp_replace(
        timestamp_to_ntz(timestamp).cast("string"), r" (\d\d):.*", "T$1"
    )
