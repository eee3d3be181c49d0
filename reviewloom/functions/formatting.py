"""Formatting for timestamps and byte sizes, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat_ws,
    lit,
    substring_index,
    timestamp_add,
    unix_micros,
)

SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def _to_utc_timestamp(timestamp: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp(timestamp).cast("date")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. `2024-03-09 17:05:00`, truncating fractional seconds."""
    return substring_index(_to_utc_timestamp(timestamp).cast("string"), ".", 1)


def size_text(size_bytes: Column) -> Column:
    """Format a byte count, e.g. `1.12 KB`, rounding half to even at two decimal places."""
    exponent = sum(
        (size_bytes >= 1024**i).cast("int") for i in range(1, len(SIZE_UNITS))
    )
    unit_bytes = F.pow(lit(1024), exponent).cast("decimal(18,0)")
    scaled_size = bround(size_bytes.cast("decimal(19,0)") / unit_bytes, 2)
    return concat_ws(" ", scaled_size.cast("string"), lit(list(SIZE_UNITS))[exponent])


def format_or_dash(value: Column) -> Column:
    """Cast the value to a string, or return `-` if it is null."""
    return coalesce(value.cast("string"), lit("-"))
