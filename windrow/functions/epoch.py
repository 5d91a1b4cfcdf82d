"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from windrow.functions.columns import column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The last second of 2099. Larger values are millisecond timestamps or invalid data.
MAX_EPOCH_SECONDS = 4_102_444_799


def floor_to(value: Column | str, step: int) -> Column:
    """Round the value down to a multiple of ``step``."""
    return column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def is_valid_epoch(seconds: Column | str) -> Column:
    """Check whether epoch seconds are within the supported date range."""
    return column(seconds).between(0, MAX_EPOCH_SECONDS)


def is_valid_nonzero_epoch(seconds: Column | str) -> Column:
    """Check whether epoch seconds are in range and not 0, the missing-timestamp sentinel."""
    return column(seconds).between(1, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def period_start(seconds: Column | str, period_seconds: int) -> Column:
    """Truncate epoch seconds to a timestamp at the start of the UTC minute, hour or day."""
    return timestamp_seconds(floor_to(seconds, period_seconds))


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return when(
        is_valid_epoch(seconds),
        date_from_unix_date(floor_div(seconds, DAY).cast("int")),
    )


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), DAY).cast("int"))
