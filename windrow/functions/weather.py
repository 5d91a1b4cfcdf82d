"""Domain rules shared across jobs: rain detection, unit conversion and the drop-rate formula."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_add, try_subtract

from windrow.functions.columns import column, percent

# Humidity above this percentage counts as rain.
RAIN_HUMIDITY = 70

# Valid sensor ranges, in percent, degrees Fahrenheit and km/h respectively.
SENSOR_RANGES = {"humidity": (0, 100), "temperature": (30, 120), "wind_speed": (0, 150)}


def in_sensor_range(measure: str) -> Column:
    """Check whether a measure is within its valid sensor range (inclusive)."""
    return col(measure).between(*SENSOR_RANGES[measure])


def is_rain(
    humidity: Column | str = "humidity", threshold: int = RAIN_HUMIDITY
) -> Column:
    """Check whether humidity is strictly above the threshold."""
    return column(humidity) > threshold


def raises_alert(threshold: int = RAIN_HUMIDITY) -> Column:
    """Check whether a parsed message triggers a rain alert.

    Invalid messages can also trigger one, as long as their IDs did not overflow.
    """
    has_valid_ids = col("station_id").isNotNull() & col("s_no").isNotNull()
    return is_rain(threshold=threshold) & has_valid_ids


def celsius(fahrenheit: Column | str) -> Column:
    """Convert degrees Fahrenheit to degrees Celsius."""
    return (column(fahrenheit).cast("double") - 32) * 5 / 9


def attempts(min_seq: Column | str, max_seq: Column | str) -> Column:
    """Count the messages in an inclusive sequence number range. Return null on 64-bit overflow."""
    return try_add(try_subtract(max_seq, min_seq), lit(1))


def drop_rate(attempted: Column, received: Column) -> list[Column]:
    """Return the ``attempts``, ``received``, ``dropped`` and ``drop_rate_pct`` columns.

    A sender's sequence number also advances for lost messages, so dropped is attempted minus
    received. Duplicates and restarts can make it negative; it is not clamped, so they stay visible.
    """
    dropped = attempted - received
    return [
        attempted.alias("attempts"),
        received.alias("received"),
        dropped.alias("dropped"),
        percent(dropped, attempted).alias("drop_rate_pct"),
    ]
