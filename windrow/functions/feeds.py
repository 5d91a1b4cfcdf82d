"""Parse external weather API responses, whose ``current`` object contains the measures."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from windrow.functions import strict_json
from windrow.functions.columns import let

HTTP_OK = 200

# API field names for humidity (percent), temperature (Celsius) and wind speed (km/h).
_HUMIDITY = "relative_humidity_2m"
_TEMPERATURE = "temperature_2m"
_WIND_SPEED = "wind_speed_10m"


def _current_conditions(root: Column) -> Column:
    return strict_json.as_object(strict_json.member(root, "current"))


def _when_http_ok(value: Column) -> Column:
    return when(col("http_status") == HTTP_OK, value)


@cache
def reported_weather() -> Column:
    """Return a struct of ``humidity``, ``temperature_c`` and ``wind_speed`` exactly as reported.

    A field is null unless the poll succeeded, the entire response body is strict JSON, and the
    value is a JSON number.
    """

    def extract_measures(current: Column) -> Column:
        return struct(
            strict_json.as_number(strict_json.member(current, _HUMIDITY)).alias(
                "humidity"
            ),
            strict_json.as_number(strict_json.member(current, _TEMPERATURE)).alias(
                "temperature_c"
            ),
            strict_json.as_number(strict_json.member(current, _WIND_SPEED)).alias(
                "wind_speed"
            ),
        )

    root = strict_json.whole_object(col("response_body"))
    return _when_http_ok(let(let(root, _current_conditions), extract_measures))


@cache
def publishable_weather() -> Column:
    """Return a struct of the three integer measures to publish for a poll.

    Parsing is lenient: any successful poll whose body is blank or starts with JSON is accepted,
    and missing values default to 0. Humidity is truncated; the others are rounded, with ties
    toward positive infinity. A field is null if the poll failed or the value overflows 32 bits.
    """

    def coerce_measures(current: Column) -> Column:
        humidity = strict_json.coerce_longs(strict_json.member(current, _HUMIDITY))[0]
        return struct(
            humidity.try_cast("int").alias("humidity"),
            _round_half_up(strict_json.member(current, _TEMPERATURE)).alias(
                "temperature"
            ),
            _round_half_up(strict_json.member(current, _WIND_SPEED)).alias(
                "wind_speed"
            ),
        )

    body = col("response_body")
    has_no_object = strict_json.is_blank(body) | strict_json.starts_with_non_object(
        body
    )
    return _when_http_ok(
        let(
            strict_json.leading_object(body),
            lambda root: when(
                root.isNotNull() | has_no_object,
                let(_current_conditions(root), coerce_measures),
            ),
        )
    )


def _round_half_up(value: Column) -> Column:
    def round_to_int(number: Column) -> Column:
        rounded = floor(number) + (number - floor(number) >= 0.5).cast("bigint")
        return when(F.abs(number) < 2.0**32, rounded).try_cast("int")

    return let(strict_json.coerce_double(value), round_to_int)
