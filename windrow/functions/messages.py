"""Lenient parsing and exact serialization of station JSON messages."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)

from windrow.functions import strict_json
from windrow.functions.columns import let
from windrow.schemas import MEASURES, READING_FIELDS, READING_KEY

# Rejection reasons. Quarantine consumers depend on these strings.
PARSE_ERROR = "JSON parse error"
MISSING_FIELDS = "Missing required fields: station_id or s_no"
OUT_OF_RANGE = "Value out of range"

NUMBER_TYPES = dict.fromkeys(READING_KEY, "bigint") | dict.fromkeys(MEASURES, "int")

# The standard layout sent by healthy stations, with digit counts limited to rule out overflow.
_LONG_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
_INT_PATTERN = r"-?(?:0|[1-9]\d{0,8})"
_STANDARD_LAYOUT_PATTERN = (
    rf'^\{{"station_id":{_LONG_PATTERN},"s_no":{_LONG_PATTERN},"battery_status":"[\w/ ]*+",'
    rf'"status_timestamp":{_LONG_PATTERN},'
    rf'"weather":\{{"humidity":{_INT_PATTERN},"temperature":{_INT_PATTERN},"wind_speed":{_INT_PATTERN}\}}\}}\z'
)
# Matches the start of a parsed battery status that may have been missing or not a JSON string.
_NON_STRING_PATTERN = r"^(?:[^A-Za-z]|null|true|false|Infinity|\z)"


def station_key() -> Column:
    """Return ``station_id`` as the string key used for topics and state."""
    return col("station_id").cast("string")


def serialize_reading() -> Column:
    """Serialize the seven reading fields to a JSON message, omitting null fields."""
    header_fields = [name for name in READING_FIELDS if name not in MEASURES]
    message = struct(*header_fields, struct(*MEASURES).alias("weather"))
    return to_json(message, {"ignoreNullFields": "true"})


def has_standard_layout(text: Column) -> Column:
    """Check whether a message has exactly the standard keys, order and types, and no whitespace."""
    return text.rlike(_STANDARD_LAYOUT_PATTERN)


@cache
def standard_fields(column_name: str) -> dict[str, Column]:
    """Extract the seven reading fields of a standard-layout message by splitting on delimiters."""
    text = col(column_name)
    split_at = substring_index
    tokens = {
        "station_id": split_at(split_at(text, ",", 1), ":", -1),
        "s_no": split_at(split_at(text, ",", 2), ":", -1),
        "battery_status": split_at(split_at(text, '"', 8), '"', -1),
        "status_timestamp": split_at(split_at(text, ",", 4), ":", -1),
        "humidity": split_at(split_at(text, ":", -3), ",", 1),
        "temperature": split_at(split_at(text, ":", -2), ",", 1),
        "wind_speed": split_at(split_at(text, ":", -1), "}", 1),
    }
    return {
        name: tokens[name].try_cast(NUMBER_TYPES.get(name, "string")) for name in tokens
    }


@cache
def irregular_reading(column_name: str) -> Column:
    """Parse a non-standard message into a struct of the seven fields and a rejection ``reason``.

    The struct is null for standard-layout messages.
    """
    text = col(column_name)
    return when(has_standard_layout(text), None).otherwise(_parse_reading(text))


def may_have_missing_field() -> Column:
    """Check whether any parsed value could be a default substituted for a missing field."""
    is_zero = (coalesce(name, lit(0)) == 0 for name in NUMBER_TYPES)
    return greatest(
        *is_zero, coalesce("battery_status", lit("")).rlike(_NON_STRING_PATTERN)
    )


@cache
def unsent_fields(column_name: str) -> Column:
    """Return a struct of flags marking which reading fields are missing from a valid message.

    A field is missing if it is absent, JSON null, or a non-string battery status. The struct is
    null for standard-layout messages.
    """

    def build_flags(root: Column, weather: Column) -> Column:
        values = {
            name: strict_json.member(weather if name in MEASURES else root, name)
            for name in READING_FIELDS
        }
        is_missing = {name: value.isNull() for name, value in values.items()}
        is_missing["battery_status"] = (
            strict_json.type_of(values["battery_status"]) != "string"
        )
        return struct(*(flag.alias(name) for name, flag in is_missing.items()))

    def flag_missing(root: Column) -> Column:
        weather = strict_json.as_object(strict_json.member(root, "weather"))
        return let(weather, lambda weather: build_flags(root, weather))

    text = col(column_name)
    return when(
        ~has_standard_layout(text), let(strict_json.leading_object(text), flag_missing)
    )


def _parse_reading(text: Column) -> Column:
    def extract_numbers(root: Column) -> Column:
        return let(
            strict_json.as_object(strict_json.member(root, "weather")),
            lambda weather: strict_json.coerce_longs(
                *(strict_json.member(root, name) for name in READING_KEY),
                *(strict_json.member(weather, name) for name in MEASURES),
            ),
        )

    return let(
        strict_json.leading_object(text),
        lambda root: let(
            extract_numbers(root), lambda numbers: _validate(text, root, numbers)
        ),
    )


def _validate(text: Column, root: Column, numbers: Column) -> Column:
    fields = {
        name: numbers[i].try_cast(data_type)
        for i, (name, data_type) in enumerate(NUMBER_TYPES.items())
    }
    has_overflow = greatest(*(number.isNull() for number in fields.values()))
    fields["battery_status"] = when(
        strict_json.has_member(root, "battery_status"),
        strict_json.as_text(strict_json.member(root, "battery_status")),
    ).otherwise("")
    has_ids = strict_json.has_member(root, "station_id") & strict_json.has_member(
        root, "s_no"
    )
    is_parseable = (
        root.isNotNull()
        | strict_json.is_blank(text)
        | strict_json.starts_with_non_object(text)
    )
    reason = (
        when(has_ids, when(has_overflow, OUT_OF_RANGE))
        .when(is_parseable, MISSING_FIELDS)
        .otherwise(PARSE_ERROR)
    )
    return struct(
        *(fields[name].alias(name) for name in READING_FIELDS), reason.alias("reason")
    )
