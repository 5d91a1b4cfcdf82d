"""Strict, type-preserving JSON parsing built on ``from_json``.

Parsing an object as ``map<string,string>`` tolerates mixed types and duplicate keys, but cannot
distinguish ``true`` from ``"true"``, or an object from a string containing one. Every string is
therefore prefixed with a tag before parsing. In this module an *object* is such a map and a *value*
is one of its members: tagged text for a string, null for JSON null, and JSON text otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)

from windrow.functions.columns import let

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)("?)'
_STRING_TAG = "'"
_OBJECT_SCHEMA = "map<string,string>"
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = r"[ \t\r\n]"
_SCALAR_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|(?:true|false|null)(?!\w)"
    rf"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?:{_WHITESPACE}|\z)"
)
_DECIMAL_PATTERN = (
    rf"^{_STRING_TAG}? *+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?) *+\z"
)
# Match a decimal member value that exceeds double precision, and all text preceding it.
_LONG_FRACTION_PATTERN = (
    rf"(?=[-\d.]{{17}})-?(?:0|[1-9]\d*+)\.\d++(?={_WHITESPACE}*+[,}}])"
)
_UP_TO_LONG_FRACTION_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!{_WHITESPACE}*+{_LONG_FRACTION_PATTERN}))*+:{_WHITESPACE}*+)'
    rf"({_LONG_FRACTION_PATTERN})"
)
# Matches the parser's output for a number that overflows a double.
_DOUBLE_OVERFLOW_PATTERN = '^"?-?Infinity'


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1$2')


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(rf"^{_WHITESPACE}*+\z")


def leading_object(text: Column) -> Column:
    """Parse the leading JSON object, ignoring trailing content. Return null if there is none."""
    # Quote long decimals to preserve precision. They are untagged, so they still count as numbers.
    quoted = regexp_replace(_tag_strings(text), _UP_TO_LONG_FRACTION_PATTERN, '$1"$2"')
    return from_json(quoted, _OBJECT_SCHEMA, _STRICT_OPTIONS)


def whole_object(text: Column) -> Column:
    """Parse the entire text as a single JSON object, or return null.

    The text is parsed as the first member of a wrapper object. The wrapper ends with an untagged
    sentinel key, which no input can forge and which is only reached without trailing content.
    """
    wrapped = concat(lit('{"body":'), _tag_strings(text), lit(',"end":0}'))
    return let(
        from_json(wrapped, _OBJECT_SCHEMA, _STRICT_OPTIONS),
        lambda wrapper: when(
            map_keys(wrapper) == lit(["body", "end"]), as_object(wrapper["body"])
        ),
    )


def starts_with_non_object(text: Column) -> Column:
    """Check whether the text starts with a strict JSON array, string, number, boolean or null."""
    return when(
        text.rlike(rf"^{_WHITESPACE}*+\["),
        from_json(text, "array<string>", _STRICT_OPTIONS).isNotNull(),
    ).otherwise(text.rlike(f"^{_WHITESPACE}*+(?:{_SCALAR_PATTERN})"))


def has_member(obj: Column, key: str) -> Column:
    """Check whether the object contains the key, even if its value is null."""
    return map_contains_key(obj, _STRING_TAG + key)


def member(obj: Column, key: str) -> Column:
    """Return a key's value, or null if absent. For duplicate keys, return the last value."""
    return _last_value(obj, lit(_STRING_TAG + key))


def members(obj: Column) -> Column:
    """Return an array of structs with the ``name`` and last ``value`` of each distinct key."""
    return transform(
        array_distinct(map_keys(obj)),
        lambda key: struct(
            _untag(key).alias("name"), _last_value(obj, key).alias("value")
        ),
    )


def _last_value(obj: Column, key: Column) -> Column:
    position_from_end = array_position(reverse(map_keys(obj)), key).cast("int")
    return get(map_values(obj), size(obj) - position_from_end)


def _untag(value: Column) -> Column:
    return substr(value, lit(len(_STRING_TAG) + 1))


def type_of(value: Column) -> Column:
    """Return the value's JSON type: null, string, object, array, boolean or number."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_object(value: Column) -> Column:
    """Parse the value as an object, or return null for any other type."""
    return from_json(
        when(value.startswith("{"), value), _OBJECT_SCHEMA, _STRICT_OPTIONS
    )


def as_text(value: Column) -> Column:
    """Convert a scalar to a string. JSON null becomes ``null``; arrays and objects become empty."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), _untag(value))
        .when(value.startswith("{") | value.startswith("["), "")
        .otherwise(value)
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number to double, or return null for any other type."""
    return btrim(value, lit('"')).try_cast("double")


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Return null on overflow or for non-integers, even ``1.0``."""
    return when(value.rlike(r"^-?\d++\z"), value.try_cast("bigint"))


def _decimal_text(value: Column) -> Column:
    """Return the decimal text of a number or numeric string, 1 for true, and 0 otherwise."""
    return (
        when(value.rlike(_DECIMAL_PATTERN), regexp_extract(value, _DECIMAL_PATTERN, 1))
        .when(value == "true", "1")
        .when(value.rlike(_DOUBLE_OVERFLOW_PATTERN), "1e999")
        .otherwise("0")
    )


def coerce_double(value: Column) -> Column:
    """Coerce to double: numbers and numeric strings are cast, true is 1, anything else is 0."""
    return _decimal_text(value).cast("double")


def coerce_longs(*values: Column) -> Column:
    """Coerce values to a bigint array, truncating toward zero. Values that overflow become null.

    The rules of :func:`coerce_double` apply, but values without an exponent keep full precision.
    """
    return transform(
        array(*values),
        lambda value: coalesce(
            as_integer(value), let(_decimal_text(value), truncate_decimal)
        ),
    )


def truncate_decimal(decimal: Column) -> Column:
    """Convert a decimal string to bigint, truncating toward zero. Return null on overflow."""
    double_value = decimal.cast("double")
    integer_part = regexp_replace(decimal, r"^(?<sign>[+-]?)(\d*).*", "${sign}0$2")
    return when(
        decimal.rlike("[eE]"),
        when(double_value < 2.0**63, double_value.try_cast("bigint")),
    ).otherwise(integer_part.try_cast("bigint"))
