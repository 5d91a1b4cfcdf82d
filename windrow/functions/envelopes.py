"""Build and parse the envelopes that wrap rejected messages.

Windrow writes envelopes as valid JSON. Legacy producers used string concatenation and escaped only
double quotes, so their envelopes are parsed by matching markers instead of with a JSON parser.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_json,
    when,
)

from windrow.functions.columns import let

_ERROR_MARKER = ',"error":"'
_ATTEMPTS_MARKER = '","attempts":'


def _text_pattern_before(marker: str) -> str:
    """Build a regex for partially escaped text, which may end in a literal backslash."""
    return rf'(?:[^"]++|(?<=\\)"(?!{marker}))*+'


_VALUE_PATTERN = _text_pattern_before(',"reason":"')
_REASON_PATTERN = _text_pattern_before(',"timestamp":')
_LEGACY_INVALID_PATTERN = (
    rf'^\{{"original_key":"([^"]*+)","original_value":(?:(null)|"({_VALUE_PATTERN})"),'
    rf'"reason":"({_REASON_PATTERN})","timestamp":(-?\d++)\}}\z'
)


def original_key() -> Column:
    """Return ``msg_key`` in envelope format, where a missing key is the string ``null``."""
    return coalesce("msg_key", lit("null"))


def envelope(*extra_cols: Column | str) -> Column:
    """Serialize ``original_key``, ``original_value``, extra columns and ``routed_ms`` to JSON."""
    fields = struct(
        "original_key",
        "original_value",
        *extra_cols,
        col("routed_ms").alias("timestamp"),
    )
    return to_json(fields, {"ignoreNullFields": "false"})


def unescape_quotes(text: Column) -> Column:
    """Replace backslash-escaped double quotes with plain double quotes."""
    return replace(text, lit('\\"'), lit('"'))


def unwrap_legacy_invalid(text: Column) -> Column:
    """Parse a legacy invalid-message envelope into a struct, or null if it is malformed.

    The fields are ``original_key``, ``original_value``, ``reason`` and ``routed_ms``.
    """

    def group(index: int) -> Column:
        return regexp_extract(text, _LEGACY_INVALID_PATTERN, index)

    def build_struct(routed_ms: Column) -> Column:
        fields = struct(
            group(1).alias("original_key"),
            when(group(2) == "", unescape_quotes(group(3))).alias("original_value"),
            unescape_quotes(group(4)).alias("reason"),
            routed_ms.alias("routed_ms"),
        )
        return when(routed_ms.isNotNull(), fields)

    return let(group(5).try_cast("bigint"), build_struct)


def legacy_dead_letter_message(text: Column) -> Column:
    """Extract a dead letter's original message, or an empty string if its markers are missing."""
    return regexp_extract(text, f'(?s),"original_value":(.*){_ERROR_MARKER}', 1)


def legacy_dead_letter_error(text: Column) -> Column:
    """Extract a dead letter's error text, or null if its markers are missing or out of order."""
    tail = substring_index(text, _ERROR_MARKER, -1)
    error = regexp_extract(tail, f"(?s)^(.*){_ATTEMPTS_MARKER}", 1)
    has_markers = text.contains(_ERROR_MARKER) & tail.contains(_ATTEMPTS_MARKER)
    return when(has_markers, unescape_quotes(error))
