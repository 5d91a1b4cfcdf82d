"""Integer sets stored as bitmaps, with one 64-bit word per row.

Sequence numbers and log offsets are dense. Grouping them by :func:`word` and aggregating with
:func:`bits` deduplicates before the shuffle and packs up to 64 values into one row, so exact
distinct counts and set differences cost a fraction of a ``distinct``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
    when,
)

from windrow.functions.columns import column

_SHIFT = 6
_LAST_BIT = 63


def word(number: Column | str) -> Column:
    """Return the index of the bitmap word that contains the number."""
    return shiftright(number, _SHIFT)


def _bit_position(number: Column | str) -> Column:
    return column(number).bitwiseAND(_LAST_BIT).cast("int")


def _shift_bits(function_name: str, bit_pattern: int, num_bits: Column) -> Column:
    return call_function(function_name, lit(bit_pattern).cast("bigint"), num_bits)


def bits(number: Column | str) -> Column:
    """Aggregate numbers with the same word index into a bitmap, ignoring nulls."""
    return coalesce(bit_or(_shift_bits("shiftleft", 1, _bit_position(number))), lit(0))


def holds(bitmap: Column, number: Column | str) -> Column:
    """Check whether the number's bit is set. The number must fall within this word."""
    return getbit(bitmap, _bit_position(number)) == 1


def cardinality(bitmap: Column | str) -> Column:
    """Aggregate distinct words into their total count of set bits."""
    return F.sum(bit_count(bitmap))


def count_at_least(bitmap: Column, number: Column | str) -> Column:
    """Count a word's values that are at least ``number``, which must fall within that word."""
    return bit_count(
        bitmap.bitwiseAND(_shift_bits("shiftleft", -1, _bit_position(number)))
    )


def numbers(index: Column, bitmap: Column) -> Column:
    """Decode a bitmap word into an ascending array of integers."""
    set_positions = F.filter(
        sequence(lit(0), lit(_LAST_BIT)), lambda pos: getbit(bitmap, pos) == 1
    )
    return transform(set_positions, lambda pos: shiftleft(index, _SHIFT) + pos)


def range_mask(index: Column, low: Column, high: Column) -> Column:
    """Return a word's bitmask for the inclusive range from ``low`` to ``high``."""
    lower_mask = when(
        index == word(low), _shift_bits("shiftleft", -1, _bit_position(low))
    )
    upper_mask = when(
        index == word(high),
        _shift_bits("shiftrightunsigned", -1, _LAST_BIT - _bit_position(high)),
    )
    mask = lower_mask.otherwise(-1).bitwiseAND(upper_mask.otherwise(-1))
    return when(index.between(word(low), word(high)), mask).otherwise(0)
