"""Test rows for key membership in a large set, avoiding a shuffle where possible."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, shiftright, when

from windrow.functions import bitmaps
from windrow.operators.skew import LookupTable
from windrow.workspace import Materializer

_BLOCK_SHIFT = 3
_BLOCK_WORDS = 1 << _BLOCK_SHIFT


@dataclass(frozen=True)
class KeySet:
    """An exact set of keys whose last column is an integer, such as an offset or a row number.

    Each row stores a bitmap of 512 consecutive integers, so the set takes at most 0.2 bytes per
    integer in the ranges it covers, regardless of how many are members. A key that contains a
    null is never a member.
    """

    keys: Sequence[str]
    blocks: LookupTable

    @classmethod
    def of(cls, members_df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a set from the key columns of a DataFrame. Duplicate keys are allowed."""
        *prefix_cols, int_col = keys
        word_values = (
            when(_word_index_in_block(int_col) == i, col(int_col))
            for i in range(_BLOCK_WORDS)
        )
        words = array(*map(bitmaps.bits, word_values)).alias("_words")
        return cls(
            keys,
            LookupTable.of(
                members_df.groupBy(*prefix_cols, _block(int_col)).agg(words)
            ),
        )

    def mark(
        self, df: DataFrame, flag_col: str, materializer: Materializer | None = None
    ) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set.

        The input is shuffled only if the set is too large to broadcast. In that case the result
        is passed to ``materializer``, if given, so downstream consumers do not repeat the shuffle.
        """
        *prefix_cols, int_col = self.keys
        joined_df = self.blocks.join(
            df.select("*", _block(int_col)), [*prefix_cols, "_block"], "left"
        )
        is_member = bitmaps.holds(
            col("_words")[_word_index_in_block(int_col)], int_col
        ).eqNullSafe(True)
        flagged_df = joined_df.select(*df.columns, is_member.alias(flag_col))
        return (
            flagged_df
            if materializer is None or self.blocks.is_small
            else materializer(flagged_df)
        )

    def split(
        self, df: DataFrame, materializer: Materializer | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows into ``(matched, unmatched)`` by key membership."""
        flagged_df = self.mark(df, "_is_member", materializer)
        is_member = col("_is_member")
        matched_df = flagged_df.filter(is_member)
        unmatched_df = flagged_df.filter(~is_member)
        return matched_df.drop("_is_member"), unmatched_df.drop("_is_member")


def _block(int_col: str) -> Column:
    return shiftright(bitmaps.word(int_col), _BLOCK_SHIFT).alias("_block")


def _word_index_in_block(int_col: str) -> Column:
    return bitmaps.word(int_col).bitwiseAND(_BLOCK_WORDS - 1).cast("int")
