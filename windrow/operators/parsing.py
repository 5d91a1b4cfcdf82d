"""Validate JSON messages and flatten them into typed readings, in batch or streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from windrow.functions.messages import irregular_reading, standard_fields


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse
    each message again. Filters on a generator's output are not pushed down.
    """
    return df.withColumn("_fields", struct_col).select(
        *df.columns, inline(array("_fields"))
    )


def parse_messages(records_df: DataFrame, message_col: str = "msg_value") -> DataFrame:
    """Parse a message column into the seven reading fields and a ``reason`` that is null if valid.

    A message is valid if it starts with a strict JSON object that has the keys ``station_id``
    and ``s_no`` and no number that overflows its field. Duplicate keys resolve to the last value.
    Numbers and numeric strings are truncated toward zero, true is 1, and any other or missing
    value is 0. Fields are also populated for invalid messages, with null on overflow.

    Only the few irregular messages go through the JSON parser. For standard messages, only the
    fields used downstream are extracted.
    """
    parsed = col("_irregular")
    fields = (
        when(parsed.isNull(), extracted).otherwise(parsed[name]).alias(name)
        for name, extracted in standard_fields(message_col).items()
    )
    return with_struct_fields(
        records_df, struct(irregular_reading(message_col).alias("_irregular"))
    ).select(*records_df.columns, *fields, parsed["reason"].alias("reason"))


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed_df.filter(col("reason").isNull()).drop("reason")


def filter_invalid(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that failed validation, with their rejection reason."""
    return parsed_df.filter(col("reason").isNotNull())


def parse_valid_messages(records_df: DataFrame) -> DataFrame:
    """Parse messages and return the valid records with their reading fields."""
    return filter_valid(parse_messages(records_df))
