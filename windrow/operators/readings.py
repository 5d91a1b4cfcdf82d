"""Base views of the archive shared by the analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from windrow.functions import bitmaps
from windrow.functions.epoch import is_valid_nonzero_epoch
from windrow.operators.sequenced import OrderedRows
from windrow.schemas import READING_FIELDS


def distinct_readings(archive_df: DataFrame) -> DataFrame:
    """Select the seven reading fields and drop duplicate readings."""
    return archive_df.select(*READING_FIELDS).distinct()


def filter_timestamped(readings_df: DataFrame) -> DataFrame:
    """Return the readings with a valid, nonzero timestamp."""
    return readings_df.filter(is_valid_nonzero_epoch("status_timestamp"))


def filter_numbered(readings_df: DataFrame) -> DataFrame:
    """Return the readings with a positive sequence number; 0 means it is missing."""
    return readings_df.filter(col("s_no") >= 1)


def order_by_station(readings_df: DataFrame, order_cols: Sequence[str]) -> OrderedRows:
    """Return each station's distinct combinations of ``order_cols``, ordered by those columns."""
    projected_df = readings_df.select("station_id", *order_cols)
    return OrderedRows.of(
        projected_df.distinct(), ["station_id"], order_cols, spread_like=projected_df
    )


def build_sequence_bitmaps(readings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Encode each station's sequence numbers as bitmap words, with ``extra_aggs`` per word."""
    return readings_df.groupBy("station_id", bitmaps.word("s_no").alias("word")).agg(
        bitmaps.bits("s_no").alias("bits"),
        F.min("s_no").alias("least"),
        F.max("s_no").alias("greatest"),
        *extra_aggs,
    )


def get_station_ids(stations_df: DataFrame, source_kind: str) -> DataFrame:
    """Return the IDs of the configured stations of one kind, ``sensor`` or ``feed``."""
    return stations_df.filter(col("source_kind") == source_kind).select("station_id")
