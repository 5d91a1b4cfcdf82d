"""Dashboard panels over the search index. Duplicate readings are counted, matching the UI."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    struct,
    when,
)

from windrow.functions.columns import percent
from windrow.functions.epoch import HOUR, is_valid_nonzero_epoch, period_start
from windrow.functions.weather import attempts, drop_rate
from windrow.operators.ranking import top_with_other
from windrow.schemas import MEASURES
from windrow.sources.tables import read_table
from windrow.stores.index import flatten_documents


def compute_battery_shares(documents_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Compute counts and percentages for the most frequent battery statuses, plus Other."""
    counts_df = (
        documents_df.dropna(subset="battery_status").groupBy("battery_status").count()
    )
    buckets_df = top_with_other(
        counts_df,
        "battery_status",
        top_n,
        [F.sum("count").alias("documents")],
        most="count",
    )
    chart_slice = struct(
        col("bucket").alias("battery_status"),
        col("place").isNull().alias("is_other"),
        "documents",
    )
    # There are at most top_n + 1 slices, so it is safe to collect them in one row with the total.
    return (
        buckets_df.agg(
            collect_list(chart_slice).alias("slices"), F.sum("documents").alias("all")
        )
        .select(inline("slices"), "all")
        .withColumn("share_pct", percent("documents", "all"))
        .drop("all")
    )


def build_drop_rate_panel(documents_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute drop rates for the stations with the smallest IDs, grouping the rest as Other."""
    station_stats_df = (
        documents_df.dropna(subset="station_id")
        .groupBy("station_id")
        .agg(
            F.min("s_no").alias("least"),
            F.max("s_no").alias("greatest"),
            count("*").alias("n"),
        )
    )
    rate_aggs = drop_rate(attempts(F.min("least"), F.max("greatest")), F.sum("n"))
    return top_with_other(station_stats_df, "station_id", top_n, rate_aggs).drop(
        "place"
    )


def rank_low_battery_stations(documents_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the stations with the most low-battery reports, grouping the rest as Other."""
    station_stats_df = (
        documents_df.dropna(subset="station_id")
        .groupBy("station_id")
        .agg(
            count("*").alias("n"), count_if(col("battery_status") == "low").alias("low")
        )
    )
    bucket_aggs = [
        count("*").alias("station_count"),
        F.sum("n").alias("documents"),
        F.sum("low").alias("low_documents"),
        percent(F.sum("low"), F.sum("n")).alias("low_pct"),
    ]
    return top_with_other(
        station_stats_df, "station_id", top_n, bucket_aggs, most="low"
    )


def count_documents_per_hour(documents_df: DataFrame) -> DataFrame:
    """Count documents and distinct stations per hour.

    Also counts documents with a null ``timestamp_dt``, which a filter on that field would exclude.
    """
    hour = when(
        is_valid_nonzero_epoch("status_timestamp"),
        period_start("status_timestamp", HOUR),
    )
    return documents_df.groupBy(hour.alias("hour_start")).agg(
        count("*").alias("documents"),
        count_if(col("timestamp_dt").isNull()).alias("without_time_field"),
        count_distinct("station_id").alias("station_count"),
    )


def filter_station_documents(
    documents_df: DataFrame, station_id: int, start: datetime, end: datetime
) -> DataFrame:
    """Return a station's documents of either schema in ``[start, end)``, at second precision."""
    status_ts = col("status_timestamp")
    in_range = (status_ts >= int(start.timestamp())) & (
        status_ts < int(end.timestamp())
    )
    filtered_df = documents_df.filter((col("station_id") == station_id) & in_range)
    return flatten_documents(filtered_df).select(
        "doc_id",
        "s_no",
        "battery_status",
        col("timestamp_dt").alias("event_time"),
        *MEASURES
    )


def battery_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each battery status in the index: the top five plus Other."""
    return compute_battery_shares(read_table(spark, folder, "index_documents"))


def drop_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Report attempted, received and dropped messages for the first ten stations plus Other."""
    return build_drop_rate_panel(read_table(spark, folder, "index_documents"))


def worst_battery_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ten stations with the most low-battery readings, plus Other."""
    return rank_low_battery_stations(read_table(spark, folder, "index_documents"))


def document_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of indexed documents per hour."""
    return count_documents_per_hour(read_table(spark, folder, "index_documents"))


def station_time_range(
    spark: SparkSession,
    folder: str,
    station_id: int = 1,
    start: datetime = datetime(2025, 3, 26, 6, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 30, tzinfo=UTC),
) -> DataFrame:
    """Inspect one station's documents over a time range."""
    return filter_station_documents(
        read_table(spark, folder, "index_documents"), station_id, start, end
    )
