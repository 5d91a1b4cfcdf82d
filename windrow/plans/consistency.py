"""Reconcile the archive, index and state stores to find missing, duplicate or stale records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from windrow.functions import strict_json
from windrow.functions.columns import let
from windrow.functions.epoch import is_valid_nonzero_epoch
from windrow.functions.messages import station_key
from windrow.operators.readings import filter_timestamped
from windrow.schemas import READING_KEY
from windrow.sources.tables import read_table
from windrow.stores.archive import reading_date
from windrow.stores.state import get_latest_entries


def reconcile(archive_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Count matched, archive-only, index-only and duplicate readings per station and date.

    The archive stores missing numbers as 0, so nulls in the index are treated as 0.
    """
    archive_count = col("archived")
    index_count = col("indexed")
    return (
        archive_df.select(*READING_KEY, lit(True).alias("is_archived"))
        .union(documents_df.select(*READING_KEY, lit(False)).fillna(0))
        .groupBy(*READING_KEY)
        .agg(
            count_if("is_archived").alias("archived"),
            count_if(~col("is_archived")).alias("indexed"),
        )
        .groupBy("station_id", reading_date())
        .agg(
            count_if((archive_count > 0) & (index_count > 0)).alias("in_both"),
            count_if(index_count == 0).alias("archive_only"),
            count_if(archive_count == 0).alias("index_only"),
            F.sum(greatest(archive_count - 1, lit(0))).alias("archive_extra"),
            F.sum(greatest(index_count - 1, lit(0))).alias("index_extra"),
        )
    )


def audit_state(state_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Compare each key's latest state timestamp with the station's latest archived timestamp."""
    parsed_ts = let(
        strict_json.whole_object(col("entry_value")),
        lambda message: strict_json.as_integer(
            strict_json.member(message, "status_timestamp")
        ),
    )
    state_ts_df = state_df.select(
        "entry_key",
        let(parsed_ts, lambda ts: when(is_valid_nonzero_epoch(ts), ts)).alias(
            "state_timestamp"
        ),
        lit(True).alias("has_state"),
    )
    archive_ts_df = (
        filter_timestamped(archive_df)
        .groupBy("station_id")
        .agg(F.max("status_timestamp").alias("archive_timestamp"))
        .withColumn("entry_key", station_key())
    )
    state_ts = col("state_timestamp")
    archive_ts = col("archive_timestamp")
    verdict = (
        when(col("has_state").isNull(), "no_state")
        .when(state_ts.isNull(), "unreadable")
        .when(archive_ts.isNull(), "no_archive")
        .when(state_ts < archive_ts, "behind")
        .when(state_ts > archive_ts, "ahead")
        .otherwise("equal")
    )
    return state_ts_df.join(archive_ts_df, "entry_key", "full").select(
        "entry_key", state_ts, archive_ts, verdict.alias("verdict")
    )


def profile_flushes(archive_df: DataFrame) -> DataFrame:
    """Summarize each flush's file count and rows per file, given one file per station and date."""
    return (
        archive_df.groupBy("batch_id", "station_id", reading_date())
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("readings"),
            count("*").alias("files"),
            F.min("count").alias("smallest_file"),
            F.max("count").alias("largest_file"),
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
        )
    )


def archive_index_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that are missing or duplicated in the archive or the search index."""
    archive_df = read_table(spark, folder, "archive_readings")
    return reconcile(archive_df, read_table(spark, folder, "index_documents"))


def state_archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations whose latest state is older or newer than their latest archived reading."""
    state_df = get_latest_entries(read_table(spark, folder, "state_entries"))
    return audit_state(state_df, read_table(spark, folder, "archive_readings"))


def archive_flush_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report file fragmentation per archive flush to show when compaction is needed."""
    return profile_flushes(read_table(spark, folder, "archive_readings"))
