"""Queries on the latest-state store, computed from its write log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    octet_length,
    size,
    sort_array,
)

from windrow.functions.epoch import MAX_EPOCH_SECONDS, epoch_to_date, floor_div
from windrow.functions.messages import station_key
from windrow.operators.ranking import last_per_key
from windrow.sources.tables import read_table
from windrow.stores.state import LOG_ORDER, get_latest_entries
from windrow.workspace import materialize


def look_up_stations(stations: DataFrame, state: DataFrame) -> DataFrame:
    """Look up each station's latest value in ``state`` by exact key, keeping unmatched stations."""
    return (
        stations.select("station_id", station_key().alias("entry_key"))
        .join(state, "entry_key", "left")
        .withColumn("is_found", col("written_ms").isNotNull())
        .select("station_id", "is_found", "entry_value", "written_ms")
    )


def summarize_log_health(log: DataFrame) -> DataFrame:
    """Return one row with the key count, entry count, live bytes and stale bytes."""
    entry_bytes = octet_length("entry_key").cast("bigint") + octet_length("entry_value")
    per_key = last_per_key(
        log.select("entry_key", *LOG_ORDER, entry_bytes.alias("size")),
        ["entry_key"],
        LOG_ORDER,
        count("*").alias("entries"),
        F.sum("size").alias("written"),
    )
    return per_key.agg(
        lit("ok").alias("status"),
        count("*").alias("key_count"),
        F.sum("entries").alias("entry_count"),
        F.sum("size").alias("live_bytes"),
        F.sum(col("written") - col("size")).alias("stale_bytes"),
    ).fillna(0)


def build_daily_snapshots(log: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of the store for each date with at least one write.

    Each key's last entry of a date is forward-filled over the calendar until its next write,
    so the cost is proportional to the output size. The calendar has fewer than 48,000 dates.
    """
    entries = log.filter(
        col("written_ms").between(0, 1000 * MAX_EPOCH_SECONDS + 999)
    ).withColumn("date", epoch_to_date(floor_div("written_ms", 1000)))
    daily_latest = materialize(last_per_key(entries, ["entry_key", "date"], LOG_ORDER))
    calendar = daily_latest.agg(sort_array(collect_set("date"))).scalar()
    next_start = lead("start").over(Window.partitionBy("entry_key").orderBy("start"))
    return (
        daily_latest.withColumn(
            "start", array_position(calendar, col("date")).cast("int")
        )
        .withColumn("length", next_start - col("start"))
        .withColumn(
            "dates", F.slice(calendar, "start", coalesce("length", size(calendar)))
        )
        .select(
            explode("dates").alias("snapshot_date"),
            "entry_key",
            "entry_value",
            "written_ms",
        )
    )


def state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored message for each configured station."""
    state = get_latest_entries(read_table(spark, folder, "state_entries"))
    return look_up_stations(read_table(spark, folder, "stations"), state)


def state_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size of the latest-state store and how much of its log is stale."""
    return summarize_log_health(read_table(spark, folder, "state_entries"))


def state_daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return end-of-day snapshots of the latest-state store."""
    return build_daily_snapshots(read_table(spark, folder, "state_entries"))
