"""Monitor each sender's sessions and message rate. Messages are counted without being parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    unix_seconds,
)

from windrow.functions import bitmaps
from windrow.functions.epoch import HOUR, MINUTE, floor_div, period_start
from windrow.functions.messages import station_key
from windrow.operators.sessions import sessionize
from windrow.operators.skew import lookup_join
from windrow.schemas import ARRIVAL_ORDER
from windrow.sources.tables import read_table, stream_table
from windrow.stores.table import MergeOnReadTable
from windrow.streaming.runner import StreamRunner
from windrow.workspace import materialize, new_job_folder

SESSION_GAP_S = MINUTE

# The key includes the arrival hour so that a batch reads only the bitmaps in its time range.
_OFFSET_BITMAP_KEY = ["hour", "partition_id", "word"]


def _activity_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    ]


class SenderActivity:
    """Maintains record counts per key and minute, with the first and last arrival times.

    Each record is counted once, even if it is late or redelivered: seen offsets are stored as
    bitmaps, which cost one bit per record and need no watermark.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.minutes = MergeOnReadTable(
            spark,
            f"{home}/minutes",
            "msg_key string, minute_start timestamp, first_at timestamp, last_at timestamp, "
            "messages bigint",
            lambda df: df.groupBy("msg_key", "minute_start").agg(
                *_activity_aggregates()
            ),
        )
        self._seen = MergeOnReadTable(
            spark,
            f"{home}/seen",
            "hour bigint, partition_id bigint, word bigint, seen bigint",
            lambda df: df.groupBy(*_OFFSET_BITMAP_KEY).agg(
                bit_or("seen").alias("seen")
            ),
        )

    def run(self, records: DataFrame, runner: StreamRunner) -> None:
        """Consume a stream of topic records."""
        metadata_df = records.select(*ARRIVAL_ORDER, "msg_key").filter(
            col("msg_key").isNotNull()
        )
        runner.run(activity=runner.each_batch(metadata_df, self._process))

    def _process(self, records: DataFrame, label: str) -> None:
        arrival_s = unix_seconds("arrived_at")
        records = records.withColumns(
            {"hour": floor_div(arrival_s, HOUR), "word": bitmaps.word("log_offset")}
        )
        offsets = records.groupBy(*_OFFSET_BITMAP_KEY).agg(
            bitmaps.bits("log_offset").alias("seen")
        )
        minute = period_start(arrival_s, MINUTE).alias("minute_start")
        bitmap_df = records.groupBy("msg_key", minute, *_OFFSET_BITMAP_KEY).agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            bitmaps.bits("log_offset").alias("bits"),
        )
        if self._seen.exists():
            bitmap_df = self._without_seen(materialize(bitmap_df))
        self.minutes.upsert(bitmap_df.withColumn("messages", bit_count("bits")), label)
        self._seen.upsert(offsets, label)

    def _without_seen(self, bitmap_df: DataFrame) -> DataFrame:
        hour_range = bitmap_df.agg(F.min("hour"), F.max("hour")).first()
        seen_df = self._seen.read().filter(col("hour").between(*hour_range))
        new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("seen", lit(0))))
        return lookup_join(bitmap_df, seen_df, _OFFSET_BITMAP_KEY, "left").withColumn(
            "bits", new_bits
        )


def compute_message_rates(activity_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each sender's rate for each minute, also as a percentage of its configured rate."""
    intervals = stations.select(station_key().alias("msg_key"), "interval_s")
    per_second = col("messages") / MINUTE
    return lookup_join(activity_df, intervals, ["msg_key"], "left").select(
        "msg_key",
        "minute_start",
        "messages",
        per_second.alias("per_second"),
        (100 * per_second * col("interval_s")).alias("expected_pct"),
    )


def compute_sender_sessions(activity_df: DataFrame) -> DataFrame:
    """Sessionize sender activity on gaps over a minute, with the outage before each session."""
    return (
        sessionize(activity_df, ["msg_key"], SESSION_GAP_S)
        .groupBy("msg_key", "session_no")
        .agg(
            *_activity_aggregates(),
            floor_div(F.max("pause_us"), 1000).alias("outage_ms"),
        )
        .drop("session_no")
    )


def _topic_activity(spark: SparkSession, folder: str) -> DataFrame:
    job_folder = new_job_folder(spark, "activity")
    activity = SenderActivity(spark, job_folder)
    activity.run(
        stream_table(spark, folder, "status_messages"),
        StreamRunner(f"{job_folder}/progress"),
    )
    return activity.minutes.read()


def stream_message_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return each sender's messages per minute."""
    return compute_message_rates(
        _topic_activity(spark, folder), read_table(spark, folder, "stations")
    )


def stream_station_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return each sender's sessions, including open ones."""
    return compute_sender_sessions(_topic_activity(spark, folder))
