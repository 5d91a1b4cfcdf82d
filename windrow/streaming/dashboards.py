"""Streaming versions of the dashboard panels, updated incrementally as documents are indexed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from windrow.functions.columns import percent
from windrow.functions.epoch import HOUR, MINUTE, period_start
from windrow.functions.weather import attempts, drop_rate
from windrow.operators.readings import filter_timestamped, filter_numbered
from windrow.operators.skew import lookup_join
from windrow.sources.tables import stream_table
from windrow.stores.table import MergeOnReadTable
from windrow.streaming.runner import StreamRunner
from windrow.workspace import new_job_folder


class HourlyDropRates:
    """Tracks each station's drop rate per event-time hour.

    A batch upserts the sequence number range and count for each hour it covers. Both are mergeable,
    so an hour accepts late documents indefinitely without being held in executor state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hours = MergeOnReadTable(
            spark,
            path,
            "station_id bigint, hour_start timestamp, least bigint, greatest bigint, "
            "received bigint",
            lambda df: df.groupBy("station_id", "hour_start").agg(
                F.min("least").alias("least"),
                F.max("greatest").alias("greatest"),
                F.sum("received").alias("received"),
            ),
        )

    def run(self, documents: DataFrame, runner: StreamRunner) -> None:
        """Consume a stream of index documents."""
        changes = (
            filter_numbered(filter_timestamped(documents))
            .filter(col("station_id").isNotNull())
            .select(
                "station_id",
                period_start("status_timestamp", HOUR).alias("hour_start"),
                col("s_no").alias("least"),
                col("s_no").alias("greatest"),
                lit(1).alias("received"),
            )
        )
        runner.run(drop_rates=runner.each_batch(changes, self._hours.upsert))

    def read(self) -> DataFrame:
        """Return the drop rates as of the last committed batch."""
        rates = drop_rate(attempts("least", "greatest"), col("received"))
        return self._hours.read().select("station_id", "hour_start", *rates)


class BatteryMix:
    """Tracks the fleet's battery statuses in five-minute windows with a one-minute slide.

    A batch increments one counter per minute and status, and windows are aggregated at read time.
    The executors therefore hold no state, no matter how long a window accepts late documents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._minutes = MergeOnReadTable(
            spark,
            path,
            "minute_start timestamp, battery_status string, documents bigint",
            lambda df: df.groupBy("minute_start", "battery_status").agg(
                F.sum("documents").alias("documents")
            ),
        )

    def run(
        self,
        documents: DataFrame,
        runner: StreamRunner,
        max_lateness: str | None = None,
    ) -> None:
        """Consume a stream of index documents.

        By default all late documents are counted. With ``max_lateness``, such as "1 hour", a
        document is dropped if its minute lags the latest one of earlier batches by more than that.
        """

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            if max_lateness is not None:
                max_minute = self._minutes.read().agg(F.max("minute_start")).scalar()
                is_late = col("minute_start") < max_minute - lit(max_lateness).cast(
                    "interval"
                )
                batch_df = batch_df.filter(~is_late.eqNullSafe(True))
            self._minutes.upsert(batch_df, label)

        changes = (
            filter_timestamped(documents)
            .filter(col("battery_status").isNotNull())
            .select(
                period_start("status_timestamp", MINUTE).alias("minute_start"),
                "battery_status",
                lit(1).alias("documents"),
            )
        )
        runner.run(battery_mix=runner.each_batch(changes, upsert_batch))

    def read(self) -> DataFrame:
        """Return the counts and percentages as of the last committed batch."""
        counts = (
            self._minutes.read()
            .groupBy(window("minute_start", "5 minutes", "1 minute"), "battery_status")
            .agg(F.sum("documents").alias("documents"))
            .select(
                col("window.start").alias("window_start"), "battery_status", "documents"
            )
        )
        totals = counts.groupBy("window_start").agg(F.sum("documents").alias("total"))
        return lookup_join(counts, totals, ["window_start"]).select(
            *counts.columns, percent("documents", "total").alias("share_pct")
        )


def _stream_index_to_panel(
    spark: SparkSession, folder: str, panel_type: type[HourlyDropRates | BatteryMix]
) -> DataFrame:
    job_folder = new_job_folder(spark, "panel")
    panel = panel_type(spark, f"{job_folder}/table")
    panel.run(
        stream_table(spark, folder, "index_documents"),
        StreamRunner(f"{job_folder}/progress"),
    )
    return panel.read()


def stream_hourly_drop_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the index stream and return each station's hourly drop rate."""
    return _stream_index_to_panel(spark, folder, HourlyDropRates)


def stream_battery_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the index stream and return battery status percentages per five-minute window."""
    return _stream_index_to_panel(spark, folder, BatteryMix)
