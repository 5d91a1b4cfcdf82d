"""Alert when a configured station is inactive for a multiple of its reporting interval."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from windrow.functions.epoch import MICROS_PER_SECOND
from windrow.functions.messages import station_key
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import LookupTable
from windrow.sources.tables import read_table, stream_table
from windrow.stores.table import MergeOnReadTable
from windrow.streaming.ordering import ArrivalQueue, Slice
from windrow.streaming.runner import StreamRunner
from windrow.workspace import materialize, new_job_folder

SILENCE_THRESHOLD_INTERVALS = 10

# A station's event types within a slice, in sort order: prior state, arrivals, current time.
_KNOWN, _HEARD, _NOW = range(3)


class SilenceAlerts:
    """Maintains a table with one alert per inactivity gap, closed when the station resumes.

    Gaps are measured in stream time, which runs from the first to the latest arrival of any
    record. An alert is written as soon as stream time passes its deadline. Any record whose key
    exactly matches the station's key counts as a heartbeat, even if the record is invalid.
    """

    def __init__(
        self,
        stations: DataFrame,
        sink: str,
        home: str,
        multiple: int = SILENCE_THRESHOLD_INTERVALS,
    ):
        spark = stations.sparkSession
        timeout_us = col("interval_s").cast("bigint") * multiple * MICROS_PER_SECOND
        self._watched = LookupTable.of(
            stations.filter(timeout_us > 0).select(
                "station_id",
                station_key().alias("msg_key"),
                timeout_us.alias("limit_us"),
            )
        )
        self._queue = ArrivalQueue(
            spark,
            f"{home}/queue",
            "partition_id bigint, arrived_at timestamp, msg_key string",
        )
        self._heard = MergeOnReadTable(
            spark,
            f"{home}/heard",
            "station_id bigint, last_us bigint",
            lambda df: df.groupBy("station_id").agg(F.max("last_us").alias("last_us")),
        )
        self._alerts = MergeOnReadTable(
            spark,
            sink,
            "station_id bigint, quiet_since timestamp, alert_at timestamp, resumed_at timestamp",
            lambda df: df.groupBy("station_id", "quiet_since").agg(
                F.min("alert_at").alias("alert_at"),
                F.min("resumed_at").alias("resumed_at"),
            ),
        )

    def run(self, records: DataFrame, runner: StreamRunner, flush: bool = True) -> None:
        """Monitor a stream of topic records for inactive stations."""
        heartbeats = records.select("partition_id", "arrived_at", "msg_key")
        self._queue.follow(heartbeats, runner, self._process, flush)

    def read(self) -> DataFrame:
        """Return the alerts raised so far, excluding any invalidated by late records."""
        return self._alerts.read().filter("resumed_at IS NULL OR resumed_at > alert_at")

    def _process(self, time_slice: Slice) -> None:
        """Upsert the alerts for a slice, then update the last-seen state and stream time."""
        if self._heard.find(time_slice.label):
            return
        arrival_us = unix_micros("arrived_at")
        first_us, last_us = time_slice.rows.agg(
            F.min(arrival_us), F.max(arrival_us)
        ).first()
        if first_us is None:
            return
        (previous_us,) = (
            last_commit.facts if (last_commit := self._heard.newest()) else (first_us,)
        )
        now_us = max(previous_us, last_us)
        events = materialize(self._events(time_slice.rows, previous_us, now_us))

        gap_start = col("since_us")
        deadline = gap_start + col("limit_us")
        gap_end = col("first_us")
        was_raised = deadline < previous_us
        needs_upsert = when(
            col("kind") == _NOW, (deadline < now_us) & ~was_raised
        ).otherwise((col("last_us") > gap_start) & ((deadline < gap_end) | was_raised))
        ordered_events = OrderedRows.of(events, ["station_id"], ["kind", "first_us"])
        alerts = (
            ordered_events.with_max_before(since_us=col("last_us"))
            .rows()
            .filter(needs_upsert)
        )
        times_us = {
            "quiet_since": gap_start,
            "alert_at": deadline,
            "resumed_at": when(col("kind") == _HEARD, gap_end),
        }
        timestamps = {
            name: timestamp_micros(time_us) for name, time_us in times_us.items()
        }
        self._alerts.upsert(alerts.withColumns(timestamps), time_slice.label)
        self._heard.upsert(
            events.filter(col("kind") != _NOW), time_slice.label, [lit(now_us)]
        )

    def _events(self, records: DataFrame, previous_us: int, now_us: int) -> DataFrame:
        def to_events(
            df: DataFrame, kind: int, first_us: Column, last_us: Column
        ) -> DataFrame:
            projected = df.select(
                "station_id", "limit_us", lit(kind), first_us, last_us
            )
            return projected.toDF(
                "station_id", "limit_us", "kind", "first_us", "last_us"
            )

        # Group arrivals into tumbling windows as long as the timeout. A gap that triggers an alert
        # cannot fit inside one window, so only each window's first and last arrivals are needed.
        arrival_us = unix_micros("arrived_at")
        windows = (
            self._watched.join(records, ["msg_key"])
            .groupBy(
                "station_id", "limit_us", arrival_us - pmod(arrival_us, "limit_us")
            )
            .agg(
                F.min(arrival_us).alias("first_us"), F.max(arrival_us).alias("last_us")
            )
        )
        prior_state = self._watched.table.join(self._heard.read(), "station_id", "left")
        last_seen_us = coalesce("last_us", lit(previous_us))
        return (
            to_events(prior_state, _KNOWN, last_seen_us, last_seen_us)
            .union(to_events(windows, _HEARD, col("first_us"), col("last_us")))
            .union(to_events(self._watched.table, _NOW, lit(now_us), lit(now_us)))
        )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return all inactivity alerts for the configured stations."""
    job_dir = new_job_folder(spark, "silence")
    alerts = SilenceAlerts(
        read_table(spark, data_dir, "stations"), f"{job_dir}/alerts", job_dir
    )
    alerts.run(
        stream_table(spark, data_dir, "status_messages"),
        StreamRunner(f"{job_dir}/progress"),
    )
    return alerts.read()
