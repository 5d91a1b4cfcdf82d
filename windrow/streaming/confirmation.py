"""Enrich streaming rain detections with humidity from the weather service's stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from windrow.functions.epoch import MICROS_PER_SECOND, MINUTE
from windrow.functions.feeds import reported_weather
from windrow.functions.weather import is_rain
from windrow.operators.asof import asof_join
from windrow.operators.parsing import parse_valid_messages, with_struct_fields
from windrow.operators.ranking import last_per_key
from windrow.operators.skew import LookupTable
from windrow.operators.spatial import get_station_locations, find_nearest_feed
from windrow.schemas import ARRIVAL_ORDER, RECORD_KEY
from windrow.sources.tables import read_table, stream_table
from windrow.stores.table import MergeOnReadTable
from windrow.streaming.runner import StreamRunner
from windrow.workspace import materialize, new_job_folder

POLL_VALIDITY_US = MINUTE * MICROS_PER_SECOND

_DETECTION_COLUMNS = (*ARRIVAL_ORDER, "station_id", "humidity")
_POLL_SCHEMA = (
    "feed_id bigint, polled_at timestamp, poll_id bigint, feed_humidity double"
)
_CONFIRMATION_SCHEMA = (
    "arrived_at timestamp, partition_id bigint, log_offset bigint, station_id bigint, "
    f"humidity int, {_POLL_SCHEMA}"
)


class RainConfirmation:
    """Joins each detection to its nearest feed's latest poll within the preceding minute.

    Either stream may lag the other by any amount. A detection is published immediately with the
    available data and updated if a better match arrives later; a watermarked stream-stream join
    would have to delay the detection or miss that poll.
    """

    def __init__(self, stations: DataFrame, home: str):
        spark = stations.sparkSession
        feeds = find_nearest_feed(get_station_locations(stations), stations)
        self._feeds = LookupTable.of(feeds.select("station_id", "feed_id"))
        self._polls = MergeOnReadTable(
            spark, f"{home}/polls", _POLL_SCHEMA, lambda df: df
        )
        self.confirmations = MergeOnReadTable(
            spark,
            f"{home}/confirmations",
            _CONFIRMATION_SCHEMA,
            lambda df: last_per_key(df, ARRIVAL_ORDER, ["polled_at", "poll_id"]),
        )

    def run(
        self, records: DataFrame, responses: DataFrame, runner: StreamRunner
    ) -> None:
        """Consume a stream of topic records and a stream of feed responses."""
        detections = (
            parse_valid_messages(records).filter(is_rain()).select(*_DETECTION_COLUMNS)
        )
        polls = (
            with_struct_fields(responses, reported_weather())
            .withColumnsRenamed({"station_id": "feed_id", "humidity": "feed_humidity"})
            .filter(col("feed_humidity").isNotNull())
            .select(*self._polls.schema.names)
        )
        combined_df = detections.unionByName(polls, allowMissingColumns=True)
        runner.run(confirmation=runner.each_batch(combined_df, self._process))

    def _process(self, batch_df: DataFrame, label: str) -> None:
        if self.confirmations.find(label):
            return
        batch_df = materialize(batch_df)
        polled_us = unix_micros("polled_at")
        time_us = unix_micros(coalesce("arrived_at", "polled_at"))
        min_us, max_us, min_poll_us, max_poll_us = batch_df.agg(
            F.min(time_us), F.max(time_us), F.min(polled_us), F.max(polled_us)
        ).first()
        if min_us is None:
            return
        new_detections = batch_df.filter(polled_us.isNull()).select(*_DETECTION_COLUMNS)
        detections = self._feeds.join(new_detections, ["station_id"], "left")
        if min_poll_us is not None:
            self._polls.upsert(batch_df.filter(polled_us.isNotNull()), label)
            affected_df = self.confirmations.read().filter(
                _in_time_range(
                    "arrived_at", min_poll_us, max_poll_us + POLL_VALIDITY_US
                )
            )
            detections = detections.unionByName(affected_df.select(*detections.columns))
        polls = self._polls.read().filter(
            _in_time_range("polled_at", min_us - POLL_VALIDITY_US, max_us)
        )
        matched_df = asof_join(
            detections,
            polls,
            ["feed_id"],
            unix_micros("arrived_at"),
            polled_us,
            POLL_VALIDITY_US,
        )
        self.confirmations.upsert(matched_df.select("*", "match.*"), label)


def _in_time_range(col_name: str, start_us: int, end_us: int) -> Column:
    return col(col_name).between(
        *(timestamp_micros(lit(us)) for us in (start_us, end_us))
    )


def stream_rain_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and feeds, and return each rain detection with the service's humidity."""
    job_folder = new_job_folder(spark, "rain-confirmation")
    job = RainConfirmation(read_table(spark, folder, "stations"), job_folder)
    job.run(
        stream_table(spark, folder, "status_messages"),
        stream_table(spark, folder, "feed_responses"),
        StreamRunner(f"{job_folder}/progress"),
    )
    return job.confirmations.read().select(
        *RECORD_KEY, "station_id", "humidity", "feed_id", "feed_humidity"
    )
