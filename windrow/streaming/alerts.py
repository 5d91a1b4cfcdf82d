"""Rain alerts. They are checkpointed separately, so a stalled ingest job cannot delay them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from windrow.functions.weather import RAIN_HUMIDITY, is_rain, raises_alert
from windrow.operators.parsing import parse_messages, parse_valid_messages
from windrow.operators.ranking import first_per_key, last_per_key
from windrow.operators.readings import filter_timestamped
from windrow.operators.sequenced import OrderedRows
from windrow.schemas import ARRIVAL_ORDER, RECORD_KEY
from windrow.sources.tables import stream_table
from windrow.sources.topics import stream_topic, topic_writer
from windrow.stores.table import MergeOnReadTable, Table
from windrow.streaming.ordering import ArrivalQueue, Slice
from windrow.streaming.runner import StreamRunner
from windrow.workspace import materialize, new_job_folder

# Alert message template, formatted with the station id and the humidity.
ALERT_TEXT = "Rain detected at station %d (humidity: %d%%)"

# Approximate maximum number of alerts that the driver fetches at once for printing.
_ECHO_ROWS = 50_000
_ALERT_FIELDS = ("station_id", "s_no", "humidity", "alert_timestamp", "message")
_ARRIVAL_SCHEMA = "arrived_at timestamp, partition_id bigint, log_offset bigint"
_OBSERVATION_SCHEMA = (
    "station_id bigint, status_timestamp bigint, s_no bigint, humidity int"
)


def rain_alerts(records: DataFrame, threshold: int = RAIN_HUMIDITY) -> DataFrame:
    """Return one alert per record above the humidity threshold, as columns and as ``msg_value``.

    Nothing is validated or deduplicated, which keeps this path stateless and free of shuffles.
    """
    return (
        parse_messages(records)
        .filter(raises_alert(threshold))
        .select(
            *RECORD_KEY,
            "msg_key",
            "station_id",
            "s_no",
            "humidity",
            format_string(ALERT_TEXT, "station_id", "humidity").alias("message"),
            unix_seconds(current_timestamp()).alias("alert_timestamp"),
        )
        .withColumn("msg_value", to_json(struct(*_ALERT_FIELDS)))
    )


def run_alerts(
    records: DataFrame,
    sink: str,
    runner: StreamRunner,
    threshold: int = RAIN_HUMIDITY,
    echo: bool = False,
) -> None:
    """Publish the alerts of a stream to a topic and, with ``echo``, print what was published.

    The echo query reads the topic back with its own checkpoint, so it starts from the first
    unprinted alert, including alerts from earlier runs without ``echo``.
    """
    writer = topic_writer(rain_alerts(records, threshold), sink)
    if not echo:
        runner.run(alerts=writer)
        return
    for _ in runner.catch_ups(alerts=writer):
        published_df = stream_topic(records.sparkSession, sink).select("msg_value")
        runner.catch_up(echo=runner.each_batch(published_df, _print_alerts))


def _print_alerts(alerts: DataFrame, _label: str) -> None:
    if (n_alerts := alerts.count()) > _ECHO_ROWS:
        alerts = alerts.repartition(-(-n_alerts // _ECHO_ROWS))
    for alert in alerts.toLocalIterator():
        print(alert.msg_value)


class RainOnsets:
    """Detects when rain starts or stops at a station. Each station's initial state is dry.

    A message is used only if its event time exceeds all earlier ones from its station, so
    duplicate and late messages are ignored. The state is each station's last such message. It is
    stored in a table rather than a per-key state function, so a hot key can span many tasks.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.changes = Table(
            spark, f"{home}/changes", f"{_OBSERVATION_SCHEMA}, change_kind string"
        )
        self._state = MergeOnReadTable(
            spark,
            f"{home}/state",
            _OBSERVATION_SCHEMA,
            lambda df: last_per_key(df, ["station_id"], ["status_timestamp"]),
        )
        self._queue = ArrivalQueue(
            spark, f"{home}/queue", f"{_ARRIVAL_SCHEMA}, {_OBSERVATION_SCHEMA}"
        )

    def run(self, records: DataFrame, runner: StreamRunner, flush: bool = True) -> None:
        """Consume a stream of topic records."""
        state_cols = self._state.schema.names
        messages = filter_timestamped(parse_valid_messages(records)).select(
            *ARRIVAL_ORDER, *state_cols
        )
        self._queue.follow(messages, runner, self._process, flush)

    def _process(self, queue_slice: Slice) -> None:
        """Append the transitions in one slice, then update the state."""
        label = queue_slice.label
        if self._state.find(label):
            return
        in_order_df = materialize(self._advancing(queue_slice.rows))
        transitions = in_order_df.filter(is_rain() != col("was_wet"))
        change_kind = when(is_rain(), "start").otherwise("stop")
        self.changes.append(transitions.withColumn("change_kind", change_kind), label)
        self._state.upsert(in_order_df, label)

    def _advancing(self, messages: DataFrame) -> DataFrame:
        state_cols = self._state.schema.names
        deduplicated_df = first_per_key(
            messages.select(*state_cols, *ARRIVAL_ORDER),
            ["station_id", "status_timestamp"],
            ARRIVAL_ORDER,
        )
        # State rows have a null arrival time, so they sort before all messages of their station.
        history = deduplicated_df.unionByName(
            self._state.read(), allowMissingColumns=True
        )
        is_newer = col("status_timestamp") > coalesce("newest.status_timestamp", lit(0))
        return (
            OrderedRows.of(materialize(history), ["station_id"], ARRIVAL_ORDER)
            .with_max_before(newest=struct("status_timestamp", "humidity"))
            .rows()
            .filter(col("arrived_at").isNotNull() & is_newer)
            .select(
                *state_cols,
                is_rain("newest.humidity").eqNullSafe(True).alias("was_wet"),
            )
        )


def rain_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return an alert for every message that indicates rain."""
    job_folder = new_job_folder(spark, "rain-alerts")
    records = stream_table(spark, folder, "status_messages")
    run_alerts(records, f"{job_folder}/alerts", StreamRunner(f"{job_folder}/progress"))
    alerts = spark.read.schema(rain_alerts(records).schema).parquet(
        f"{job_folder}/alerts"
    )
    return alerts.drop("msg_value")


def stream_rain_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return every rain start and stop event."""
    job_folder = new_job_folder(spark, "rain-onsets")
    detector = RainOnsets(spark, job_folder)
    detector.run(
        stream_table(spark, folder, "status_messages"),
        StreamRunner(f"{job_folder}/progress"),
    )
    return detector.changes.read()
