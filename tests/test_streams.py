"""Test that streaming jobs give the same results with incremental input and replayed batches."""

import json
import random
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from tests.builders import (
    START_EPOCH_S,
    make_arrow_table,
    at,
    make_df,
    append_parquet_file,
    message,
    make_record,
    collect_sorted,
)
from tests.comparison import assert_matches_definition
from windrow import schemas
from windrow.definitions import definition
from windrow.sources.tables import read_table, stream_table
from windrow.sources.topics import kafka_options, records_from_kafka, stream_topic
from windrow.stores.archive import Archive, summarize_archive
from windrow.stores.state import StateTable
from windrow.streaming.activity import (
    SenderActivity,
    compute_message_rates,
    compute_sender_sessions,
)
from windrow.streaming.alerts import RainOnsets, run_alerts
from windrow.streaming.confirmation import RainConfirmation
from windrow.streaming.dashboards import BatteryMix, HourlyDropRates
from windrow.streaming.feeds import FEED_MESSAGE_SCHEMA, FeedAdapter
from windrow.streaming.runner import StreamRunner
from windrow.streaming.silence import SilenceAlerts
from windrow.streaming.writers import archive_stream, merge_streams, upsert_stream


class ReplayingRunner(StreamRunner):
    """Processes every micro-batch twice to simulate a replay after a crash."""

    def each_batch(self, stream, handler):
        def process_twice(batch_df, label):
            batch_df = batch_df.checkpoint()
            handler(batch_df, label)
            handler(batch_df, label)

        return super().each_batch(stream, process_twice)


class StreamHarness:
    """Incrementally loaded source tables, with a runner that resumes after each append."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder
        self.home = str(folder / "home")
        self.runner = ReplayingRunner(str(folder / "progress"))

    def add(self, name, rows):
        append_parquet_file(
            self._folder / f"{name}.parquet",
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
        )
        return stream_table(self._spark, str(self._folder), name)


@pytest.fixture
def landing(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def stations(spark, awkward_folder):
    return read_table(spark, awkward_folder, "stations")


def shuffled_batches(rows):
    shuffled = random.Random(9).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def arrival_ordered_batches(records):
    ordered = sorted(records, key=lambda row: (row[2], *row[:2]))
    return [ordered[:400], ordered[400:1_000], ordered[1_000:]]


def test_alert_backlog_is_echoed_incrementally(spark, landing, monkeypatch):
    monkeypatch.setattr("windrow.streaming.alerts._ECHO_ROWS", 10, raising=False)
    rain_records = [make_record(n, 0, message(s_no=n, humidity=90)) for n in range(50)]
    records_df = landing.add("status_messages", rain_records)
    stdout_chunks = []
    with redirect_stdout(SimpleNamespace(write=stdout_chunks.append)):
        run_alerts(
            records_df,
            landing.home,
            StreamRunner(f"{landing.home}-progress"),
            echo=True,
        )
    published = sorted(
        alert.msg_value for alert in spark.read.parquet(landing.home).collect()
    )
    assert (
        len(published) == 50
        and sorted("".join(stdout_chunks).splitlines()) == published
    )
    assert max(chunk.count("station_id") for chunk in stdout_chunks) == 1


def test_alerts_resume_without_loss_or_duplicates(spark, landing, capsys):
    for offset, humidity in enumerate([81, 80, 99]):
        records_df = landing.add(
            "status_messages", [make_record(offset, 0, message(7, humidity=humidity))]
        )
        run_alerts(
            records_df,
            landing.home,
            StreamRunner(f"{landing.home}-progress"),
            80,
            echo=True,
        )
    alerts = spark.read.parquet(landing.home).orderBy("log_offset").collect()
    assert capsys.readouterr().out.splitlines() == [alert.msg_value for alert in alerts]
    assert [json.loads(alert.msg_value) for alert in alerts] == [
        {
            "station_id": 7,
            "s_no": 1,
            "humidity": humidity,
            "alert_timestamp": alert.alert_timestamp,
            "message": f"Rain detected at station 7 (humidity: {humidity}%)",
        }
        for alert, humidity in zip(alerts, [81, 99], strict=True)
    ]


def test_feed_sequence_numbers_continue_across_restarts(
    spark, landing, awkward_rows, awkward_folder
):
    polls = sorted(awkward_rows["feed_responses"], key=lambda poll: (poll[2], poll[0]))
    for batch in (polls[:200], polls[200:]):
        adapter = FeedAdapter(
            spark, f"{landing.home}/counters", f"{landing.home}/topic"
        )
        adapter.run(landing.add("feed_responses", batch), landing.runner)
        assert adapter.outcomes.total() == len(batch) > adapter.outcomes["published"]
    published_df = spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(
        f"{landing.home}/topic"
    )
    assert_matches_definition(
        published_df, definition("feed_adapter_publish"), awkward_folder
    )


def test_rain_onset_state_persists_across_restarts(
    spark, landing, awkward_rows, awkward_folder
):
    for batch in arrival_ordered_batches(awkward_rows["status_messages"]):
        detector = RainOnsets(spark, landing.home)
        detector.run(landing.add("status_messages", batch), landing.runner)
    assert_matches_definition(
        detector.changes.read(), definition("stream_rain_onsets"), awkward_folder
    )


def test_rain_onsets_use_arrival_order_when_partitions_are_read_out_of_order(
    spark, landing, tmp_path
):
    landing.add(
        "status_messages",
        [make_record(0, 9, message(sent=START_EPOCH_S + 9, humidity=9), partition=1)],
    )
    landing.add("status_messages", [make_record(0, 0, message(humidity=90))])
    detector = RainOnsets(spark, landing.home)
    detector.run(
        stream_topic(spark, str(tmp_path / "status_messages.parquet"), 1),
        landing.runner,
    )
    assert collect_sorted(detector.changes.read(), "change_kind") == [
        ("start",),
        ("stop",),
    ]


def test_silence_is_reported_while_ongoing_and_across_restarts(spark, landing):
    station_rows = [(1, "sensor", 1, None, None), (2, "feed", 30, None, None)]
    batches = [
        ([(0, "1"), (10, "1"), (20, None)], []),
        ([(21, "9")], [(1, 10, None)]),
        ([(30, " 1"), (300, "1"), (301, "1")], [(1, 10, 300), (2, 0, None)]),
    ]
    time_cols = [
        unix_seconds(name) - START_EPOCH_S for name in ("quiet_since", "resumed_at")
    ]
    for arrivals, expected in batches:
        rows = [make_record(second, second, None, key) for second, key in arrivals]
        stations_df = make_df(spark, station_rows, schemas.STATION_SCHEMA)
        alerts = SilenceAlerts(stations_df, f"{landing.home}/sink", landing.home)
        alerts.run(landing.add("status_messages", rows), landing.runner)
        assert collect_sorted(alerts.read(), "station_id", *time_cols) == expected


def test_activity_counts_each_record_once(
    spark, landing, stations, awkward_rows, awkward_folder
):
    for batch in shuffled_batches(awkward_rows["status_messages"]):
        activity = SenderActivity(spark, landing.home)
        activity.run(landing.add("status_messages", batch), landing.runner)
    per_minute_df = activity.minutes.read()
    rates_df = compute_message_rates(per_minute_df, stations)
    assert_matches_definition(
        rates_df, definition("stream_message_rate"), awkward_folder
    )
    assert_matches_definition(
        compute_sender_sessions(per_minute_df),
        definition("stream_station_sessions"),
        awkward_folder,
    )


@pytest.mark.parametrize(
    ("panel_type", "name"),
    [(HourlyDropRates, "stream_hourly_drop_rate"), (BatteryMix, "stream_battery_mix")],
)
def test_panels_count_late_rows(
    spark, landing, awkward_rows, awkward_folder, panel_type, name
):
    for batch in shuffled_batches(awkward_rows["index_documents"]):
        panel = panel_type(spark, landing.home)
        panel.run(landing.add("index_documents", batch), landing.runner)
    assert_matches_definition(panel.read(), definition(name), awkward_folder)


def test_watermark_closes_old_battery_windows(spark, landing):
    panel = BatteryMix(spark, landing.home)
    for event_time in (START_EPOCH_S + 7_200, START_EPOCH_S):
        document = (event_time, 1, 1, "low", event_time, None, None, None, None, None)
        panel.run(landing.add("index_documents", [document]), landing.runner, "1 hour")
    assert panel.read().agg(F.sum("documents")).first()[0] == 5


def test_late_polls_update_confirmations(
    landing, stations, awkward_rows, awkward_folder
):
    job = RainConfirmation(stations, landing.home)
    batches = (
        shuffled_batches(awkward_rows[name])
        for name in ("status_messages", "feed_responses")
    )
    for records, responses in zip(*batches):
        streams = landing.add("status_messages", records), landing.add(
            "feed_responses", responses
        )
        job.run(*streams, landing.runner)
    actual_df = job.confirmations.read().drop("arrived_at", "polled_at", "poll_id")
    assert actual_df.filter("feed_humidity IS NOT NULL").count() > 50
    assert_matches_definition(
        actual_df, definition("stream_rain_confirmation"), awkward_folder
    )


def test_producer_streams_merge_incrementally(
    spark, landing, stations, awkward_rows, awkward_folder
):
    batches = (
        shuffled_batches(awkward_rows[name])
        for name in ("status_messages", "feed_responses")
    )
    for records, responses in zip(*batches):
        streams = landing.add("status_messages", records), landing.add(
            "feed_responses", responses
        )
        merge_streams(*streams, stations, landing.home, landing.runner)
    assert_matches_definition(
        spark.read.parquet(landing.home), definition("merge_producers"), awkward_folder
    )


def test_archive_writer_appends_after_restart(
    spark, landing, awkward_rows, awkward_folder
):
    for batch in shuffled_batches(awkward_rows["archive_readings"]):
        archive = Archive(spark, landing.home)
        archive_stream(landing.add("archive_readings", batch), archive, landing.runner)
    assert_matches_definition(
        summarize_archive(archive.read()), definition("archive_writer"), awkward_folder
    )


def test_upsert_keeps_latest_arrival_when_read_out_of_order(spark, landing):
    state = StateTable(spark, landing.home)
    for arrival, s_no in [(0.0009, 1), (0.0001, 2)]:
        records_df = landing.add(
            "status_messages", [make_record(s_no, arrival, message(s_no=s_no))]
        )
        upsert_stream(records_df, state, landing.runner)
    assert state.get("1") == message(s_no=1)


def test_kafka_url_parsing_and_column_mapping(spark):
    assert kafka_options("hdfs://cluster/topic", "subscribe") is None
    assert kafka_options("kafka://a:9092,b:9092/status", "subscribe") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "status",
    }
    with pytest.raises(ValueError, match="TOPIC"):
        kafka_options("kafka://a:9092", "subscribe")
    ddl = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    records_df = records_from_kafka(
        make_df(spark, [(None, "é".encode(), 3, 4, at(5))], ddl)
    )
    expected_df = make_df(
        spark,
        [make_record(4, 5, "é", key=None, partition=3)],
        schemas.TOPIC_RECORD_SCHEMA,
    )
    assert (records_df.dtypes, records_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )
