"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    START_EPOCH_S,
    make_df,
    message,
    make_reading,
    readings,
    make_record,
    collect_sorted,
    topic,
)
from windrow.operators.dedup import deduplicate_messages
from windrow.operators.parsing import parse_valid_messages
from windrow.operators.skew import lookup_join
from windrow.plans.dashboards import station_time_range
from windrow.plans.fleet import find_id_collisions
from windrow.plans.loss import drop_rate_by_station
from windrow.plans.rain import rainiest_stations_daily
from windrow.plans.topic import parse_readings, partition_audit
from windrow.sources.tables import read_table
from windrow.stores.archive import Archive
from windrow.stores.state import StateTable, log_to_state_rows
from windrow.streaming.alerts import rain_alerts
from windrow.streaming.delivery import ConstrainedStore, RetryingWriter
from windrow.streaming.ingest import (
    StorePaths,
    build_bulk_ingest,
    build_central_ingest,
    reconcile_bulk_lines,
)
from windrow.workspace import store


class SpyStore:
    """Test spy that records written offsets and whether the rows were shuffled or copied."""

    def __init__(self, plan):
        self.plan = plan
        self.offsets = []
        self.were_moved = False

    def store(self, messages, label):
        plan_text = self.plan(messages)
        self.were_moved |= "hashpartitioning" in plan_text or "/passes-" in plan_text
        self.offsets += [row.log_offset for row in messages.collect()]


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_broadcasts(configure):
    """Lower the broadcast limits so a table of a few hundred keys is too large to broadcast."""
    configure("spark.windrow.broadcast.maxBytes", 2_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_station_and_time_filters_are_pushed_down(spark, sample_folder, plan):
    pushed_filters = plan(station_time_range(spark, sample_folder)).partition(
        "PushedFilters"
    )[2]
    assert (
        "EqualTo(station_id,1)" in pushed_filters
        and "LessThan(status_timestamp" in pushed_filters
    )


def test_scans_prune_unused_columns(spark, sample_folder, plan):
    assert "msg_value" not in plan(partition_audit(spark, sample_folder))
    assert "<station_id:bigint,s_no:bigint>" in plan(
        drop_rate_by_station(spark, sample_folder)
    )


def test_messages_are_parsed_once_without_python_udfs(spark, sample_folder, plan):
    plan_text = plan(parse_readings(spark, sample_folder))
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1
    assert "Python" not in plan_text


def test_alerts_need_no_shuffle(spark, sample_folder, plan):
    assert "Exchange" not in plan(
        rain_alerts(read_table(spark, sample_folder, "status_messages"))
    )


def test_daily_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_folder, plan
):
    plan_text = plan(rainiest_stations_daily(spark, sample_folder))
    assert re.search("WindowGroupLimit.*Partial", plan_text)


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, large_data_paths, configure, plan
):
    df = make_df(spark, [(1,)], "id int")
    lookup_df = make_df(spark, [(1, ["x" * 5_000])], "id int, notes array<string>")
    for max_bytes, is_broadcast in [(4_000, False), (6_000, True)]:
        configure("spark.windrow.broadcast.maxBytes", max_bytes)
        assert ("Broadcast" in plan(lookup_join(df, lookup_df, ["id"]))) == is_broadcast


def test_read_station_prunes_archive_partitions(spark, tmp_path, plan):
    archive = Archive(spark, str(tmp_path))
    archive.append(readings(spark, [make_reading()]))
    plan_text = plan(archive.read_station(1))
    assert re.search(r"PartitionFilters: \[[^]]*station_group#\d+ = ", plan_text)


def test_state_table_key_lookup_is_pushed_down(spark, sample_folder, tmp_path, plan):
    state = StateTable(spark, str(tmp_path))
    state.upsert(log_to_state_rows(read_table(spark, sample_folder, "state_entries")))
    assert "EqualTo(entry_key,7)" in plan(state.read().filter("entry_key = '7'"))


def test_many_rejected_rows_do_not_shuffle_batch(
    spark, tmp_path, small_broadcasts, plan
):
    spy = SpyStore(plan)
    stores = {"even": ConstrainedStore(spy, col("log_offset") % 2 == 0, "odd offset")}
    batch = topic(spark, [make_record(n, n, message(s_no=n)) for n in range(1_000)])
    dead_letters = RetryingWriter(stores, str(tmp_path), pause_s=0).deliver(batch, "a")
    assert collect_sorted(dead_letters, "log_offset", "msg_value", "attempts") == [
        (n, message(s_no=n), 3) for n in range(1, 1_000, 2)
    ]
    assert sorted(spy.offsets) == list(range(0, 1_000, 2))
    assert not spy.were_moved


def test_many_duplicates_do_not_shuffle_batch(spark, tmp_path, small_broadcasts, plan):
    spy = SpyStore(plan)
    ingest = build_central_ingest(spark, StorePaths.under(str(tmp_path))).with_stores(
        {"watched": spy}
    )
    ingest.process(
        topic(spark, [make_record(n, n, message(s_no=n // 2)) for n in range(1_000)]),
        "a",
    )
    assert sorted(spy.offsets) == list(range(0, 1_000, 2))
    assert not spy.were_moved


def test_many_duplicate_sequence_numbers_do_not_shuffle_unique_rows(
    spark, small_broadcasts, plan
):
    records = topic(
        spark, [make_record(n, n, message(s_no=n % 600)) for n in range(1_000)]
    )
    unique, duplicates, deduplicated = deduplicate_messages(
        store(parse_valid_messages(records))
    )
    assert "hashpartitioning" not in plan(unique)
    assert collect_sorted(unique, "log_offset") == [(n,) for n in range(400, 600)]
    assert collect_sorted(deduplicated, "log_offset") == [(n,) for n in range(400)]
    assert duplicates.count() == 800


def test_state_upsert_receives_only_latest_arrivals_per_key(
    spark, tmp_path, monkeypatch
):
    state = build_central_ingest(spark, StorePaths.under(str(tmp_path))).courier.stores[
        "state"
    ]
    original_upsert = state.upsert
    upsert_row_counts = []

    def count_and_upsert(changes, label):
        upsert_row_counts.append(changes.count())
        original_upsert(changes, label)

    monkeypatch.setattr(state, "upsert", count_and_upsert)
    records = [
        make_record(n, -(n // 4), message(station=n % 2, s_no=n)) for n in range(100)
    ]
    state.store(store(parse_valid_messages(topic(spark, records))), "a")
    assert [state.get(key) for key in "01"] == [records[2][4], records[3][4]]
    assert upsert_row_counts == [4]


def test_bulk_lines_are_shuffled_once_into_bounded_tasks(
    spark, tmp_path, small_broadcasts, configure, plan
):
    configure("spark.windrow.task.maxRows", 10)
    stores = build_bulk_ingest(spark, str(tmp_path)).courier.stores
    records = [make_record(n, 60 * n, message(s_no=n % 100)) for n in range(130)]
    for sink in stores.values():
        sink.store(topic(spark, records), "a")
    lines = reconcile_bulk_lines(**stores)
    plan_text = plan(lines)
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan_text) == [
        "13",
        "13",
    ]
    assert "Sort" not in plan_text and "ExistingRDD" not in plan_text
    assert collect_sorted(lines, "log_offset", "document_line") == [
        (row[1], row[4]) for row in records
    ]


def test_id_collisions_are_detected_in_bounded_tasks(spark, configure, plan):
    configure("spark.windrow.task.maxRows", 20)
    s_nos_by_second = [
        [*range(1, 201), 7, 7],
        [63, 64, 64],
        [63, 65],
        [5, 7],
        [1, 2**63 - 1],
        [0, 9],
    ]
    rows = [
        make_reading(s_no=s_no, sent=START_EPOCH_S + second)
        for second, s_nos in enumerate(s_nos_by_second)
        for s_no in s_nos
    ]
    collisions = find_id_collisions(readings(spark, rows))
    plan_text = plan(collisions)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_text) == ["11", "11"]
    assert "Aggregate" not in plan_text.rpartition("Exchange")[2]
    assert collect_sorted(collisions.drop("reading_date")) == [
        (1, 4, START_EPOCH_S, START_EPOCH_S + 4, 200)
    ]
