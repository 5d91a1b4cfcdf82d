"""Small test cases with hand-computed expected results. All messages and errors are synthetic."""

import pytest
from pyspark.sql.functions import unix_seconds

from tests.builders import (
    START_EPOCH_S,
    at,
    message,
    make_reading,
    make_record,
    collect_sorted,
    write_tables,
)
from windrow.plans.dashboards import drop_rate_table
from windrow.plans.duplicates import duplicate_counts, ingest_progress
from windrow.plans.fleet import battery_status_history
from windrow.plans.loss import loss_attribution, sequence_gaps
from windrow.plans.weather import rolling_weather


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, archive=(), **tables):
        tables["archive_readings"] = [
            (*row, batch_id) for batch_id, row in enumerate(archive)
        ]
        return query(spark, write_tables(tmp_path, tables))

    return run_query


def documents(keys):
    return [(n, *key, "low", START_EPOCH_S, *[None] * 5) for n, key in enumerate(keys)]


def test_drop_rates_list_ten_stations_and_group_the_rest_as_other(result):
    keys = [
        (1, 5),
        (1, 6),
        (1, 9),
        (1, 14),
        (2, 7),
        (2, 7),
        (None, 1),
        (11, 3),
        (99, 10),
    ]
    keys += [(station, 1) for station in range(3, 11)]
    assert set(
        collect_sorted(result(drop_rate_table, index_documents=documents(keys)))
    ) == {
        ("1", 10, 4, 6, 60.0),
        ("2", 1, 2, -1, -100.0),
        *((str(station), 1, 1, 0, 0.0) for station in range(3, 11)),
        ("Other", 8, 2, 6, 75.0),
    }


def test_sequence_gaps_within_and_across_bitmap_words(result):
    archive = [make_reading(1, s_no) for s_no in (1, 2, 2, 4, 63, 64, 200)] + [
        make_reading(2, 9)
    ]
    expected_gaps = [(1, 3, 3, 1), (1, 5, 62, 58), (1, 65, 199, 135)]
    assert collect_sorted(result(sequence_gaps, archive)) == expected_gaps


def test_missing_sequence_numbers_are_attributed_to_first_matching_cause(result):
    dead_letters = [
        (
            n,
            at(0),
            "1",
            f'{{"original_key":"1","original_value":{message(1, n)},"error":"full"}}',
        )
        for n in (1, 2, 3, 50)
    ]
    actual_df = result(
        loss_attribution,
        [
            make_reading(1, 0),
            make_reading(1, 1),
            make_reading(1, 8),
            make_reading(2, 4),
        ],
        dead_letters=dead_letters,
        index_documents=documents([(1, 3), (1, 4), (1, 4), (1, 9)]),
    )
    assert collect_sorted(actual_df) == [(1, 6, 2, 1, 3), (2, 0, 0, 0, 0)]


def test_counts_all_three_duplicate_types(result):
    first_record = make_record(0, 0, message())
    reused_seq_message = message(sent=START_EPOCH_S + 600)
    records = [first_record, first_record, make_record(1, 5, message())]
    records += [
        make_record(2, 600, reused_seq_message),
        make_record(3, 1_201, reused_seq_message),
    ]
    assert collect_sorted(result(duplicate_counts, status_messages=records)) == [
        (1, 5, 2, 1, 1, 1)
    ]


def test_progress_is_reported_every_100_accepted_messages(result):
    records = [
        make_record(n, n, message(station=n // 70, s_no=n)) for n in range(1, 251)
    ]
    records += [records[4], records[99], records[149], make_record(999, 7, "no JSON")]
    actual_df = result(ingest_progress, status_messages=records)
    elapsed_s = unix_seconds("arrived_at") - START_EPOCH_S
    assert collect_sorted(
        actual_df, "processed", elapsed_s, "state_keys", "duplicates_skipped"
    ) == [
        (100, 100, 2, 1),
        (200, 200, 3, 3),
    ]


def test_rolling_window_is_five_minutes_with_exclusive_start(result):
    series = [(0, 10, 40, 9), (0, 10, 40, 9), (299, 20, 50, 3), (300, 60, 90, 5)]
    archive = [
        (1, 1, "low", START_EPOCH_S + second, *weather) for second, *weather in series
    ]
    assert collect_sorted(result(rolling_weather, archive)) == [
        (1, START_EPOCH_S, 1, 10.0, 40.0, 9),
        (1, START_EPOCH_S + 299, 2, 15.0, 45.0, 9),
        (1, START_EPOCH_S + 300, 2, 40.0, 70.0, 5),
    ]


def test_battery_status_version_is_valid_until_next_change(result):
    statuses = ["high", "high", "low", "high"]
    archive = [
        make_reading(1, n, START_EPOCH_S + 10 * n, battery=status)
        for n, status in enumerate(statuses)
    ]
    assert collect_sorted(
        result(battery_status_history, [*archive, make_reading(sent=0, battery="x")])
    ) == [
        (1, 1, "high", None, START_EPOCH_S, START_EPOCH_S + 20, 2),
        (1, 2, "low", "high", START_EPOCH_S + 20, START_EPOCH_S + 30, 1),
        (1, 3, "high", "low", START_EPOCH_S + 30, None, 1),
    ]
