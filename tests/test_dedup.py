"""Test time-based and count-based deduplication against a sequential reference consumer."""

import random
from collections import Counter

import pytest

from tests.builders import at, make_df, collect_sorted
from tests.consumers import reference_dedup_by_count, reference_dedup_by_time
from windrow import settings
from windrow.operators.dedup import (
    count_deduplicated,
    drop_recent_duplicates,
    split_previously_seen,
)
from windrow.operators.parsing import parse_valid_messages
from windrow.operators.recent_keys import CAPACITY, drop_recent_keys
from windrow.plans.duplicates import dedup_recent_keys
from windrow.sources.tables import read_table

SEQUENCE_SCHEMA = (
    "partition_id bigint, log_offset bigint, station_id bigint, s_no bigint"
)
TIMED_SEQUENCE_SCHEMA = f"arrived_at timestamp, {SEQUENCE_SCHEMA}"


def make_duplicates_df(spark, arrival_seconds):
    return make_df(
        spark,
        [(at(s), 0, offset, 1, 1) for offset, s in enumerate(arrival_seconds)],
        TIMED_SEQUENCE_SCHEMA,
    )


def test_dedup_window_is_inclusive_and_not_extended_by_duplicates(spark):
    messages = make_duplicates_df(
        spark, [0, 0, 900, 1_200, 1_200.000001, 2_400.000001, 2_400.000002]
    )
    assert collect_sorted(drop_recent_duplicates(messages), "log_offset") == [
        (0,),
        (4,),
        (6,),
    ]
    assert collect_sorted(count_deduplicated(messages)) == [(1, 1, 3)]


def test_dedup_matches_reference_for_hot_and_normal_keys(spark, any_paths):
    rng = random.Random(4)
    keys = [(1, 0)] * 30 + [(2, 0)] * 5 + [(3, s_no) for s_no in range(200)]
    rows = [
        (
            at(rng.randrange(-9_000, 9_000, 10)),
            rng.randrange(3),
            offset,
            *rng.choice(keys),
        )
        for offset in range(2_000)
    ]
    rows += [rows[0]] * 500
    result = drop_recent_duplicates(make_df(spark, rows, TIMED_SEQUENCE_SCHEMA))
    assert collect_sorted(
        result, "partition_id", "log_offset"
    ) == reference_dedup_by_time(rows)
    expected_counts = Counter(
        rows[offset][3:] for _, offset in reference_dedup_by_time(rows)
    )
    actual_counts = count_deduplicated(make_df(spark, rows, TIMED_SEQUENCE_SCHEMA))
    assert collect_sorted(actual_counts) == sorted(
        (*key, count) for key, count in expected_counts.items()
    )


def test_cross_batch_dedup_window_applies_in_both_directions(spark, any_paths):
    messages = make_duplicates_df(spark, [-1_201, -1_200, 0, 1_200, 1_201])
    new_df, duplicates_df = split_previously_seen(
        messages, make_duplicates_df(spark, [0])
    )
    assert (collect_sorted(new_df, "log_offset"), duplicates_df.count()) == (
        [(0,), (4,)],
        3,
    )


@pytest.mark.parametrize(
    "numbers",
    [
        random.Random(5).choices(range(60), k=400),
        [i % 10 for i in range(200)],
        [i % 11 for i in range(200)],
        [*range(10), *[9] * 150, *range(12)],
    ],
    ids=[
        "random",
        "cycle_that_fits",
        "cycle_that_overflows",
        "memory_outlives_a_stretch",
    ],
)
def test_chunked_dedup_matches_sequential_consumer(spark, configure, numbers):
    configure(settings.GROUP_MAX_VALUES.key, 50)
    rows = [(0, 3 * i, 1, s_no) for i, s_no in enumerate(numbers)]
    rows += [(7, *row[1:]) for row in rows[:30]] + rows[:5]
    result = drop_recent_keys(make_df(spark, rows, SEQUENCE_SCHEMA), capacity=10)
    assert collect_sorted(result) == reference_dedup_by_count(rows, 10)


def test_converged_chunks_are_not_rewritten(spark, configure):
    configure(settings.GROUP_MAX_VALUES.key, 50)
    sequence_numbers = [*range(10), *[9] * 140, *range(100, 300)]
    rows = [(0, offset, 1, s_no) for offset, s_no in enumerate(sequence_numbers)]
    files = drop_recent_keys(
        make_df(spark, rows, SEQUENCE_SCHEMA), capacity=10
    ).inputFiles()
    rewritten = spark.read.parquet(*(file for file in files if "pass_no=0" not in file))
    assert collect_sorted(rewritten.select("stretch").distinct()) == [(1,), (2,), (3,)]


def test_dedup_recent_keys_matches_reference_on_topic(spark, folder, configure):
    configure(settings.GROUP_MAX_VALUES.key, 2_000)
    messages = parse_valid_messages(read_table(spark, folder, "status_messages"))
    rows = collect_sorted(messages, "partition_id", "log_offset", "station_id", "s_no")
    assert collect_sorted(dedup_recent_keys(spark, folder)) == reference_dedup_by_count(
        rows, CAPACITY
    )
