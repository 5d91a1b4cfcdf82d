"""Tests for the skew-resistant operators against their plain Spark or Python equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tests.builders import make_df, collect_sorted
from windrow.operators.asof import asof_join
from windrow.operators.key_sets import KeySet
from windrow.operators.quantiles import cumulative_histogram, median, percentile
from windrow.operators.ranking import top_with_other
from windrow.operators.sequenced import OrderedRows
from windrow.operators.skew import find_hot_keys, lookup_join


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about half share one hot key and a quarter have a null key."""
    rng = random.Random(2)
    keys = ["hot"] * 10 + [None] * 5 + list("abcde")
    values = [None, *range(-3, 4)]
    rows = [
        (rng.choice(keys), ts, rng.choice(values))
        for ts in rng.sample(range(9_000), 3_000)
    ]
    return make_df(spark, rows, "key string, at bigint, value bigint")


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_rows_matches_plain_window_functions(events, any_paths, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("at")
    actual = (
        OrderedRows.of(events, keys, ["at"])
        .with_previous("value")
        .with_following("at")
        .with_max_before(highest=value * col("at"))
        .with_running_sum(total=value)
        .with_run_no(continues=value == col("previous.value"))
        .rows()
    )
    expected = events.select(
        "*",
        lag(struct("value")).over(window).alias("previous"),
        lead(struct("at")).over(window).alias("following"),
        F.max(value * col("at"))
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("highest"),
        F.sum(coalesce(value, lit(0))).over(window).alias("total"),
    ).withColumn(
        "run_no",
        F.sum(when(value == col("previous.value"), 0).otherwise(1)).over(window),
    )
    assert actual.columns == expected.columns
    assert actual.orderBy("at").collect() == expected.orderBy("at").collect()


def test_hot_key_is_distributed_across_tasks(events, large_data_paths, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered = (
        OrderedRows.of(events, ["key"], ["at"]).with_running_sum(place=lit(1)).rows()
    )
    partition_stats = (
        numbered.groupBy(spark_partition_id()).agg(count("*"), F.max("place")).collect()
    )
    assert max(row[1] for row in partition_stats) < 0.3 * events.count()


def test_key_can_be_split_across_many_shuffle_partitions(
    spark, large_data_paths, configure
):
    df = spark.range(20_000).withColumn("key", col("id") % 2)
    configure("spark.sql.shuffle.partitions", 1_000)
    ordered = OrderedRows.of(df, ["key"], ["id"])
    configure("spark.sql.shuffle.partitions", 8)
    numbered = ordered.with_running_sum(place=lit(1)).rows()
    assert numbered.filter("place = id DIV 2 + 1").count() == 20_000


def test_only_keys_above_skew_threshold_are_hot(events, large_data_paths):
    hot_keys = find_hot_keys(events, ["key"])
    assert collect_sorted(events.filter(hot_keys.matches).select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert find_hot_keys(events, ["at"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, events, any_paths, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, tag int"
    )
    assert collect_sorted(
        lookup_join(events, lookup_df, ["key"], how)
    ) == collect_sorted(events.join(lookup_df, "key", how))


def test_key_set_split_matches_semi_and_anti_joins(spark, any_paths):
    numbers = [None, -(2**63), 2**63 - 1, 2**32, *range(-600, 600)]
    keys = [(key, number) for key in ("a", "b", None) for number in numbers]
    member_keys = [*keys[:4], *random.Random(6).choices(keys, k=1_500)]
    df, members_df = (
        make_df(spark, rows, "key string, at bigint")
        for rows in (keys * 2, member_keys)
    )
    splits = KeySet.of(members_df, ["key", "at"]).split(df)
    for actual, how in zip(splits, ("left_semi", "left_anti")):
        assert collect_sorted(actual) == collect_sorted(
            df.join(members_df, ["key", "at"], how)
        )


@pytest.mark.parametrize("tolerance", [None, 0, 3])
def test_asof_join_matches_latest_row_within_tolerance(spark, any_paths, tolerance):
    rng = random.Random(3)
    left_rows, right_rows = (
        [(rng.choice("aaaabc"), rng.randrange(100), tag) for tag in range(size)]
        for size in (400, 90)
    )
    input_dfs = (
        make_df(spark, rows, "key string, at bigint, tag bigint")
        for rows in (left_rows, right_rows)
    )
    joined = asof_join(*input_dfs, ["key"], col("at"), col("at"), tolerance)

    def find_latest_match(key, ts):
        min_ts = -1 if tolerance is None else ts - tolerance
        return max(
            (row[1:] for row in right_rows if row[0] == key and min_ts <= row[1] <= ts),
            default=None,
        )

    assert collect_sorted(joined, "tag", "match") == [
        (tag, find_latest_match(key, ts)) for key, ts, tag in left_rows
    ]


def test_histogram_quantiles_are_exact(events, any_paths):
    non_null_events = events.dropna()
    values_by_key = defaultdict(list)
    for row in non_null_events.orderBy("at").collect():
        values_by_key[row.key].append(row.at)
    actual = (
        cumulative_histogram(non_null_events, ["key"], "at")
        .groupBy("key")
        .agg(median("at"), percentile("at", 90))
    )
    assert collect_sorted(actual) == [
        (key, statistics.median(group), group[-(-9 * len(group) // 10) - 1])
        for key, group in sorted(values_by_key.items())
    ]


def test_key_named_other_is_not_merged_into_other_bucket(spark):
    groups = make_df(
        spark, [("Other", 9), ("b", 5), ("a", 5), ("c", 1)], "key string, n bigint"
    )
    actual = top_with_other(groups, "key", 2, [F.sum("n")], most="n")
    assert collect_sorted(actual) == [("Other", None, 6), ("Other", 1, 9), ("a", 2, 5)]
