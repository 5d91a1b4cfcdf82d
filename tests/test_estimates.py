"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds, when

from tests.builders import collect_sorted
from windrow.functions.epoch import DAY, HOUR
from windrow.jobs.summaries import approx_active_stations
from windrow.operators.readings import filter_timestamped
from windrow.plans.topic import approx_heavy_senders, find_heavy_hitters
from windrow.plans.weather import approx_weather_quantiles
from windrow.schemas import READING_KEY
from windrow.sources.tables import read_table


def test_distinct_counts_are_within_five_percent(spark, folder):
    documents = filter_timestamped(read_table(spark, folder, "index_documents"))
    readings_by_period = defaultdict(list)
    for station, s_no, timestamp in collect_sorted(
        documents.select(*READING_KEY).dropna()
    ):
        period_starts = {
            "hour": timestamp - timestamp % HOUR,
            "day": timestamp - timestamp % DAY,
            "all": None,
        }
        for period in period_starts.items():
            readings_by_period[period].append((station, s_no, timestamp))
    result = approx_active_stations(spark, folder).withColumn(
        "at", unix_seconds("period_start")
    )
    actual = {(row.grain, row.at): row for row in result.collect()}
    assert actual.keys() == readings_by_period.keys()
    for period, readings in readings_by_period.items():
        stations = {station for station, *_ in readings}
        assert actual[period].documents == len(readings)
        assert actual[period].stations_estimate == pytest.approx(
            len(stations), rel=0.05, abs=2
        )
        assert actual[period].readings_estimate == pytest.approx(
            len(set(readings)), rel=0.05, abs=2
        )


def test_percentile_ranks_are_within_one_percent(spark, folder):
    stations = (
        read_table(spark, folder, "archive_readings").toPandas().groupby("station_id")
    )
    rows = approx_weather_quantiles(spark, folder).collect()
    assert len(rows) == 12 * len(stations)
    for row in rows:
        values = stations.get_group(row.station_id)[row.measure].to_numpy()
        assert row.readings == len(values) and row.estimate in values
        assert 100 * np.mean(values <= row.estimate) >= row.pct - 1
        assert 100 * np.mean(values < row.estimate) <= row.pct + 1


def assert_heavy_hitters(result, records):
    counts = Counter(
        dict(records.dropna(subset="msg_key").groupBy("msg_key").count().collect())
    )
    total, rows = counts.total(), result.collect()
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for key, estimate, total_rows in rows:
        assert total_rows == total and counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_finds_heavy_hitters_in_topic(spark, folder):
    records = read_table(spark, folder, "status_messages")
    assert_heavy_hitters(approx_heavy_senders(spark, folder), records)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 200 < 20, -(row_id % 200))
        .when(row_id % 260 == 30, -99)
        .otherwise(row_id)
    )
    records = spark.range(600_000, numPartitions=6).select(
        key.cast("string").alias("msg_key")
    )
    assert_heavy_hitters(find_heavy_hitters(records), records)
