"""Tests for fitted models against reference implementations, ground truth and held-out data."""

import random
import statistics
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from tests.builders import readings, collect_sorted
from tests.comparison import connect_duckdb
from windrow import schemas
from windrow.definitions import definition
from windrow.kernels.clipping import clip_histogram
from windrow.kernels.slopes import median_slopes
from windrow.models.anomalies import reading_anomaly_scores
from windrow.models.baselines import station_baselines
from windrow.models.calibration import sensor_network_calibration
from windrow.models.forecasts import (
    forecast_losses,
    forecast_rain,
    message_loss_model,
    rain_nowcast,
)
from windrow.models.training import TRAINING_END
from windrow.sources.tables import read_table

MEASURES = list(schemas.MEASURES)


def run_reference_sql(folder, name):
    return connect_duckdb(folder).sql(definition(name).sql).df()


def reference_sigma_clip(values):
    while True:
        mean = Fraction(sum(values), len(values))
        variance = (
            Fraction(sum(value * value for value in values), len(values)) - mean * mean
        )
        outliers = {
            value for value in set(values) if (value - mean) ** 2 > 9 * variance
        }
        if not outliers:
            return values
        values = [value for value in values if value not in outliers]


def test_value_at_exactly_three_sigma_is_not_clipped():
    assert clip_histogram([(0, 9), (10, 1)]).kept == 10
    assert clip_histogram([(0, 10), (10, 1)]).kept == 10


def test_baselines_match_reference_sigma_clipping(spark, folder):
    stations = run_reference_sql(folder, "distinct_readings").groupby("station_id")
    rows = station_baselines(spark, folder).collect()
    assert len(rows) == 3 * len(stations)
    for row in rows:
        values = stations.get_group(row.station_id)[row.measure].tolist()
        inliers = reference_sigma_clip(values)
        assert (row.kept, row.removed) == (len(inliers), len(values) - len(inliers))
        assert row.mean_value == pytest.approx(statistics.mean(inliers))
        assert row.std_value == pytest.approx(statistics.pstdev(inliers))


series = st.dictionaries(
    st.integers(0, 20_000), st.integers(-600, 600), min_size=2, max_size=40
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(series, min_size=1, max_size=5))
def test_median_slopes_match_brute_force_pairwise_median(series_list):
    points = [np.array(sorted(samples.items())) for samples in series_list]
    expected = [
        statistics.median((b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(xy, 2))
        for xy in points
    ]
    actual = median_slopes([xy[:, 0] for xy in points], [xy[:, 1] for xy in points])
    assert actual.tolist() == expected


def test_anomaly_scores_are_mahalanobis_distances(spark, folder):
    actual = reading_anomaly_scores(spark, folder).toPandas()
    expected_rows = 0
    for station, rows in run_reference_sql(folder, "clocked_readings").groupby(
        "station_id"
    ):
        training = rows[rows.status_timestamp < TRAINING_END][MEASURES].to_numpy(float)
        if len(training) >= 30:
            scored = actual[actual.station_id == station]
            inverse_cov = np.linalg.inv(np.cov(training.T, bias=True) + np.eye(3))
            deviations = scored[MEASURES].to_numpy(float) - training.mean(axis=0)
            distances = np.einsum("ij,jk,ik->i", deviations, inverse_cov, deviations)
            assert scored.score.to_numpy() == pytest.approx(distances, rel=1e-7)
            expected_rows += len(rows) - len(training)
    assert len(actual) == expected_rows > 0
    assert (actual.is_anomaly == (actual.score > 16.27)).all()


def test_calibration_matches_direct_linear_solve(spark, folder):
    rows = run_reference_sql(folder, "clocked_readings").query(
        "30 <= temperature <= 120"
    )
    means = (
        rows.groupby([rows.status_timestamp // 60, "station_id"])
        .temperature.mean()
        .unstack()
    )
    neighbors = run_reference_sql(folder, "nearby_stations").query(
        "distance_km <= 20 and station_id != other_id and source_kind == other_kind == 'sensor'"
    )
    differences = pd.DataFrame(index=means.columns, columns=means.columns, dtype=float)
    for station_id, neighbor_id in zip(neighbors.station_id, neighbors.other_id):
        if station_id in means and neighbor_id in means:
            differences.loc[station_id, neighbor_id] = (
                means[station_id] - means[neighbor_id]
            ).mean()
    adjacency = differences.notna().to_numpy()
    degrees = adjacency.sum(axis=1)
    offsets = np.linalg.solve(np.diag(degrees + 1) - adjacency, differences.sum(axis=1))
    assert collect_sorted(sensor_network_calibration(spark, folder)) == [
        (station, degree, pytest.approx(offset, abs=0.001))
        for station, degree, offset in zip(means.columns, degrees, offsets)
        if degree
    ]


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_rain_labels_reflect_next_minute_humidity(spark, folder):
    rows = run_reference_sql(folder, "clocked_readings")
    is_rainy = (
        rows.groupby(["station_id", rows.status_timestamp // 60 * 60]).humidity.mean()
        > 70
    )
    result = rain_nowcast(spark, folder).where(col("probability").between(0, 1))
    assert collect_sorted(
        result, "station_id", unix_seconds("minute_start"), "rain_next"
    ) == [
        (station, minute, is_rainy[station, minute + 60])
        for station, minute in is_rainy.index
        if minute >= TRAINING_END and (station, minute + 60) in is_rainy.index
    ]


def test_rain_nowcast_beats_base_rate_on_held_out_minutes(spark, sample_folder):
    predictions = rain_nowcast(spark, sample_folder).toPandas()
    assert (
        (predictions.probability - predictions.rain_next) ** 2
    ).mean() <= 0.6 * predictions.rain_next.var(ddof=0)


def test_loss_labels_flag_missing_next_sequence_number(spark, folder):
    rows = run_reference_sql(folder, "clocked_readings").query("s_no >= 1")
    received = set(
        zip(
            *(
                rows[name].tolist()
                for name in ("station_id", "status_timestamp", "s_no")
            )
        )
    )
    result = message_loss_model(spark, folder).where(col("probability").between(0, 1))
    assert collect_sorted(result.drop("probability")) == [
        (
            station,
            ts,
            s_no,
            all((station, ts + delay, s_no + 1) not in received for delay in range(61)),
        )
        for station, ts, s_no in sorted(received)
        if ts >= TRAINING_END
    ]


def test_loss_model_meets_auc_threshold_and_is_calibrated_on_held_out_readings(
    spark, sample_folder
):
    predictions = message_loss_model(spark, sample_folder).toPandas()
    n_lost = predictions.next_lost.sum()
    n_delivered = (~predictions.next_lost).sum()
    rank_sum = predictions.probability.rank()[predictions.next_lost].sum()
    assert (rank_sum - n_lost * (n_lost + 1) / 2) / (n_lost * n_delivered) >= 0.58
    assert predictions.probability.mean() == pytest.approx(
        predictions.next_lost.mean(), abs=0.03
    )


@pytest.mark.parametrize("forecast", [forecast_rain, forecast_losses])
def test_forecasts_do_not_leak_future_data(spark, sample_folder, forecast):
    archive = read_table(spark, sample_folder, "archive_readings")
    until_noon = archive.where(col("status_timestamp") < TRAINING_END + 43_200)
    truncated, full = (
        {row[:-2]: row[-1] for row in collect_sorted(forecast(history))}
        for history in (until_noon, archive)
    )
    assert 0 < len(truncated) < len(full)
    assert truncated == pytest.approx({key: full[key] for key in truncated})
