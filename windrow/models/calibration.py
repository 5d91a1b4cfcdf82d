"""Estimate sensor temperature offsets from differences between neighbouring sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    struct,
    try_divide,
)

from windrow.functions.epoch import HOUR, MINUTE, floor_div
from windrow.functions.weather import in_sensor_range
from windrow.operators.graphs import solve_ridge_laplacian
from windrow.operators.readings import filter_timestamped, distinct_readings
from windrow.operators.skew import LookupTable
from windrow.operators.spatial import (
    NEIGHBOUR_RADIUS_KM,
    get_station_locations,
    join_within_radius,
)
from windrow.sources.tables import read_table
from windrow.workspace import materialize

TOLERANCE_F = 0.0005


def compute_neighbour_differences(
    archive: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute the mean temperature ``difference`` between nearby sensors over shared minutes.

    Each edge appears once, with ``node`` < ``other``. A sensor's per-minute means are packed into
    one map per hour, so each edge is joined once per hour rather than once per reading.
    """
    means_by_hour = LookupTable.of(
        distinct_readings(
            filter_timestamped(archive).filter(in_sensor_range("temperature"))
        )
        .groupBy("station_id", floor_div("status_timestamp", MINUTE).alias("minute"))
        .agg(avg("temperature").alias("mean"))
        .groupBy("station_id", floor_div("minute", HOUR // MINUTE).alias("hour"))
        .agg(map_from_entries(collect_list(struct("minute", "mean"))).alias("means"))
    )
    sensors = materialize(
        get_station_locations(stations, "sensor").join(
            means_by_hour.table, "station_id", "left_semi"
        )
    )
    edges = (
        join_within_radius(sensors, sensors, radius_km)
        .select(col("station_id").alias("node"), col("other_id").alias("other"))
        .filter(col("node") < col("other"))
    )
    differences = map_zip_with(
        "means", "other_means", lambda _, left, right: left - right
    )
    total = aggregate("gaps", lit(0.0), lambda acc, x: acc + x)
    node_means = means_by_hour.select(col("station_id").alias("node"), "hour", "means")
    neighbour_means = means_by_hour.select(
        expr("station_id AS other"), "hour", expr("means AS other_means")
    )
    return (
        neighbour_means.join(node_means.join(edges, ["node"]), ["other", "hour"])
        .withColumn("gaps", array_compact(map_values(differences)))
        .groupBy("node", "other")
        .agg(try_divide(F.sum(total), F.sum(size("gaps"))).alias("difference"))
        .dropna()
    )


def fit_sensor_offsets(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit offsets jointly over all edges, with ridge regularization for a unique solution."""
    offsets = solve_ridge_laplacian(
        compute_neighbour_differences(archive, stations), TOLERANCE_F
    )
    return offsets.toDF("station_id", "neighbours", "offset_f")


def sensor_network_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate globally consistent temperature offsets for all sensors that have a neighbour."""
    archive = read_table(spark, data_dir, "archive_readings")
    return fit_sensor_offsets(archive, read_table(spark, data_dir, "stations"))
