"""Test graph and spatial operators against brute-force implementations."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    spark_partition_id,
    struct,
)

from tests.builders import make_df, collect_sorted
from windrow import schemas
from windrow.operators.spatial import (
    get_station_locations,
    find_nearest_feed,
    with_area,
    join_within_radius,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def great_circle_km(station_a, station_b):
    def to_unit_vector(station):
        latitude, longitude = map(math.radians, station[3:])
        cos_lat = math.cos(latitude)
        return (
            cos_lat * math.cos(longitude),
            cos_lat * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(station_a), to_unit_vector(station_b)) / 2)
    )


@pytest.fixture(scope="module")
def stations():
    """Return sparse station clusters at the antimeridian and North Pole, plus a dense cluster."""
    rng = random.Random(6)
    sites = [
        (rng.uniform(9, 11), (rng.uniform(179, 181) + 180) % 360 - 180)
        for _ in range(120)
    ]
    sites += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(60)]
    sites += [(rng.gauss(10, 0.002), rng.gauss(179.5, 0.002)) for _ in range(120)]
    kinds = ["sensor", "sensor", "feed"]
    return [(n, rng.choice(kinds), 1, *site) for n, site in enumerate(sites)]


def test_radius_join_finds_all_neighbours(spark, stations, any_paths):
    sites = get_station_locations(make_df(spark, stations, schemas.STATION_SCHEMA))
    result = join_within_radius(sites, sites, 20).filter("station_id < other_id")
    expected = [
        (a[0], b[0])
        for a, b in combinations(stations, 2)
        if great_circle_km(a, b) <= 20
    ]
    assert collect_sorted(result, "station_id", "other_id") == expected


def make_site_cluster(spark, n_sites, latitude, longitude):
    site = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return spark.range(n_sites).select(
        col("id").alias("station_id"), site.alias("site")
    )


def test_radius_join_balances_dense_cluster_across_partitions(spark):
    sites = make_site_cluster(spark, 3_000, 48 + col("id") / 1e6, lit(11.0))
    pair_counts = (
        join_within_radius(sites, sites, 20).groupBy(spark_partition_id()).count()
    )
    fractions = [count / 9_000_000 for _, count in pair_counts.collect()]
    assert sum(fractions) == pytest.approx(1) and max(fractions) < 1.3 / 8


@pytest.mark.parametrize(("gap_km", "n_areas"), [(19.99, 1), (20.01, 2)])
def test_clusters_dense_parallel_lines_when_bounding_boxes_are_inconclusive(
    spark, gap_km, n_areas
):
    parallel_offset = floor(col("id") / 2) * 4e-5
    line_id = col("id") % 2
    normal_offset = line_id * math.degrees(gap_km / 6371) / math.sqrt(2)
    sites = make_site_cluster(
        spark,
        2_000,
        0.01 + parallel_offset + normal_offset,
        0.01 + parallel_offset - normal_offset,
    )
    result = with_area(sites.withColumn("turn", lit(0)), ["turn"], 20)
    assert result.select("area").distinct().count() == n_areas


def test_expanding_radius_search_finds_nearest_feed(spark, stations):
    stations_df = make_df(spark, stations, schemas.STATION_SCHEMA)
    feeds = [station for station in stations if station[1] == "feed"]
    nearest = {
        s[0]: min((great_circle_km(s, feed), feed[0]) for feed in feeds)
        for s in stations
    }
    expected = [(station, feed) for station, (km, feed) in nearest.items() if km <= 50]
    assert (
        collect_sorted(
            find_nearest_feed(get_station_locations(stations_df), stations_df),
            "station_id",
            "feed_id",
        )
        == expected
    )


def test_areas_match_connected_components_of_pairs_within_radius(
    spark, stations, any_paths
):
    points = get_station_locations(make_df(spark, stations, schemas.STATION_SCHEMA))
    result = with_area(points.withColumn("turn", col("station_id") % 2), ["turn"], 20)
    areas = result.groupBy("turn", "area").agg(collect_set("station_id")).collect()
    pairs = combinations(stations, 2)
    edges = [
        (a[0], b[0])
        for a, b in pairs
        if a[0] % 2 == b[0] % 2 and great_circle_km(a, b) <= 20
    ]
    expected = reference_components(range(len(stations)), edges).values()
    assert {frozenset(area[2]) for area in areas} == set(map(frozenset, expected))
