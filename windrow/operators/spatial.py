"""Spatial joins between stations, implemented as equi-joins on grid cells."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from windrow.functions import geo
from windrow.operators.graphs import component_roots
from windrow.operators.ranking import first_per_key
from windrow.operators.skew import block_join, lookup_join
from windrow.workspace import materialize

FEED_RADIUS_KM = 50.0
NEIGHBOUR_RADIUS_KM = 20.0

# The initial search radius is chosen so that the densest cell holds about this many feeds.
_FEEDS_PER_CELL = 8


def get_station_locations(
    stations_df: DataFrame, source_kind: str | None = None
) -> DataFrame:
    """Return ``station_id`` and ``site`` for stations with valid coordinates.

    If ``source_kind`` is given, only stations of that kind are included.
    """
    filtered_df = (
        stations_df
        if source_kind is None
        else stations_df.filter(col("source_kind") == source_kind)
    )
    return filtered_df.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    ).select("station_id", struct("latitude", "longitude").alias("site"))


def _distance() -> Column:
    return geo.distance_km(col("site"), col("other_site"))


def _explode_cells(
    df: DataFrame, output_col: str, origin_cell: Column, offsets: list[int]
) -> DataFrame:
    return (
        df.withColumn(output_col, origin_cell)
        .withColumn("_offset", explode(lit(offsets)))
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_offset")
    )


def join_within_radius(
    sites_df: DataFrame, other_sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return ``station_id``, ``other_id`` and ``distance_km`` for each pair within the radius."""
    origin_cell = geo.cell(col("site"), radius_km)
    candidates_df = _explode_cells(
        other_sites_df, "cell", origin_cell, geo.cell_offsets(radius_km, radius_km)
    )
    candidates_df = candidates_df.withColumnsRenamed(
        {"station_id": "other_id", "site": "other_site"}
    )
    pairs_df = block_join(
        sites_df.withColumn("cell", origin_cell),
        candidates_df,
        ["cell"],
        _distance() <= radius_km,
    )
    return pairs_df.select("station_id", "other_id", _distance().alias("distance_km"))


def find_nearest_feed(
    sites_df: DataFrame, stations_df: DataFrame, radius_km: float = FEED_RADIUS_KM
) -> DataFrame:
    """Return the ``feed_id`` and ``distance_km`` of each site's nearest feed.

    Ties are broken by the smaller ID, and sites with no feed within the radius are omitted.
    Where feeds are dense, the search starts with a small radius and doubles it for unmatched
    sites, so each site is compared with a few nearby feeds rather than all feeds in its region.
    """
    feeds_df = materialize(
        get_station_locations(stations_df, "feed")
        .groupBy("site")
        .agg(F.min("station_id").alias("station_id"))
    )
    cell_counts_df = feeds_df.groupBy(geo.cell(col("site"), radius_km)).count()
    max_feeds_per_cell = cell_counts_df.agg(F.max("count")).first()[0] or 1
    n_halvings = max(0, math.ceil(math.log(max_feeds_per_cell / _FEEDS_PER_CELL, 4)))
    matched_dfs = []
    for level in range(n_halvings, -1, -1):
        candidates_df = join_within_radius(sites_df, feeds_df, radius_km / 2**level)
        nearest_df = first_per_key(
            candidates_df, ["station_id"], ["distance_km", "other_id"]
        )
        matched_dfs.append(materialize(nearest_df))
        sites_df = sites_df.join(matched_dfs[-1], "station_id", "left_anti")
    return reduce(DataFrame.unionByName, matched_dfs).withColumnRenamed(
        "other_id", "feed_id"
    )


def with_area(
    points_df: DataFrame, group_cols: Sequence[str], radius_km: float
) -> DataFrame:
    """Add ``area``, a connected component ID per group, linking points within the radius.

    Cells are small enough that all points in a cell are connected. The graph is therefore built
    on cells, whose number is bounded by the surface of the Earth. A cell's bounding box usually
    determines whether a site is within range of that cell's sites. Only cell pairs left
    unresolved are compared site by site with a block semi-join, so no point pairs are produced.
    """
    edge_km = geo.clique_edge_km(radius_km)
    site = col("site")
    points_df = materialize(points_df.withColumn("cell", geo.cell(site, edge_km)))
    sites_df = points_df.select(*group_cols, "cell", "site").distinct()
    target_keys = [*group_cols, "other"]
    targets_df = sites_df.toDF(*target_keys, "other_site")
    bbox = geo.bounding_box(col("other_site")).alias("box")
    # A chord is shorter than its arc, and the diagonal of a cell is within the radius.
    min_distance_km, max_distance_km = geo.box_distances_km(site, col("box"))
    is_possible_match = min_distance_km <= radius_km
    is_definite_match = max_distance_km <= edge_km * math.sqrt(3)

    forward_offsets = [
        offset for offset in geo.cell_offsets(edge_km, radius_km) if offset > 0
    ]
    neighbours_df = _explode_cells(
        points_df.select("cell", "site").distinct(),
        "other",
        col("cell"),
        forward_offsets,
    )
    neighbours_df = lookup_join(
        neighbours_df, targets_df.groupBy("other").agg(bbox), ["other"]
    ).filter(is_possible_match)
    candidates_df = lookup_join(sites_df, neighbours_df.drop("box"), ["cell", "site"])
    candidates_df = materialize(
        lookup_join(
            candidates_df, targets_df.groupBy(*target_keys).agg(bbox), target_keys
        )
        .filter(is_possible_match)
        .select(
            *group_cols,
            col("cell").alias("node"),
            "other",
            "site",
            is_definite_match.alias("is_sure")
        )
    )
    edge_cols = [*group_cols, "node", "other"]
    definite_edges_df = candidates_df.filter("is_sure").select(*edge_cols).distinct()
    unresolved_df = lookup_join(
        candidates_df, definite_edges_df, edge_cols, "left_anti"
    )
    confirmed_df = block_join(
        unresolved_df, targets_df, target_keys, _distance() <= radius_km, "left_semi"
    )
    edges_df = materialize(
        definite_edges_df.union(confirmed_df.select(*edge_cols).distinct())
    )
    roots_df = component_roots(edges_df, group_cols).withColumnRenamed("node", "cell")
    return (
        lookup_join(points_df, roots_df, [*group_cols, "cell"], "left")
        .withColumn("area", coalesce("root", "cell"))
        .drop("root", "cell")
    )
