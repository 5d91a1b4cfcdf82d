"""Great-circle distances and a spatial grid index that turns proximity joins into equi-joins.

The grid uses 3D Cartesian cells instead of latitude and longitude bands, so the antimeridian and
the poles need no special handling. A *site* is a struct of ``latitude`` and ``longitude``.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0

_CELLS_PER_AXIS = 1 << 21


def distance_km(site_a: Column, site_b: Column) -> Column:
    """Return the haversine distance between two sites."""

    def haversine(coordinate: str) -> Column:
        return sin(radians(site_b[coordinate] - site_a[coordinate]) / 2) ** 2

    cos_lat_product = cos(radians(site_a["latitude"])) * cos(
        radians(site_b["latitude"])
    )
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_central_angle, lit(1.0))))


def position_km(site: Column) -> list[Column]:
    """Convert a site to Earth-centered Cartesian coordinates (x, y, z)."""
    latitude = radians(site["latitude"])
    longitude = radians(site["longitude"])
    axes = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return [axis * EARTH_RADIUS_KM for axis in axes]


def bounding_box(site: Column) -> Column:
    """Aggregate sites into a bounding box with a [min, max] pair per Cartesian axis."""
    return array(*(array(F.min(axis), F.max(axis)) for axis in position_km(site)))


def box_distances_km(site: Column, box: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a site to a bounding box."""
    deltas = [
        (box[i][0] - axis, axis - box[i][1]) for i, axis in enumerate(position_km(site))
    ]
    min_squared_distance = sum(greatest(*delta, lit(0.0)) ** 2 for delta in deltas)
    return sqrt(min_squared_distance), sqrt(sum(least(*delta) ** 2 for delta in deltas))


def cell(site: Column, edge_km: float) -> Column:
    """Return the ID of the grid cell containing a site, for the given cell edge length."""
    x, y, z = (floor(axis / edge_km) for axis in position_km(site))
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def cell_offsets(edge_km: float, radius_km: float) -> list[int]:
    """Return the ID offsets of all cells that may contain a site within the radius, including 0."""
    radius_cells = math.ceil(radius_km / edge_km)
    offsets = product(range(-radius_cells, radius_cells + 1), repeat=3)
    return [(x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z for x, y, z in offsets]


def clique_edge_km(radius_km: float) -> float:
    """Return an edge length at which all sites in a cell are within the radius of each other."""
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    return 0.999 * chord / math.sqrt(3)
