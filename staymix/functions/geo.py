"""Geospatial expressions using a spherical Earth model.

Grids use 3D Cartesian coordinates rather than degrees, so the poles and the antimeridian need no special handling.
Euclidean distance never exceeds great-circle distance, so a search by Euclidean distance has no false negatives.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Added to search bounds so that floating-point error cannot exclude a point exactly on the boundary.
TOLERANCE_KM = 1e-9


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are in range and not the (0, 0) placeholder for an unknown location."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def make_geo_point() -> Column:
    """Build a struct of `latitude`, `longitude` and the Cartesian coordinates (x, y, z) in kilometres."""
    lat_rad = F.radians("latitude")
    lon_rad = F.radians("longitude")
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        "latitude",
        "longitude",
        *((EARTH_RADIUS_KM * u).alias(axis) for u, axis in zip(unit_vector, AXES))
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points in kilometres."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(b[field] - a[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def grid_cell_key(point: Column, cell_size_km: float) -> Column:
    """Return the key of the 3D grid cell containing a point."""
    return F.xxhash64(*(F.floor(point[axis] / cell_size_km) for axis in AXES))


def neighbour_cell_keys(point: Column, cell_size_km: float) -> Column:
    """Return the keys of the eight grid cells that cover everything within half the cell size of a point."""
    min_indices = [F.floor(point[axis] / cell_size_km - 0.5) for axis in AXES]
    cells = product(*((index, index + 1) for index in min_indices))
    return F.array(*(F.xxhash64(*cell) for cell in cells))


def cell_size_for_radius(radius_km: float) -> float:
    """Return the cell size at which `neighbour_cell_keys` covers at least `radius_km`."""
    return 2 * (radius_km + TOLERANCE_KM)
