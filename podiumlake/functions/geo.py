"""Coordinate conversions and distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Return true if both coordinates are non-null and within range."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def to_unit_vector(lat: str, lon: str) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding edge cases at the poles and the antimeridian.

    Equivalent coordinates, such as longitudes 180 and -180, produce exactly the same vector.
    """
    lon_rad = radians(
        when(F.abs(lat) == 90, 0.0).when(col(lon) == -180, 180.0).otherwise(col(lon))
    )
    lat_rad = radians(lat)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def to_lat_lon(x: float, y: float, z: float) -> tuple[float, float]:
    """Convert a Cartesian vector to latitude and longitude."""
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Compute the haversine distance between two points. Identical coordinates return exactly 0."""

    def haversine(start: str, end: str) -> Column:
        return sin(radians(col(end) - col(start)) / 2) ** 2

    term = haversine(lat, other_lat) + cos(radians(lat)) * cos(
        radians(other_lat)
    ) * haversine(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(term, lit(1.0))))
