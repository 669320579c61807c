"""Distances and grid cells on a spherical earth. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_000


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges, inclusive."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def haversine_metres(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the haversine distance in metres, which is numerically stable for nearby points."""
    lat_term = sin(radians(latitude_b - latitude_a) / 2)
    lon_term = sin(radians(longitude_b - longitude_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_metres(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to earth-centred x, y, z. A grid on these axes is continuous across the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_METRES * cos(radians(latitude))
    return (
        axis_distance * cos(radians(longitude)),
        axis_distance * sin(radians(longitude)),
        EARTH_RADIUS_METRES * sin(radians(latitude)),
    )
