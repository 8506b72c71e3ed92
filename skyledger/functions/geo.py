"""Spherical geometry expressions.

A point is a struct of latitude, longitude and Earth-centered Cartesian coordinates in km. Grid
cells are cubes in that coordinate system, so the antimeridian and poles need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def point(latitude: Column, longitude: Column) -> Column:
    """Build a point struct from a latitude and longitude in degrees."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return F.struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        (xy_radius * F.cos(F.radians(longitude))).alias("x"),
        (xy_radius * F.sin(F.radians(longitude))).alias("y"),
        (EARTH_RADIUS_KM * F.sin(F.radians(latitude))).alias("z"),
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    hav_lat = _haversine(b["latitude"] - a["latitude"])
    hav_lon = _haversine(b["longitude"] - a["longitude"])
    hav_angle = (
        hav_lat
        + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * hav_lon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))


def max_longitude_delta(
    latitude: Column, other_latitude: Column, distance_km: float
) -> Column:
    """Return the maximum longitude difference, in degrees, for points within `distance_km`.

    One point lies at `latitude` and the other at `other_latitude`.
    """
    hav_angle = math.sin(distance_km / EARTH_RADIUS_KM / 2) ** 2
    lon_term = F.greatest(hav_angle - _haversine(other_latitude - latitude), F.lit(0.0))
    hav_lon = F.try_divide(
        lon_term, F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    )
    return F.degrees(2 * F.asin(F.sqrt(F.least(hav_lon, F.lit(1.0)))))


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def grid_cell(position: Column, cell_size_km: float) -> Column:
    """Return the indices of the cubic grid cell that contains `position`."""
    return F.struct(
        *[F.floor(position[axis] / cell_size_km).alias(axis) for axis in AXES]
    )


def point_box(position: Column) -> Column:
    """Return the bounding box of a single point."""
    return F.struct(position.alias("low"), position.alias("high"))


def bounding_box(position: Column) -> Column:
    """Aggregate a group's points into their axis-aligned bounding box."""
    min_corner = F.struct(*[F.min(position[axis]).alias(axis) for axis in AXES])
    max_corner = F.struct(*[F.max(position[axis]).alias(axis) for axis in AXES])
    return F.struct(min_corner.alias("low"), max_corner.alias("high"))


def min_chord_km(a: Column, b: Column) -> Column:
    """Return a lower bound on the Euclidean distance between points in boxes `a` and `b`."""
    return _length([F.greatest(*_axis_gaps(a, b, axis), F.lit(0.0)) for axis in AXES])


def max_chord_km(a: Column, b: Column) -> Column:
    """Return an upper bound on the Euclidean distance between points in boxes `a` and `b`."""
    return _length([F.least(*_axis_gaps(a, b, axis)) for axis in AXES])


def _axis_gaps(a: Column, b: Column, axis: str) -> tuple[Column, Column]:
    return a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis]


def _length(components: list[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in components)
    return F.sqrt(x + y + z)


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
