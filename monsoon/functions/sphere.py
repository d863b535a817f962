"""Distances between places given by latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Shortest way over the ground between two places, by the haversine formula."""
    across = F.sin(F.radians(lat_b - lat_a) / 2)
    along = F.sin(F.radians(lon_b - lon_a) / 2)
    half_chord = across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half_chord)))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """The place as a point on a sphere of radius 1, where neither poles nor the date line are special."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
