"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgrain.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between points in degrees, or null if a coordinate is null or not finite."""
    lat_a_rad = F.radians(lat_a)
    lat_b_rad = F.radians(lat_b)
    lat_term = F.pow(F.sin((lat_b_rad - lat_a_rad) / 2), 2)
    lng_term = F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2)
    haversine = F.abs(lat_term + F.cos(lat_a_rad) * F.cos(lat_b_rad) * lng_term)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(haversine < float("inf"), distance)
