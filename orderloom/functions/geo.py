"""Geographic distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.009
NEGLIGIBLE_KM = 0.001


def haversine_km(origin: Column, destination: Column) -> Column:
    """Great-circle distance between two (latitude, longitude) structs in degrees; null if either is null."""
    lat_from = radians(origin["latitude"])
    lat_to = radians(destination["latitude"])
    delta_lon = radians(destination["longitude"] - origin["longitude"])
    haversine = _haversine(lat_to - lat_from) + cos(lat_from) * cos(
        lat_to
    ) * _haversine(delta_lon)
    # For antipodal points, rounding error can push the haversine slightly above 1.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def offset_km(origin: Column, destination: Column) -> Column:
    """Distance from a centroid. Values below :data:`NEGLIGIBLE_KM` are floating-point summation error and become 0."""
    distance_km = haversine_km(origin, destination)
    return (distance_km >= NEGLIGIBLE_KM).cast("int") * distance_km


def _haversine(angle: Column) -> Column:
    half_chord = sin(angle / 2)
    return half_chord * half_chord
