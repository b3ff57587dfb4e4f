"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are present and in range; never null."""
    return ((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)).eqNullSafe(True)


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the haversine distance in km, which is exactly 0 for identical coordinates."""
    lat_term = F.pow(sin(radians(other_latitude - latitude) / 2), 2)
    lon_term = F.pow(sin(radians(other_longitude - longitude) / 2), 2)
    haversine = (
        lat_term + cos(radians(latitude)) * cos(radians(other_latitude)) * lon_term
    )
    # Clamp to 1, since rounding can push the haversine of antipodal points slightly above it.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to geocentric (x, y, z), which avoids edge cases at the poles and the date line."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return (
        axis_distance * cos(radians(longitude)),
        axis_distance * sin(radians(longitude)),
        EARTH_RADIUS_KM * sin(radians(latitude)),
    )
