"""Geospatial expressions for coordinates in degrees, using the Web Mercator spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName

EARTH_RADIUS_M = 6378137.0


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are in range. This also rejects NaN, infinities and the sentinel value."""
    return (F.abs(latitude) < 90) & (F.abs(longitude) <= 180)


def web_mercator(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Return EPSG:3857 ``x`` and ``y`` in metres for ``withColumns``. Both are null for invalid coordinates."""
    is_valid = is_valid_position(latitude, longitude)
    northing = F.log(F.tan(F.radians(latitude) / 2 + math.pi / 4))
    return {
        "x": F.when(is_valid, F.radians(longitude) * EARTH_RADIUS_M),
        "y": F.when(is_valid, northing * EARTH_RADIUS_M),
    }


def great_circle_m(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the great-circle distance in metres. The haversine formula stays accurate over short distances."""
    lat1_rad = F.radians(latitude)
    lat2_rad = F.radians(to_latitude)
    sin_half_dlat = F.sin((lat2_rad - lat1_rad) / 2)
    sin_half_dlon = F.sin((F.radians(to_longitude) - F.radians(longitude)) / 2)
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat
        + F.cos(lat1_rad) * F.cos(lat2_rad) * sin_half_dlon * sin_half_dlon
    )
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_M
    )


def geocentric_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z`` in metres, avoiding special cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }
