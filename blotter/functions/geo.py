"""Geospatial functions that assume a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numbers import clamp, is_finite

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km. Null unless all coordinates are finite; never NaN."""

    def haversine(start: Column, end: Column) -> Column:
        return F.pow(F.sin(F.radians(end * 0.5 - start * 0.5)), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord_squared = haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2)
    half_chord = F.sqrt(clamp(half_chord_squared, 0.0, 1.0))
    all_finite = is_finite(lat1) & is_finite(lon1) & is_finite(lat2) & is_finite(lon2)
    return F.when(all_finite, 2 * EARTH_RADIUS_KM * F.asin(half_chord))


def bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the initial bearing from point 1 to point 2, in radians clockwise from north."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    delta_lon = F.radians(lon2 - lon1)
    north_component = F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(
        delta_lon
    )
    return F.atan2(F.sin(delta_lon) * F.cos(phi2), north_component)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector, avoiding special cases at the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
