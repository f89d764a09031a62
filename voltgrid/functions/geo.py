"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dphi = F.sin(F.radians(lat2 - lat1) / 2.0)
    half_dlmb = F.sin(F.radians(lon2 - lon1) / 2.0)
    a = half_dphi * half_dphi + F.cos(phi1) * F.cos(phi2) * half_dlmb * half_dlmb
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a)))


def rounded_km(distance: Column) -> Column:
    """Distance rounded half-up to 0.01 km, as shown and as ranked."""
    return F.floor(distance * 100.0 + 0.5) / 100.0


def valid_coordinates(lon: Column, lat: Column) -> Column:
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
