"""Coordinates: Swiss LV95 grid to WGS84 and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def lv95_to_wgs84(east: Column, north: Column) -> tuple[Column, Column]:
    """Approximate LV95 metres -> (longitude, latitude) in degrees, 6 decimals.

    The published polynomial of the Swiss federal survey; about 1 m accurate.
    """
    u = (east.cast("double") - F.lit(2600000.0)) / F.lit(1e6)
    v = (north.cast("double") - F.lit(1200000.0)) / F.lit(1e6)
    lon = (F.lit(2.6779094)
           + F.lit(4.728982) * u
           + F.lit(0.791484) * u * v
           + F.lit(0.1306) * u * v * v
           - F.lit(0.0436) * u * u * u) * F.lit(100) / F.lit(36)
    lat = (F.lit(16.9023892)
           + F.lit(3.238272) * v
           - F.lit(0.270978) * u * u
           - F.lit(0.002528) * v * v
           - F.lit(0.0447) * u * u * v
           - F.lit(0.0140) * v * v * v) * F.lit(100) / F.lit(36)
    return F.round(lon, 6), F.round(lat, 6)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
