"""Great-circle geometry on the mean Earth sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG).
EARTH_RADIUS_KM = 6371.0088


def has_fix(lat: Column, lon: Column) -> Column:
    """A usable position: both coordinates known and not exactly (0.0, 0.0)."""
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def micro_degrees(value: Column) -> Column:
    """Whole micro-degrees of a six-decimal coordinate, rounded exactly."""
    return F.round(value * F.lit(1_000_000)).cast("long")
