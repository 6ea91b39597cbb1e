"""Great-circle geometry on a sphere of radius 6371.0 km."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def usable_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Coordinates that can be placed: present, not the bogus 0,0, in range."""
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & ~((la == 0) & (lo == 0))
        & la.between(-90, 90)
        & lo.between(-180, 180)
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length between points is monotone in
    great-circle distance, which lets a 3-D grid find neighbours exactly."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def km_to_chord(km: float) -> float:
    import math

    return 2.0 * math.sin(km / (2.0 * EARTH_RADIUS_KM))


def chord_to_km(chord: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2))
