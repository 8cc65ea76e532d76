"""Positions on the globe and the distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def usable_position(lat: Column, lon: Column) -> Column:
    """Whether a position in degrees lies on the globe; NULL parts and 0/0, which stands for none, do not."""
    return F.coalesce(F.abs(lat).between(0, 90) & F.abs(lon).between(0, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Kilometres between two positions in degrees along the surface of a sphere; NULL if any part is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def grid_cell(lat: Column, lon: Column, size_km: float) -> list[Column]:
    """The cube of a grid through the globe that holds a position, as three whole numbers.

    Positions up to ``size_km`` apart lie in the same cube or in neighbouring ones, at the poles and
    across the date line too.
    """
    x = F.cos(F.radians(lat)) * F.cos(F.radians(lon))
    y = F.cos(F.radians(lat)) * F.sin(F.radians(lon))
    # A cube is a millionth wider, so that rounding can't put a neighbour out of reach.
    return [F.floor(F.lit(EARTH_RADIUS_KM / size_km / (1 + 1e-6)) * c).cast("int") for c in (x, y, F.sin(F.radians(lat)))]


# The same rules in DuckDB's SQL, for the reference queries of the jobs that use them.
USABLE_POSITION_SQL = "coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false)"


def great_circle_sql(a: str, b: str) -> str:
    """Kilometres between the positions of the rows ``a`` and ``b``."""
    half = lambda part: f"pow(sin(radians({b}.{part} - {a}.{part}) / 2), 2)"
    return f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least(1, {half('lat')} + cos(radians({a}.lat)) * cos(radians({b}.lat)) * {half('lon')})))"
