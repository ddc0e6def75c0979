"""Geographic coordinates (in degrees) and distances (in kilometres)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(prefix: str = "") -> Column:
    """Check whether ``<prefix>lat`` and ``<prefix>lng`` are in range. The result is never null."""
    in_range = F.col(f"{prefix}lat").between(-90, 90) & F.col(f"{prefix}lng").between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Compute the haversine distance between two points."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lng_term = F.sin(F.radians(lng2 - lng1) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def edge_length_km() -> Column:
    """Compute edge length from ``src_`` and ``dst_`` coordinates, or null if either is invalid."""
    length = great_circle_km(*map(F.col, ("src_lat", "src_lng", "dst_lat", "dst_lng")))
    return F.when(has_valid_coordinates("src_") & has_valid_coordinates("dst_"), length)
