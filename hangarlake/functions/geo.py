"""Geospatial expressions for points and polygon rings, with latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_point(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are in range; null if a null coordinate leaves the result unknown."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula; null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    )
    # For antipodal points, floating-point error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.pi() / 2)


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Convert a point to a Cartesian unit vector, avoiding discontinuities at the antimeridian and the poles."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def ring_contains(ring: Column, lat: Column, lon: Column) -> Column:
    """Run a planar even-odd point-in-polygon test against an implicitly closed array of ``(lat, lon)`` vertices."""

    def crosses_eastward_ray(start: Column, index: Column) -> Column:
        end = F.get(ring, (index + 1) % F.size(ring))
        edge_lon = start.lon + (end.lon - start.lon) * F.try_divide(
            lat - start.lat, end.lat - start.lat
        )
        return ((start.lat > lat) != (end.lat > lat)) & (lon < edge_lon)

    return F.size(F.filter(ring, crosses_eastward_ray)) % 2 == 1
