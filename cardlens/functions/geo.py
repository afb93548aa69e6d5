"""Great-circle distances between coordinates given in degrees.

Coordinates are first converted to unit vectors with ``position``. That step does nearly all the trigonometry
and can be precomputed per customer or merchant instead of per transaction.
"""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Check whether latitude and longitude are in range. The result is null or false if either is null."""
    return col(lat).between(-90, 90) & col(lng).between(-180, 180)


def position(lat: str, lng: str) -> Column:
    """Convert coordinates to an (x, y, z) unit vector struct, or null if either is null or out of range."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    vector = (cos(lat_rad) * cos(lng_rad), cos(lat_rad) * sin(lng_rad), sin(lat_rad))
    return when(
        is_valid_coordinate(lat, lng),
        struct(*(value.alias(axis) for value, axis in zip(vector, _AXES, strict=True))),
    )


def home_position() -> Column:
    """Return the customer's home position, aliased as ``home``."""
    return position("lat", "lng").alias("home")


def shop_position() -> Column:
    """Return the merchant's position, aliased as ``shop``."""
    return position("merch_lat", "merch_lng").alias("shop")


def great_circle_km(start: str, end: str) -> Column:
    """Compute the distance between two position columns using atan2, which is numerically stable at any distance."""

    def norm(components: list[Column]) -> Column:
        return sqrt(sum(component * component for component in components))

    pairs = [(col(start)[axis], col(end)[axis]) for axis in _AXES]
    return (
        2
        * EARTH_RADIUS_KM
        * atan2(norm([a - b for a, b in pairs]), norm([a + b for a, b in pairs]))
    )
