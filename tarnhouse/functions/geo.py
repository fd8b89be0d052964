"""Geospatial helpers using 3D Cartesian coordinates to avoid pole and antimeridian edge cases.

Chord length increases monotonically with great-circle distance, so either can be used for a
radius search.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_located() -> Column:
    """Check that a row's `latitude` and `longitude` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def position() -> dict[str, Column]:
    """Convert a valid latitude and longitude to Earth-centred `x`, `y` and `z` in kilometres."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def great_circle_km(chord: Column) -> Column:
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * F.asin(F.when(chord > diameter, 1.0).otherwise(chord / diameter))
