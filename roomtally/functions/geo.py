"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees.

    The result is null if any coordinate is null or non-finite.
    """
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    lat1 = F.radians(from_latitude)
    lat2 = F.radians(to_latitude)
    delta_lon = F.radians(to_longitude) - F.radians(from_longitude)
    hav_angle = _haversine(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * _haversine(
        delta_lon
    )
    # For antipodal points, rounding error can push the value above 1, where arcsine is undefined.
    clamped = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0))
    diameter = 2 * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]
    return F.when(
        hav_angle.isNotNull() & ~F.isnan(hav_angle), diameter * F.asin(F.sqrt(clamped))
    )


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
