"""Coordinate checks and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseworks.functions.text import to_number

# City bounding box in decimal degrees (inclusive).
LAT_MIN, LAT_MAX = 39.60, 39.92
LON_MIN, LON_MAX = -105.12, -104.59

# Grid cell size for hotspots, in degrees (about half a kilometre).
CELL_DEGREES = 0.005


def to_finite_double(col: Column) -> Column:
    """Text as a double; non-numbers, NaN and infinities give null."""
    d = to_number(col)
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def coordinate_reason(lat: Column, lon: Column) -> Column:
    """'missing', 'copy', 'outside' or 'ok' for a numeric coordinate pair."""
    return (F.when(lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0), F.lit("missing"))
            .when(lon == lat, F.lit("copy"))
            .when(~lat.between(LAT_MIN, LAT_MAX) | ~lon.between(LON_MIN, LON_MAX), F.lit("outside"))
            .otherwise(F.lit("ok")))


def grid_cell(col: Column, size: float = CELL_DEGREES) -> Column:
    """Centre of the grid cell, ``round(x / size) * size`` with halves away from zero."""
    return F.round(col / F.lit(size)) * F.lit(size)
