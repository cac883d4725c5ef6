"""Helpers for local planar grid coordinates, given as easting and northing in whole metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column


def has_location(
    east: ColumnOrName = "este_m", north: ColumnOrName = "norte_m"
) -> Column:
    """Return whether both coordinates are present. (0, 0) is a sentinel for a missing location."""
    east, north = column(east), column(north)
    return east.isNotNull() & north.isNotNull() & ((east != 0) | (north != 0))


def cell_index(value: ColumnOrName, width: int) -> Column:
    """Compute `floor(value / width)` in integer arithmetic, which stays exact for large values."""
    value = column(value).cast("long")
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width))
