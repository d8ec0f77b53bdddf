"""Points, distances and a spatial grid index on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    ceil,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sequence,
    shiftleft,
    sin,
    sqrt,
    struct,
    when,
)

from blotter.functions.parsing import ColumnOrName, as_column

# The Earth's mean radius in metres.
EARTH_RADIUS_M = 6_371_008.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a `struct<x, y>` point, longitude first; null if either coordinate is null."""
    x, y = as_column(x), as_column(y)
    return when(x.isNotNull() & y.isNotNull(), struct(x.alias("x"), y.alias("y")))


def unit_vector(lon: ColumnOrName, lat: ColumnOrName) -> dict[str, Column]:
    """Convert a position to a Cartesian unit vector `u, v, w`, with `w` towards the north pole."""
    lon, lat = radians(lon), radians(lat)
    return {"u": cos(lat) * cos(lon), "v": cos(lat) * sin(lon), "w": sin(lat)}


def normalize_lon_lat(lon: ColumnOrName, lat: ColumnOrName) -> list[Column]:
    """Wrap out-of-range coordinates so that `lon` is in [-180, 180] and `lat` in [-90, 90]."""
    u, v, w = unit_vector(lon, lat).values()
    in_range = (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    wrapped_lon = degrees(atan2(v, u))
    wrapped_lat = degrees(atan2(w, hypot(u, v)))
    return [
        when(in_range, as_column(lon)).otherwise(wrapped_lon).alias("lon"),
        when(in_range, as_column(lat)).otherwise(wrapped_lat).alias("lat"),
    ]


def distance_m(
    lon_1: ColumnOrName,
    lat_1: ColumnOrName,
    lon_2: ColumnOrName,
    lat_2: ColumnOrName,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Return the great-circle (haversine) distance in metres; null if any coordinate is null."""
    lon_1, lat_1, lon_2, lat_2 = map(as_column, (lon_1, lat_1, lon_2, lat_2))
    lat_term = F.pow(sin(radians(lat_2 - lat_1) / 2), 2)
    lon_term = F.pow(sin(radians(lon_2 - lon_1) / 2), 2)
    haversine = lat_term + cos(radians(lat_1)) * cos(radians(lat_2)) * lon_term
    # For antipodal points, rounding can push the square root above 1, where `asin` returns NaN.
    half_angle = nanvl(asin(sqrt(F.abs(haversine))), lit(math.pi / 2))
    return half_angle * (2 * radius_m)


def distance_km(
    lon_1: ColumnOrName, lat_1: ColumnOrName, lon_2: ColumnOrName, lat_2: ColumnOrName
) -> Column:
    """Return the great-circle distance in kilometres."""
    return distance_m(lon_1, lat_1, lon_2, lat_2) / 1000


class SphereGrid:
    """A global spatial grid whose cells are at most `metres` high and wide.

    Rows are latitude bands. Rows nearer a pole have fewer columns, and columns wrap at the
    antimeridian, so neighbour searches are correct and efficient at any location.
    """

    def __init__(self, metres: float):
        self._degrees = metres / METRES_PER_DEGREE

    def cell_of(self, lon: Column, lat: Column) -> Column:
        """Return the ID of the cell that contains a point."""
        row = self._row(lat)
        return self.cell_at(
            row, least(self._column(row, lon), self._n_columns(row) - 1)
        )

    def cell_at(self, row: Column, column: Column) -> Column:
        """Return the cell ID for a row and column, wrapping the column at the antimeridian."""
        return shiftleft(row, 32) + pmod(column, self._n_columns(row))

    def rows_within(self, lat: Column, metres: Column) -> Column:
        """Return an array of the rows that may contain points within `metres` of a latitude."""
        radius_deg = self._reach(metres)
        return sequence(self._row(lat - radius_deg), self._row(lat + radius_deg))

    def columns_within(
        self, row: Column, lon: Column, lat: Column, metres: Column
    ) -> Column:
        """Return a row's distinct columns that may contain points within `metres` of a point."""
        radius_deg = self._reach(metres)
        lon_scale = cos(radians(least(F.abs(lat) + radius_deg, lit(90.0))))
        lon_radius = least(radius_deg / lon_scale, lit(180.0))
        first = self._column(row, lon - lon_radius)
        last = self._column(row, lon + lon_radius)
        return sequence(first, least(last, first + self._n_columns(row) - 1))

    @staticmethod
    def _reach(metres: Column) -> Column:
        # Add a 1 mm tolerance so floating-point error does not exclude points on the boundary.
        return (metres + 0.001) / METRES_PER_DEGREE

    def _row(self, lat: Column) -> Column:
        return floor(lat / self._degrees)

    def _n_columns(self, row: Column) -> Column:
        min_abs_lat = radians(least(F.abs(row), F.abs(row + 1)) * self._degrees)
        return greatest(ceil(cos(min_abs_lat) * (360 / self._degrees)), lit(1))

    def _column(self, row: Column, lon: Column) -> Column:
        return floor((lon + 180) / 360 * self._n_columns(row))
