"""Pairs of points within a great-circle radius, without a Cartesian product.

Positions become points on a sphere in three dimensions, in a grid whose cells
are one radius wide.  The straight line between two points is never longer than
the way along the surface, so every pair within the radius lies in the same or
in neighbouring cells, at the poles and across the antimeridian too.  One side
is expanded to its 27 cells and equi-joined on the cell; the exact distance
filter runs on the candidates.  Each pair comes up once, because only one side
is expanded.

Spark picks the join: it broadcasts the expanded side if that turns out small,
and splits dense cells otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewell.functions.geo import EARTH_RADIUS_KM, haversine_km

_MARGIN = 1.0001  # for rounding
_CELL = ["_cx", "_cy", "_cz"]


def cells(longitude: str, latitude: str, width_km: float) -> list[Column]:
    """The position's cell in the grid of cubes ``width_km`` wide."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / width_km))
            for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def with_neighbours(rows: DataFrame, cell: list[str]) -> DataFrame:
    """Each row once for its own cell and once for each of the 26 around it."""
    for axis in cell:
        rows = rows.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    return rows


def within_radius(small: DataFrame, large: DataFrame, radius_km: float,
                  small_pos: tuple[str, str] = ("longitude", "latitude"),
                  large_pos: tuple[str, str] = ("longitude", "latitude"),
                  distance_col: str = "distance_km") -> DataFrame:
    """All (small, large) row pairs with distance <= radius_km.

    Rows with a NULL coordinate never pair.  Output: the columns of both sides
    (names must not clash, position columns excepted, which are dropped) and
    ``distance_col``.
    """
    def placed(side: DataFrame, position: tuple[str, str], lon: str, lat: str) -> DataFrame:
        side = side.where(F.col(position[0]).isNotNull() & F.col(position[1]).isNotNull())
        return (side.withColumnsRenamed({position[0]: lon, position[1]: lat})
                .withColumns(dict(zip(_CELL, cells(lon, lat, radius_km * _MARGIN)))))

    expanded = placed(small, small_pos, "_s_lon", "_s_lat")
    expanded = with_neighbours(expanded, _CELL)
    distance = haversine_km(F.col("_s_lon"), F.col("_s_lat"), F.col("_l_lon"), F.col("_l_lat"))
    return (placed(large, large_pos, "_l_lon", "_l_lat").join(expanded, _CELL)
            .withColumn(distance_col, distance)
            .where(F.col(distance_col) <= F.lit(radius_km))
            .drop(*_CELL, "_s_lon", "_s_lat", "_l_lon", "_l_lat"))
