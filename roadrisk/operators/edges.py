"""Represent geometries as tables of straight edges for spatial joins with points.

Streets and zones are both matched by an equi-join on grid cells, followed by an exact test per edge, so
the grids only affect performance. Adaptive query execution splits skewed cells with many points.
Geometry is planar and does not wrap across the antimeridian.

The edges per cell are materialized before the join. Spark cannot estimate the size of an exploded
geometry and could wrongly choose a broadcast join, whereas a written table has accurate size statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geometry import path_edges

# Longitude and latitude of an edge's start point, then of its end point.
EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def explode_edges(
    features: DataFrame, paths: Column, *passthrough_cols: str, closed: bool
) -> DataFrame:
    """Explode an array of ``paths`` into one row per edge, retaining ``passthrough_cols``."""
    coordinates = (
        F.col(endpoint)[axis] for endpoint in ("start", "end") for axis in (0, 1)
    )
    return (
        features.select(*passthrough_cols, F.explode(paths).alias("path"))
        .select(*passthrough_cols, F.inline(path_edges(F.col("path"), closed)))
        .select(
            *passthrough_cols,
            *(value.alias(name) for name, value in zip(EDGE_COLUMNS, coordinates))
        )
    )


def explode_cell_range(low: Column, high: Column, cell_size: Column | float) -> Column:
    """Return a generator expression that emits the index of each grid cell the range intersects."""
    return F.explode(F.sequence(F.floor(low / cell_size), F.floor(high / cell_size)))


def edge_in_local_coordinates(
    x_scale: Column | float = 1.0, y_scale: float = 1.0
) -> tuple[Column, ...]:
    """Return the edge's scaled coordinates relative to the row's ``longitude`` and ``latitude``."""
    x1, y1, x2, y2 = map(F.col, EDGE_COLUMNS)
    x, y = F.col("longitude"), F.col("latitude")
    return (
        (x1 - x) * x_scale,
        (y1 - y) * y_scale,
        (x2 - x) * x_scale,
        (y2 - y) * y_scale,
    )
