"""Planar geometry on arrays of [longitude, latitude] pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_DEGREE = 111_319.0


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check that longitude and latitude are in range. A null input returns null unless the other is out of range."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def points_validation_error(points: Column) -> Column:
    """Return the validation error message for an array of points, or null if it is valid."""

    def is_valid_point(point: Column) -> Column:
        return F.coalesce(
            is_valid_coordinate(F.get(point, 0), F.get(point, 1)), F.lit(False)
        )

    return F.when(
        points.isNull() | (F.size(points) == 0), "the geometry has no points"
    ).when(~F.forall(points, is_valid_point), "a point is not a longitude and latitude")


def split_paths(points: Column, start_offsets: Column) -> Column:
    """Split an array of points into paths starting at index 0 and at each of ``start_offsets``."""
    inner_offsets = F.filter(
        F.coalesce(start_offsets, F.array()),
        lambda start: (start > 0) & (start < F.size(points)),
    )
    split_offsets = F.sort_array(F.array_distinct(inner_offsets))
    return F.zip_with(
        F.array_prepend(split_offsets, 0),
        F.array_append(split_offsets, F.size(points)),
        lambda start, end: F.slice(points, start + 1, end - start),
    )


def path_edges(path: Column, closed: bool) -> Column:
    """Return a path's edges as (``start``, ``end``) structs. If ``closed``, add an edge back to the first point."""
    num_edges = F.greatest(F.size(path) - 1, F.lit(0))
    starts = F.slice(path, 1, num_edges)
    ends = F.slice(path, 2, num_edges)
    if closed:
        starts = path
        ends = F.concat(ends, F.slice(path, 1, 1))
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def clamp_edge_fraction(fraction: Column) -> Column:
    """Clamp a fractional position along an edge to [0, 1], treating null as 0."""
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))


def distance_from_origin(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the distance from (0, 0) to the closest point on an edge. Zero-length edges are supported."""
    dx, dy = x2 - x1, y2 - y1
    fraction = clamp_edge_fraction(
        F.try_divide(-(x1 * dx + y1 * dy), dx * dx + dy * dy)
    )
    x, y = x1 + fraction * dx, y1 + fraction * dy
    return F.sqrt(x * x + y * y)


def crosses_eastward_ray(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Check whether an edge crosses the ray cast east from (0, 0). A crossing at a shared vertex counts once."""
    return ((y1 > 0) != (y2 > 0)) & (x1 - F.try_divide(y1 * (x2 - x1), y2 - y1) > 0)
