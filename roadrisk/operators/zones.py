"""Point-in-polygon zone lookup. ``zones`` is a parsed zone layer.

Uses ray casting: a location is in a zone if it lies on the border or an eastward ray crosses the border an
odd number of times. Border edges are indexed by narrow latitude strips, so only a few edges are tested
regardless of a zone's size or detail. Strips are split into columns at several scales. Each zone uses the
finest scale at which it spans at most two columns, and each location is looked up once per scale in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geometry import crosses_eastward_ray, distance_from_origin
from roadrisk.operators.columns import with_column_evaluated_once
from roadrisk.operators.edges import (
    EDGE_COLUMNS,
    explode_cell_range,
    edge_in_local_coordinates,
    explode_edges,
)
from roadrisk.operators.joins import join_results_by_key
from roadrisk.schemas import COORDINATE_COLUMNS
from roadrisk.workspace import materialize

# Maximum distance, in degrees, at which a location counts as on a zone's border.
BORDER_TOLERANCE = 1e-9

# About 50 metres.
_STRIP_DEGREES = 0.0005

# Grid columns are _SCALE_FACTOR ** scale degrees wide, or about 400 metres at the finest scale.
_SCALE_FACTOR = 4.0
_MIN_SCALE = -4


def _column_width() -> Column:
    return F.pow(_SCALE_FACTOR, "_scale")


def _with_extent(zones: DataFrame) -> DataFrame:
    """Add each zone's minimum longitude and grid scale."""
    longitudes = F.transform(
        F.flatten(F.flatten("coordinates")), lambda point: point[0]
    )
    west = F.array_min("_longitudes")
    east = F.array_max("_longitudes")
    scale = F.ceil(
        F.log(_SCALE_FACTOR, F.greatest(east - west, F.lit(_SCALE_FACTOR**_MIN_SCALE)))
    )
    return with_column_evaluated_once(zones, "_longitudes", longitudes).withColumns(
        {"_west": west, "_scale": scale.cast("int")}
    )


def _border_cells(zones: DataFrame) -> DataFrame:
    """Explode each border edge across its latitude strips and the grid columns from the zone's western bound to the edge."""
    # Deduplicate identical polygons, since the tie-break always selects the lowest id.
    by_geometry = zones.groupBy(F.xxhash64("coordinates").alias("_hash"), "coordinates")
    polygons = _with_extent(by_geometry.agg(F.min("zone_id").alias("zone_id")))
    x1, y1, x2, y2 = map(F.col, EDGE_COLUMNS)
    south = F.least(y1, y2) - BORDER_TOLERANCE
    north = F.greatest(y1, y2) + BORDER_TOLERANCE
    west = F.col("_west") - BORDER_TOLERANCE
    east = F.greatest(x1, x2) + BORDER_TOLERANCE
    return (
        explode_edges(
            polygons,
            F.flatten("coordinates"),
            "zone_id",
            "_west",
            "_scale",
            closed=True,
        )
        .withColumn("_row", explode_cell_range(south, north, _STRIP_DEGREES))
        .withColumn("_column", explode_cell_range(west, east, _column_width()))
    )


def _location_cells(locations: DataFrame, scales: list[int]) -> DataFrame:
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    return (
        locations.where(
            (F.abs(longitude) <= 180 + BORDER_TOLERANCE)
            & (F.abs(latitude) <= 90 + BORDER_TOLERANCE)
        )
        .withColumn("_scale", F.explode(F.lit(scales).cast("array<int>")))
        .withColumns(
            {
                "_row": F.floor(latitude / _STRIP_DEGREES),
                "_column": F.floor(longitude / _column_width()),
            }
        )
    )


def _is_on_edge(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    in_x_range = (F.least(x1, x2) <= BORDER_TOLERANCE) & (
        F.greatest(x1, x2) >= -BORDER_TOLERANCE
    )
    return in_x_range & (distance_from_origin(x1, y1, x2, y2) <= BORDER_TOLERANCE)


def find_zone_ids(locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each distinct location that lies in a zone, with the lowest matching ``zone_id``."""
    border_cells = materialize(_border_cells(zones), "zone-cells")
    scales = border_cells.agg(F.collect_set("_scale")).first()[0]
    edge = edge_in_local_coordinates()
    return (
        _location_cells(locations, scales)
        .join(border_cells, ["_row", "_column", "_scale"])
        .where(F.col("longitude") >= F.col("_west") - BORDER_TOLERANCE)
        .withColumns(
            {"_crosses": crosses_eastward_ray(*edge), "_touches": _is_on_edge(*edge)}
        )
        .where(F.col("_crosses") | F.col("_touches"))
        .groupBy(*locations.columns, "zone_id")
        .agg(
            (F.bool_or("_touches") | (F.count_if("_crosses") % 2 == 1)).alias("_inside")
        )
        .where("_inside")
        .groupBy(*locations.columns)
        .agg(F.min("zone_id").alias("zone_id"))
    )


def find_named_zones(locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the result of :func:`find_zone_ids` with ``zone_name`` and ``zone_borough`` added.

    ``zones`` is scanned once for the polygons and once for the names, so pass a materialized table.
    """
    zone_names = zones.select(
        "zone_id", "zone_name", F.col("borough").alias("zone_borough")
    )
    return find_zone_ids(locations, zones).join(zone_names, "zone_id")


def attach_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the zone columns to every point, null outside all zones. Each distinct location is looked up once."""
    return join_results_by_key(
        points,
        find_named_zones(points.select(*COORDINATE_COLUMNS).distinct(), zones),
        COORDINATE_COLUMNS,
    )
