"""Street proximity search. ``geometries`` is a parsed street layer whose line geometries are the streets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.geometry import (
    METRES_PER_DEGREE,
    distance_from_origin,
    is_valid_coordinate,
    clamp_edge_fraction,
)
from roadrisk.functions.numbers import round_half_up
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

SEARCH_RADIUS_METRES = 100.0

# Cells smaller than this would only explode long edges into more rows.
_MIN_CELL_METRES = 50.0


class _Grid:
    """Grid index of square cells twice as wide as the search radius. In degrees, columns widen towards the poles."""

    def __init__(self, metres: float):
        # Pad the radius because distances are rounded to centimetres before the comparison.
        self.reach = (metres + 0.01) / METRES_PER_DEGREE
        self.size = max(2 * self.reach, _MIN_CELL_METRES / METRES_PER_DEGREE)

    def _easting(self, longitude: Column) -> Column:
        """Convert a longitude to degrees of latitude, using the scale at the grid row's poleward boundary."""
        row = F.col("_row")
        poleward_latitude = F.least(
            F.greatest(F.abs(row), F.abs(row + 1)) * self.size, F.lit(90.0)
        )
        return longitude * F.cos(F.radians(poleward_latitude))

    def place_cells(self, locations: DataFrame) -> DataFrame:
        """Assign each location to its grid cell."""
        with_grid_row = locations.withColumn(
            "_row", F.floor(F.col("latitude") / self.size)
        )
        return with_grid_row.withColumn(
            "_column", F.floor(self._easting(F.col("longitude")) / self.size)
        )

    def edge_cells(self, edges: DataFrame) -> DataFrame:
        """Explode each edge into one row per grid cell within the search radius.

        Only cells along the edge are emitted, not its whole bounding box, so the cost is linear in
        the edge's length.
        """
        x1, y1, x2, y2 = map(F.col, EDGE_COLUMNS)

        def interpolate_easting(
            latitude: Column, fraction_if_horizontal: float
        ) -> Column:
            fraction = F.coalesce(
                F.try_divide(latitude - y1, y2 - y1), F.lit(fraction_if_horizontal)
            )
            return self._easting(x1 + clamp_edge_fraction(fraction) * (x2 - x1))

        def explode_buffered_range(a: Column, b: Column) -> Column:
            return explode_cell_range(
                F.least(a, b) - self.reach, F.greatest(a, b) + self.reach, self.size
            )

        entry_easting = interpolate_easting(
            F.col("_row") * self.size - self.reach, fraction_if_horizontal=0.0
        )
        exit_easting = interpolate_easting(
            (F.col("_row") + 1) * self.size + self.reach, fraction_if_horizontal=1.0
        )
        return edges.withColumn("_row", explode_buffered_range(y1, y2)).withColumn(
            "_column", explode_buffered_range(entry_easting, exit_easting)
        )


def _street_edges(geometries: DataFrame) -> DataFrame:
    lines = geometries.where(F.col("geometry_type").endswith("LineString"))
    return explode_edges(
        lines, F.col("coordinates"), "shape_id", "street_name", closed=False
    )


def _edges_within(locations: DataFrame, edges: DataFrame, metres: float) -> DataFrame:
    """Join each location to every edge at most ``metres`` away and add ``distance_m``."""
    grid, latitude = _Grid(metres), F.col("latitude")
    valid_locations = locations.where(is_valid_coordinate(F.col("longitude"), latitude))
    candidates = (
        grid.place_cells(valid_locations)
        .withColumn("_metres_east", F.cos(F.radians(latitude)) * METRES_PER_DEGREE)
        .join(materialize(grid.edge_cells(edges), "street-cells"), ["_row", "_column"])
    )
    distance = distance_from_origin(
        *edge_in_local_coordinates(F.col("_metres_east"), METRES_PER_DEGREE)
    )
    return (
        with_column_evaluated_once(candidates, "_distance", distance)
        .select(
            *locations.columns,
            "shape_id",
            "street_name",
            round_half_up(F.col("_distance"), 2).alias("distance_m")
        )
        .where(F.col("distance_m") <= metres)
    )


def find_nearby_streets(
    points: DataFrame, geometries: DataFrame, metres: float = SEARCH_RADIUS_METRES
) -> DataFrame:
    """Join each point to every street within ``metres``, adding shape_id, street_name, distance_m and rank.

    Coordinates are deduplicated first, so each location is searched only once.
    """
    locations = points.select(*COORDINATE_COLUMNS).distinct()
    distance_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
        "distance_m", "shape_id"
    )
    ranked = (
        _edges_within(locations, _street_edges(geometries), metres)
        .groupBy(*COORDINATE_COLUMNS, "shape_id", "street_name")
        .agg(F.min("distance_m").alias("distance_m"))
        .withColumn("rank", F.row_number().over(distance_window))
    )
    return join_results_by_key(points, ranked, COORDINATE_COLUMNS, "inner")


def find_nearest_street(
    locations: DataFrame, geometries: DataFrame, metres: float = SEARCH_RADIUS_METRES
) -> DataFrame:
    """Return the nearest street within ``metres`` for each distinct location that has one, breaking ties by lowest id."""
    street = F.struct("shape_id", "street_name")
    # Deduplicate identical edges, since the tie-break always selects the lowest id.
    edges = (
        _street_edges(geometries)
        .groupBy(*EDGE_COLUMNS)
        .agg(F.min(street).alias("first"))
        .select(*EDGE_COLUMNS, "first.*")
    )
    return (
        _edges_within(locations, edges, metres)
        .groupBy(*locations.columns)
        .agg(F.min(F.struct("distance_m", "shape_id", "street_name")).alias("nearest"))
        .select(*locations.columns, "nearest.*")
    )
