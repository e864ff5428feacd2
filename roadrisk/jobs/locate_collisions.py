"""Spatially join collisions to streets and zones."""

from pyspark.sql import DataFrame

from roadrisk.jobs.load_layers import read_layer
from roadrisk.operators.spatial import locate_points
from roadrisk.operators.streets import SEARCH_RADIUS_METRES
from roadrisk.schemas import COORDINATE_COLUMNS
from roadrisk.sources.tables import write_table


def locate_collisions(
    collisions: DataFrame,
    layers_path: str,
    output: str,
    radius_metres: float = SEARCH_RADIUS_METRES,
) -> DataFrame:
    """Overwrite the ``output`` table with each collision's nearest street and zone from ``layers_path``."""
    streets, zones = (
        read_layer(collisions.sparkSession, layers_path, name).accepted
        for name in ("streets", "zones")
    )
    located = locate_points(
        collisions.select("collision_id", "borough", *COORDINATE_COLUMNS),
        streets,
        zones,
        radius_metres,
    )
    return write_table(located, output, "replace")
