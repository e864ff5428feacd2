"""Spatial enrichment of collisions and casualty aggregation by street and zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.crashes import casualty_aggregates
from roadrisk.operators.joins import join_results_by_key
from roadrisk.operators.streets import SEARCH_RADIUS_METRES, find_nearest_street
from roadrisk.operators.zones import find_named_zones, find_zone_ids
from roadrisk.schemas import COORDINATE_COLUMNS


def locate_points(
    points: DataFrame,
    geometries: DataFrame,
    zones: DataFrame,
    metres: float = SEARCH_RADIUS_METRES,
) -> DataFrame:
    """Add the nearest street and the containing zone to every point; either may be null."""
    locations = points.select(*COORDINATE_COLUMNS).distinct()
    streets = find_nearest_street(locations, geometries, metres)
    matches = streets.join(
        find_named_zones(locations, zones), list(COORDINATE_COLUMNS), "full"
    )
    return join_results_by_key(points, matches, COORDINATE_COLUMNS).select(
        *points.columns,
        "shape_id",
        "street_name",
        "distance_m",
        "zone_id",
        "zone_name",
        "zone_borough"
    )


def _casualties_by_location(collisions: DataFrame) -> DataFrame:
    """Pre-aggregate casualties to one row per location to reduce the input to shuffles and spatial joins."""
    return collisions.groupBy(*COORDINATE_COLUMNS).agg(
        *(expr.alias(name) for name, expr in casualty_aggregates().items())
    )


def _sum_casualties(locations: DataFrame, *group_cols: str) -> DataFrame:
    return locations.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in casualty_aggregates())
    )


def street_casualties(
    collisions: DataFrame, geometries: DataFrame, metres: float = SEARCH_RADIUS_METRES
) -> DataFrame:
    """Aggregate collisions, injuries, fatalities and score by each collision's nearest street."""
    return _sum_casualties(
        find_nearest_street(_casualties_by_location(collisions), geometries, metres),
        "shape_id",
        "street_name",
    )


def zone_casualties(collisions: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate collisions, injuries, fatalities and score by zone, including zones with no collisions."""
    totals = _sum_casualties(
        find_zone_ids(_casualties_by_location(collisions), zones), "zone_id"
    )
    return (
        zones.select("zone_id", "zone_name")
        .join(totals, "zone_id", "left")
        .fillna(0, list(casualty_aggregates()))
    )
