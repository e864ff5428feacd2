"""Street and zone map layers, and their spatial joins with collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.jobs.load_layers import load_layers
from roadrisk.jobs.locate_collisions import locate_collisions
from roadrisk.operators import layers, spatial
from roadrisk.operators.streets import SEARCH_RADIUS_METRES, find_nearby_streets
from roadrisk.operators.zones import attach_zones
from roadrisk.sources.tables import (
    load_table,
    split_by_outcome,
    table_path,
    write_by_outcome,
)
from roadrisk.workspace import scratch_folder


def _load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.filter_with_geometry(
        layers.shapes_to_geometry(load_table(spark, data_dir, "street_shapes"))
    )


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    features = layers.parse_zones(load_table(spark, data_dir, "zone_features"))
    return split_by_outcome(
        write_by_outcome(features, scratch_folder(spark, "zones"))
    ).accepted


def load_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the street and zone layers into geometry tables and return a summary of each."""
    streets_path = table_path(data_dir, "street_shapes")
    zones_path = table_path(data_dir, "zone_features")
    return load_layers(
        spark, scratch_folder(spark, "map-layers"), streets_path, zones_path
    )


def shapes_to_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shape records to points, lines and polygons, dropping those without a usable geometry."""
    columns = (
        "shape_id",
        "geometry_type",
        "coordinates",
        "street_name",
        "borough",
        "lanes",
    )
    return _load_shapes(spark, data_dir).select(*columns)


def read_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse GeoJSON features into zones with normalized geometry, quarantining those that are not valid zones."""
    attribute_names = F.sort_array(F.array_distinct(F.map_keys("attributes"))).alias(
        "attribute_names"
    )
    return _load_zones(spark, data_dir).select(
        "zone_id",
        "geometry_type",
        "coordinates",
        "zone_name",
        "borough",
        attribute_names,
    )


def streets_near_collisions(
    spark: SparkSession, data_dir: str, metres: float = SEARCH_RADIUS_METRES
) -> DataFrame:
    """Return all streets within ``metres`` of each collision, ranked nearest first."""
    nearby_streets = find_nearby_streets(
        load_table(spark, data_dir, "collisions"), _load_shapes(spark, data_dir), metres
    )
    return nearby_streets.select(
        "collision_id", "shape_id", "street_name", "distance_m", "rank"
    )


def street_casualty_summary(
    spark: SparkSession, data_dir: str, metres: float = SEARCH_RADIUS_METRES
) -> DataFrame:
    """Aggregate casualties by street segment, assigning each collision to its nearest segment."""
    return spatial.street_casualties(
        load_table(spark, data_dir, "collisions"), _load_shapes(spark, data_dir), metres
    )


def collision_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone containing each collision."""
    collisions_with_zones = attach_zones(
        load_table(spark, data_dir, "collisions"), _load_zones(spark, data_dir)
    )
    return collisions_with_zones.select(
        "collision_id", "zone_id", "zone_name", "zone_borough"
    )


def zone_casualty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties for every zone."""
    return spatial.zone_casualties(
        load_table(spark, data_dir, "collisions"), _load_zones(spark, data_dir)
    )


def collision_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map layers, then enrich each collision with its nearest street and containing zone."""
    folder = scratch_folder(spark, "map-layers")
    load_layers(
        spark,
        folder,
        table_path(data_dir, "street_shapes"),
        table_path(data_dir, "zone_features"),
    )
    return locate_collisions(
        load_table(spark, data_dir, "collisions"), folder, f"{folder}/locations"
    )
