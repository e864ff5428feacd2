"""Parse shapefile records and GeoJSON features into typed geometry for map layers.

The parsers preserve every row and do not reproject coordinates. Invalid rows have a ``reason`` and their
original input in ``raw``. Valid rows have ``geometry_type``, ``coordinates``, the number of ``vertices``
read and their non-null ``attributes`` as strings.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geometry import points_validation_error, split_paths
from roadrisk.functions.json_fields import JsonObject, parse_json
from roadrisk.functions.numbers import total
from roadrisk.operators.columns import with_column_evaluated_once

# Supported shape type codes, as defined by the shapefile format.
POINT, LINE, POLYGON = 1, 3, 5

_FEATURE_SCHEMA = (
    "struct<geometry: struct<type: string>, properties: map<string, string>>"
)

# Supported GeoJSON geometry types for each layer, mapped to the array nesting depth of their points.
_ZONE_DEPTHS = {"Polygon": 2, "MultiPolygon": 3}
_STREET_DEPTHS = {"Point": 0, "LineString": 1, "MultiLineString": 2, **_ZONE_DEPTHS}


def _drop_null_values(attributes: Column) -> Column:
    return F.map_filter(
        F.coalesce(attributes, F.create_map()), lambda _, value: value.isNotNull()
    )


def _drop_altitudes(points: Column, depth: int) -> Column:
    if depth == 0:
        return F.slice(points, 1, 2)
    return F.transform(points, lambda inner: _drop_altitudes(inner, depth - 1))


def filter_with_geometry(features: DataFrame) -> DataFrame:
    """Return the parsed rows that have a valid geometry."""
    return features.where(F.col("reason").isNull()).drop("reason", "raw")


def shapes_to_geometry(shapes: DataFrame) -> DataFrame:
    """Parse shape records. ``coordinates`` is an array of paths; attributes are also expanded into columns."""
    shape_type = F.col("shape_type")
    points = F.col("points")
    paths = F.col("coordinates")
    is_valid = F.col("reason").isNull()
    reason = F.when(
        shape_type.isin(POINT, LINE, POLYGON), points_validation_error(points)
    ).otherwise("unsupported shape type")
    coordinates = split_paths(F.col("kept"), F.col("path_starts"))
    base_type = (
        F.when(shape_type == POINT, "Point")
        .when(shape_type == LINE, "LineString")
        .otherwise("Polygon")
    )
    attribute_names = shapes.schema["attributes"].dataType.names
    attribute_values = F.array(
        *(F.col("attributes")[name].cast("string") for name in attribute_names)
    )
    return (
        with_column_evaluated_once(shapes, "reason", reason)
        .withColumn(
            "kept",
            _drop_altitudes(
                F.when(shape_type == POINT, F.slice(points, 1, 1)).otherwise(points), 1
            ),
        )
        .withColumn("coordinates", F.when(is_valid, coordinates))
        .select(
            "shape_id",
            F.when(
                is_valid,
                F.concat(F.when(F.size(paths) > 1, "Multi").otherwise(""), base_type),
            ).alias("geometry_type"),
            paths,
            F.when(is_valid, F.size(points)).alias("vertices"),
            "attributes.*",
            _drop_null_values(
                F.map_from_arrays(F.lit(attribute_names), attribute_values)
            ).alias("attributes"),
            "reason",
            F.when(
                ~is_valid, F.to_json(F.struct(shape_type, "path_starts", points))
            ).alias("raw"),
        )
    )


def _coordinates(depth: int, target_depth: int) -> Column:
    data_type = "array<" * (depth + 1) + "double" + ">" * (depth + 1)
    geometry = parse_json(
        "feature", f"struct<geometry: struct<coordinates: {data_type}>>"
    )["geometry"]
    return reduce(
        lambda acc, _: F.array(acc),
        range(target_depth - depth),
        geometry["coordinates"],
    )


def _parse_features(
    features: DataFrame, depths: Mapping[str, int], text_properties: Sequence[str]
) -> DataFrame:
    """Parse GeoJSON features in two passes, because the coordinate schema depends on the geometry type."""
    feature = JsonObject("_feature", "feature")
    max_depth = max(depths.values())
    geometry_type = feature.value("geometry.type")
    coordinates = F.coalesce(
        *(
            F.when(geometry_type == name, _coordinates(depth, max_depth))
            for name, depth in depths.items()
        )
    )
    points = reduce(
        lambda acc, _: F.flatten(acc), range(max_depth - 1), F.col("_coordinates")
    )
    reason = (
        F.when(feature.is_broken(), "the feature is not a JSON object")
        .when(geometry_type.isin(*depths), points_validation_error(points))
        .otherwise(f"the geometry is not a {' or '.join(depths)}")
    )
    parsed = with_column_evaluated_once(
        features, "_feature", parse_json("feature", _FEATURE_SCHEMA)
    )
    parsed = with_column_evaluated_once(
        with_column_evaluated_once(parsed, "_coordinates", coordinates),
        "reason",
        reason,
    )
    is_valid = F.col("reason").isNull()
    return parsed.select(
        *(name for name in features.columns if name != "feature"),
        F.when(is_valid, geometry_type).alias("geometry_type"),
        F.when(is_valid, _drop_altitudes(F.col("_coordinates"), max_depth)).alias(
            "coordinates"
        ),
        F.when(is_valid, F.size(points)).alias("vertices"),
        *(feature.text(f"properties.{name}").alias(name) for name in text_properties),
        _drop_null_values(feature.value("properties")).alias("attributes"),
        "reason",
        F.col("feature").alias("raw"),
    )


def parse_streets(features: DataFrame) -> DataFrame:
    """Parse GeoJSON points, lines and polygons, adding ``street_name`` and ``borough``.

    ``coordinates`` is an array of paths, as for shape records; each polygon ring becomes a path.
    """
    parsed = _parse_features(features, _STREET_DEPTHS, ("street_name", "borough"))
    return parsed.withColumn("coordinates", F.flatten("coordinates"))


def parse_zones(features: DataFrame) -> DataFrame:
    """Parse GeoJSON polygons into MultiPolygon ``coordinates``, adding ``zone_name`` and ``borough``."""
    return _parse_features(features, _ZONE_DEPTHS, ("zone_name", "borough"))


def layer_stats(features: DataFrame) -> DataFrame:
    """Summarize a parsed layer in one row: features read, loaded and skipped, vertices and attribute names."""
    is_valid = F.col("reason").isNull()
    is_first_row = F.coalesce("offset", F.lit(0)) == 0
    attribute_names = F.posexplode_outer(
        F.when(is_valid, F.map_keys("attributes"))
    ).alias("offset", "name")
    return features.select("reason", "vertices", attribute_names).agg(
        F.count_if(is_first_row).alias("features_read"),
        F.count_if(is_first_row & is_valid).alias("loaded"),
        F.count_if(is_first_row & ~is_valid).alias("skipped"),
        total(F.when(is_first_row, F.col("vertices"))).alias("vertices"),
        F.sort_array(F.collect_set("name")).alias("attribute_names"),
    )
