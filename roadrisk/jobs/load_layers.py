"""Load the street and zone layers into geometry tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.layers import (
    layer_stats,
    parse_streets,
    parse_zones,
    shapes_to_geometry,
)
from roadrisk.sources.geojson import is_geojson, read_geo_layer
from roadrisk.sources.tables import (
    ValidationResult,
    read_table,
    split_by_outcome,
    with_outcome,
    write_table,
)
from roadrisk.workspace import run_concurrently


def _read_streets(spark: SparkSession, path: str) -> DataFrame:
    if is_geojson(spark, path):
        return parse_streets(read_geo_layer(spark, path, "shape_id"))
    return shapes_to_geometry(read_table(spark, path))


def _read_zones(spark: SparkSession, path: str) -> DataFrame:
    return parse_zones(
        read_geo_layer(spark, path, "zone_id")
        if is_geojson(spark, path)
        else read_table(spark, path)
    )


_READERS = {"streets": _read_streets, "zones": _read_zones}


def load_layers(
    spark: SparkSession,
    output: str,
    streets: str | None = None,
    zones: str | None = None,
) -> DataFrame:
    """Overwrite one or both layers in ``output`` and return one row of statistics per layer.

    Each source is a path to GeoJSON files or to a table: shape records for ``streets``, GeoJSON
    features for ``zones``. The layers load independently: if one fails, it keeps its previous contents,
    and the error is raised only after the other has loaded.
    """
    sources = {
        layer: path for layer, path in (("streets", streets), ("zones", zones)) if path
    }
    if not sources:
        raise ValueError("Name at least one layer to load")

    def load_layer(layer: str) -> DataFrame:
        features = with_outcome(_READERS[layer](spark, sources[layer]))
        written_df = write_table(
            features, f"{output}/{layer}", "replace", partition_by=["outcome"]
        )
        return layer_stats(written_df).select(F.lit(layer).alias("layer"), "*")

    return reduce(DataFrame.unionByName, run_concurrently(spark, load_layer, sources))


def read_layer(spark: SparkSession, output: str, layer: str) -> ValidationResult:
    """Read a loaded layer, split into accepted and skipped features."""
    return split_by_outcome(read_table(spark, f"{output}/{layer}"))
