"""Tests for loading map layers from GeoJSON files."""

import json

from hypothesis import given
from hypothesis import strategies as st

from roadrisk.jobs.load_layers import load_layers, read_layer
from roadrisk.jobs.locate_collisions import locate_collisions
from roadrisk.sources.geojson import split_collection


def make_triangle_feature(x, name):
    ring = [[x - 1, 0], [x + 1, 0], [x, 2], [x - 1, 0]]
    return {
        "id": 1,
        "geometry": {"type": "Polygon", "coordinates": [ring]},
        "properties": {"zone_name": name},
    }


def make_feature_collection(*features):
    return json.dumps(
        {
            "name": "features",
            "crs": {"features": [{}]},
            "features": features,
            "bbox": [{}],
        }
    )


@given(st.lists(st.text('{}[]":,\\a\n')), st.integers(1, 9))
def test_split_collection_handles_arbitrary_chunk_boundaries(names, chunk_size):
    features = [make_triangle_feature(1, name) for name in names]
    text = make_feature_collection(*features)
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    assert list(map(json.loads, split_collection(chunks))) == features


def test_duplicate_features_and_source_ids_get_unique_shape_ids(spark, tmp_path):
    input_dir = tmp_path / "files"
    layers_dir = str(tmp_path / "layers")
    near_feature = make_triangle_feature(1, 'Near {{"}}')
    input_dir.mkdir()
    (input_dir / "near.geojson").write_text(
        make_feature_collection(near_feature, near_feature)
    )
    (input_dir / "far.geojsonl").write_text(
        json.dumps(make_triangle_feature(11, "Far"))
    )
    # This file is deliberately truncated.
    (input_dir / "cut.json").write_text(
        make_feature_collection(
            make_triangle_feature(21, "Whole"), make_triangle_feature(31, "Lost")
        )[:-40]
    )
    stats_df = load_layers(
        spark, layers_dir, streets=str(input_dir), zones=str(input_dir)
    )
    assert [(row.loaded, row.skipped) for row in stats_df.collect()] == [(4, 1), (4, 1)]
    streets = read_layer(spark, layers_dir, "streets").accepted.collect()
    assert len({row.shape_id for row in streets}) == 4 and {
        row.source_id for row in streets
    } == {"1"}
    assert near_feature["geometry"]["coordinates"] in [
        row.coordinates for row in streets
    ]
    collisions_df = spark.sql(
        "SELECT 7L AS collision_id, 'NORTH' AS borough, 1D AS latitude, 1D AS longitude"
    )
    located_df = locate_collisions(collisions_df, layers_dir, str(tmp_path / "located"))
    assert [row.zone_name for row in located_df.collect()] == ['Near {{"}}']
