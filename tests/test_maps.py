"""Tests for map layers and spatial joins, checked against a brute-force all-pairs reference implementation."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from roadrisk.jobs.load_layers import load_layers, read_layer
from roadrisk.plans import maps
from roadrisk.schemas import CASUALTY_COUNT_COLUMNS
from tests.support import assert_same_rows, collect_rows, read_table_rows, write_tables

DEGREES_PER_METRE = 1 / 111_319


def has_valid_coordinates(points):
    def is_valid_lon_lat(point):
        return (
            point
            and len(point) > 1
            and None not in point[:2]
            and abs(point[0]) <= 180
            and abs(point[1]) <= 90
        )

    return bool(points) and all(map(is_valid_lon_lat, points))


def get_shape_paths(shape):
    points = shape["points"][:1] if shape["shape_type"] == 1 else shape["points"]
    paths = []
    for offset, point in enumerate(points):
        if offset == 0 or offset in (shape["path_starts"] or ()):
            paths.append([])
        paths[-1].append(point[:2])
    return paths


def read_valid_shapes(folder):
    shapes = read_table_rows(folder, "street_shapes")
    null_attributes = dict.fromkeys(("street_name", "borough", "lanes", "surface"))
    return [
        shape | {"attributes": shape["attributes"] or null_attributes}
        for shape in shapes
        if shape["shape_type"] in (1, 3, 5) and has_valid_coordinates(shape["points"])
    ]


def read_zones(folder):
    zones = []
    for row in sorted(
        read_table_rows(folder, "zone_features"), key=lambda row: row["zone_id"]
    ):
        try:
            feature = json.loads(row["feature"])
            geometry_type, coordinates = (
                feature["geometry"]["type"],
                feature["geometry"]["coordinates"],
            )
            polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}[
                geometry_type
            ]
            if not has_valid_coordinates(
                [point for rings in polygons for ring in rings for point in ring]
            ):
                continue
        except (TypeError, KeyError, ValueError):
            continue
        properties = feature.get("properties") or {}
        string_properties = {
            name: value for name, value in properties.items() if isinstance(value, str)
        }
        zones.append(
            {
                "zone_id": row["zone_id"],
                "geometry_type": geometry_type,
                "coordinates": [
                    [[[float(x), float(y)] for x, y, *_ in ring] for ring in rings]
                    for rings in polygons
                ],
                "zone_name": string_properties.get("zone_name"),
                "borough": string_properties.get("borough"),
                "attribute_names": sorted(
                    name for name, value in properties.items() if value is not None
                ),
            }
        )
    return zones


def compute_edge_distances(edges, x, y, x_scale=1.0, y_scale=1.0):
    start, end = (
        (edges[:, endpoint] - (x, y)) * (x_scale, y_scale) for endpoint in (0, 1)
    )
    direction = end - start
    projection = np.clip(
        -(start * direction).sum(1)
        / np.maximum((direction * direction).sum(1), 1e-300),
        0,
        1,
    )
    return np.hypot(*(start + projection[:, None] * direction).T)


def find_nearby_streets(folder):
    streets = [shape for shape in read_valid_shapes(folder) if shape["shape_type"] == 3]
    street_edges = [
        (street, edge)
        for street in streets
        for path in get_shape_paths(street)
        for edge in zip(path, path[1:])
    ]
    edges = np.array([edge for _, edge in street_edges]).reshape(-1, 2, 2)
    pairs = []
    for collision in read_table_rows(folder, "collisions"):
        x = collision["longitude"]
        y = collision["latitude"]
        if not has_valid_coordinates([[x, y]]):
            continue
        distances_m = (
            np.floor(
                compute_edge_distances(
                    edges, x, y, 111_319 * math.cos(math.radians(y)), 111_319
                )
                * 100
                + 0.5
            )
            / 100
        )
        nearest = {}
        for index in sorted(
            np.flatnonzero(distances_m <= 100),
            key=lambda i: (distances_m[i], street_edges[i][0]["shape_id"]),
        ):
            street = street_edges[index][0]
            nearest.setdefault(
                street["shape_id"],
                (street["attributes"]["street_name"], float(distances_m[index])),
            )
        for rank, (shape_id, (name, distance)) in enumerate(nearest.items(), 1):
            pair = {
                "collision_id": collision["collision_id"],
                "shape_id": shape_id,
                "street_name": name,
            }
            pairs.append(pair | {"distance_m": distance, "rank": rank})
    return pairs


def find_containing_zones(folder):
    zones = read_zones(folder)
    rings = [
        (index, ring)
        for index, zone in enumerate(zones)
        for rings in zone["coordinates"]
        for ring in rings
    ]
    zone_indices = np.array([index for index, ring in rings for _ in ring], int)
    edges = np.array(
        [edge for _, ring in rings for edge in zip(ring, ring[1:] + ring[:1])]
    ).reshape(-1, 2, 2)
    (x1, y1), (x2, y2) = edges[:, 0].T, edges[:, 1].T
    assignments = []
    for collision in read_table_rows(folder, "collisions"):
        x, y, zone = collision["longitude"], collision["latitude"], {}
        if has_valid_coordinates([[x, y]]):
            with np.errstate(all="ignore"):
                crossed = ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
                )
            matches = {
                *np.flatnonzero(np.bincount(zone_indices[crossed]) % 2),
                *zone_indices[compute_edge_distances(edges, x, y) <= 1e-9],
            }
            zone = zones[min(matches)] if matches else {}
        names = {
            "zone_name": zone.get("zone_name"),
            "zone_borough": zone.get("borough"),
        }
        assignments.append(
            {
                "collision_id": collision["collision_id"],
                "zone_id": zone.get("zone_id"),
                **names,
            }
        )
    return assignments


def sum_casualties_by(folder, assignments, key):
    collisions = {
        row["collision_id"]: row for row in read_table_rows(folder, "collisions")
    }
    totals = defaultdict(
        lambda: {"collisions": 0, "injured": 0, "killed": 0, "total_score": 0.0}
    )
    for assignment in assignments:
        row, total = collisions[assignment["collision_id"]], totals[assignment[key]]
        injured, killed, pedestrians_injured, pedestrians_killed = (
            row[name] or 0 for name in CASUALTY_COUNT_COLUMNS[:4]
        )
        total["collisions"] += 1
        total["injured"] += injured
        total["killed"] += killed
        total["total_score"] += (
            injured + 10 * killed + 1.5 * pedestrians_injured + 15 * pedestrians_killed
        )
    return totals


def make_square_ring(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def feature(geometry_type, coordinates, **properties):
    return json.dumps(
        {
            "geometry": {"coordinates": coordinates, "type": geometry_type},
            "properties": properties or None,
        }
    )


@pytest.fixture(scope="module")
def odd_map_dir(tmp_path_factory):
    """Write synthetic edge-case geometry: boundaries, poles, grid cell edges and malformed features."""
    rng = random.Random(3)

    def make_random_points(count):
        return [
            [rng.uniform(9.99, 10.01), rng.uniform(49.99, 50.01)] for _ in range(count)
        ]

    shapes = [
        (3, [0], [[10.0, 50.0], [10.01, 50.0]]),
        (3, [0], [[10.0, 50.0], [10.01, 50.0]]),
        (
            3,
            [4, 2, 2, None, -1, 99],
            [*([x, 50.002] for x in (10.0, 10.001, 10.009, 10.01)), [10.0, 50.0]],
        ),
        (3, None, [[8.0, 48.0], [12.0, 52.0, 310.0]]),
        (3, [], [[10.005, 50.005], [10.005, 50.005]]),
        (3, [0], [[10.0, 50.0]]),
        (3, [0], [[-170.0, 89.9995], [170.0, 89.9995]]),
        (3, [0], [[20.0, -89.99], [20.0, -89.9]]),
        (3, [0], [[180.0, -0.001], [180.0, 0.001]]),
        (3, [0], [[-0.001, 0.0], [0.001, 0.0]]),
        (1, None, [[10.0, 50.0], [11.0, 51.0]]),
        (
            5,
            [0, 5],
            make_square_ring(10.0, 50.0, 0.001) + make_square_ring(10.002, 50.0, 0.001),
        ),
        *(
            (3, [0], points)
            for points in (
                None,
                [],
                [None],
                [[10.0]],
                [[10.0, None]],
                [[10.0, math.nan]],
            )
        ),
        (3, [0], [[10.0, 50.0], [981_000.0, 200_000.0]]),
        (None, [0], make_random_points(2)),
        (13, [0], make_random_points(2)),
        *((3, [0], make_random_points(3)) for _ in range(15)),
    ]
    with_hole = [
        make_square_ring(10.0, 50.0, 0.004),
        make_square_ring(10.001, 50.001, 0.002)[::-1],
    ]
    zones = [
        feature("Polygon", with_hole, zone_name="Ring", size=None),
        feature("Polygon", with_hole, zone_name="Copy"),
        feature(
            "MultiPolygon",
            [
                [make_square_ring(10.004, 50.0, 0.004)],
                [make_square_ring(10.0015, 50.0015, 0.001)],
            ],
            zone_name=12,
        ),
        feature(
            "Polygon",
            [[[9.99, 49.99, 4], [10, 49.99, 4], [9.995, 50, 4]]],
            zone_name="12",
            borough="Unclosed",
        ),
        *(
            feature("Polygon", [ring + ring[:1]], borough="Tangled")
            for ring in (make_random_points(9), make_random_points(9))
        ),
        feature("Polygon", [make_square_ring(10.005, 20, 60), []]),
        feature("Polygon", [make_square_ring(179, -1, 1)], zone_name="Edge of the map"),
        feature("Polygon", [make_square_ring(981_000, 200_000, 900)], in_feet=True),
        *(feature(geometry_type, []) for geometry_type in ("Polygon", "MultiPolygon")),
        feature("Point", [10.0, 50.0]),
        feature("MultiPolygon", [make_square_ring(10.0, 50.0, 1)]),
        feature("Polygon", [[["10", "50"], [11, 50], [11, 51]]]),
        feature("Polygon", [make_square_ring(0, 0, 80)])[:-20],
        *(None, "[]", '{"geometry": null}'),
    ]
    collision_points = [
        *(
            [10.005, 50.0 - metres * DEGREES_PER_METRE]
            for metres in (0, 99, 100.004, 100.006, 101)
        ),
        *([10.0 + x / 2000, 50.0 + y / 2000] for x in range(10) for y in range(10)),
        *([10.0 - offset, 50.0005] for offset in (5e-10, 5e-9)),
        *(
            [x, y]
            for x in (0.0, 180.0, -180.0, 19.8)
            for y in (0.0, 90.0, 89.9999, -89.95)
        ),
        *([x, x + 40.0003] for x in (8.5, 9.25, 11.999)),
        *([None, 50.0], [10.0, math.nan], [math.inf, 50.0], [370.0, 50.0]),
        *make_random_points(300),
        *[[10.0, 50.0]] * 200,
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-map"),
        street_shapes=[
            {
                "shape_id": 100 - n,
                "shape_type": shape_type,
                "path_starts": path_starts,
                "points": points,
            }
            | {
                "attributes": (
                    {"street_name": f"Street {n}" if n % 3 else None, "lanes": 2}
                    if n % 4
                    else None
                )
            }
            for n, (shape_type, path_starts, points) in enumerate(shapes)
        ],
        zone_features=[
            {"zone_id": n, "feature": feature_json}
            for n, feature_json in enumerate(zones)
        ],
        collisions=[
            {
                "collision_id": n,
                "longitude": x,
                "latitude": y,
                "number_of_persons_injured": n % 3 or None,
            }
            for n, (x, y) in enumerate(collision_points)
        ],
    )


@pytest.fixture(scope="module")
def blank_map_dir(tmp_path_factory):
    collisions = [{"collision_id": 1, "latitude": 1.0, "longitude": 1.0}]
    return write_tables(
        tmp_path_factory.mktemp("blank-map"),
        street_shapes=[],
        zone_features=[],
        collisions=collisions,
    )


@pytest.fixture(params=["data_dir", "odd_map_dir", "blank_map_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_shapes_are_split_into_paths(spark, folder):
    geometry_types = {1: "Point", 3: "LineString", 5: "Polygon"}
    expected = [
        {
            "shape_id": shape["shape_id"],
            "geometry_type": ("Multi" if len(get_shape_paths(shape)) > 1 else "")
            + geometry_types[shape["shape_type"]],
            "coordinates": get_shape_paths(shape),
            **{
                name: shape["attributes"][name]
                for name in ("street_name", "borough", "lanes")
            },
        }
        for shape in read_valid_shapes(folder)
    ]
    assert_same_rows(maps.shapes_to_geometry(spark, folder), expected)


def test_zone_features_are_normalized(spark, folder):
    assert_same_rows(maps.read_zone_features(spark, folder), read_zones(folder))


def test_layer_statistics(spark, folder):
    def compute_stats(layer, table, loaded, vertex_counts, attribute_names):
        read_count = len(read_table_rows(folder, table))
        counts = {
            "layer": layer,
            "features_read": read_count,
            "loaded": len(loaded),
            "skipped": read_count - len(loaded),
        }
        return counts | {
            "vertices": sum(vertex_counts),
            "attribute_names": sorted(set(attribute_names)),
        }

    shapes = read_valid_shapes(folder)
    zones = read_zones(folder)
    shape_attributes = [
        name
        for shape in shapes
        for name, value in shape["attributes"].items()
        if value is not None
    ]
    ring_sizes = [
        len(ring) for zone in zones for rings in zone["coordinates"] for ring in rings
    ]
    expected = [
        compute_stats(
            "streets",
            "street_shapes",
            shapes,
            (len(shape["points"]) for shape in shapes),
            shape_attributes,
        ),
        compute_stats(
            "zones",
            "zone_features",
            zones,
            ring_sizes,
            (name for z in zones for name in z["attribute_names"]),
        ),
    ]
    assert_same_rows(maps.load_map_layers(spark, folder), expected)


def test_streets_near_collisions(spark, folder):
    assert_same_rows(
        maps.streets_near_collisions(spark, folder), find_nearby_streets(folder)
    )


def test_street_casualties(spark, folder):
    nearest = [pair for pair in find_nearby_streets(folder) if pair["rank"] == 1]
    names = {pair["shape_id"]: pair["street_name"] for pair in nearest}
    totals = sum_casualties_by(folder, nearest, "shape_id")
    expected = [
        {"shape_id": shape_id, "street_name": names[shape_id], **casualties}
        for shape_id, casualties in totals.items()
    ]
    assert_same_rows(maps.street_casualty_summary(spark, folder), expected)


def test_collision_zones(spark, folder):
    assert_same_rows(maps.collision_zones(spark, folder), find_containing_zones(folder))


def test_zone_casualties(spark, folder):
    totals = sum_casualties_by(folder, find_containing_zones(folder), "zone_id")
    expected = [
        {
            "zone_id": zone["zone_id"],
            "zone_name": zone["zone_name"],
            **totals[zone["zone_id"]],
        }
        for zone in read_zones(folder)
    ]
    assert_same_rows(maps.zone_casualty_summary(spark, folder), expected)


def test_collision_locations(spark, folder):
    nearest = {
        pair["collision_id"]: pair
        for pair in find_nearby_streets(folder)
        if pair["rank"] == 1
    }
    expected = [
        {
            name: row[name]
            for name in ("collision_id", "borough", "latitude", "longitude")
        }
        | {
            name: nearest.get(row["collision_id"], {}).get(name)
            for name in ("shape_id", "street_name", "distance_m")
        }
        | zone
        for row, zone in zip(
            read_table_rows(folder, "collisions"), find_containing_zones(folder)
        )
    ]
    assert_same_rows(maps.collision_locations(spark, folder), expected)


def test_load_overwrites_layer_and_retains_rejected_features(
    spark, small_dir, odd_map_dir, tmp_path
):
    load_layers(spark, str(tmp_path), zones=f"{small_dir}/zone_features.parquet")
    load_layers(spark, str(tmp_path), zones=f"{odd_map_dir}/zone_features.parquet")
    layer = read_layer(spark, str(tmp_path), "zones")
    assert sorted(row["zone_id"] for row in collect_rows(layer.accepted)) == list(
        range(8)
    )
    assert {row["reason"] for row in collect_rows(layer.rejected)} == {
        "the feature is not a JSON object",
        "the geometry is not a Polygon or MultiPolygon",
        "the geometry has no points",
        "a point is not a longitude and latitude",
    }


def test_layer_load_failure_does_not_block_other_layer(spark, odd_map_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_layers(
            spark,
            str(tmp_path),
            streets=f"{tmp_path}/missing",
            zones=f"{odd_map_dir}/zone_features.parquet",
        )
    assert read_layer(spark, str(tmp_path), "zones").accepted.count() == 8
