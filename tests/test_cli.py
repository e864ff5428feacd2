"""End-to-end tests that run every CLI command in typical workflow order."""

import json

import pytest

from roadrisk.cli import main
from roadrisk.sources.tables import read_table
from tests.support import collect_rows, read_table_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_csv_exports_to_predictions(spark, run, small_dir, tmp_path):
    (tmp_path / "exports").mkdir()
    for row in sorted(
        read_table_rows(small_dir, "accident_csv_lines"), key=lambda row: row["line_no"]
    ):
        with open(
            tmp_path / "exports" / f"{row['file_id']}.csv", "a", encoding="utf-8"
        ) as file:
            print(row["line"], file=file)
    accidents_dir = tmp_path / "history" / "accidents"
    models_dir = tmp_path / "models"
    small_model_args = ("--iterations", 1, "--depth", 2)

    assert "not_csv" in run(
        "load-accidents", tmp_path / "exports", tmp_path / "history"
    )
    run(
        "export-dashboard",
        accidents_dir,
        tmp_path / "dashboard",
        "--start",
        "2016-01-01",
    )
    assert len(list(tmp_path.glob("dashboard/*/*.json"))) == 5
    assert "true" in run(
        "tune", accidents_dir, models_dir, "--depths", 2, "--tree-counts", 2
    )
    assert (
        json.loads(
            run("train", accidents_dir, models_dir, "--model", "forest", "--trees", 2)
        )["settings"]["depth"]
        == 12
    )
    report = json.loads(
        run("train-on-sample", accidents_dir, models_dir, *small_model_args)
    )
    assert report["rows_after_sampling"] < report["rows_before_sampling"]
    assert "one_vs_rest_forest" in run(
        "compare", accidents_dir, "--trees", 1, *small_model_args
    )
    run("score", accidents_dir, models_dir, tmp_path / "scores")
    assert (
        read_table(spark, str(tmp_path / "scores")).first().model_kind
        == "one_vs_rest_boosted"
    )
    run(
        "answer-requests",
        f"{small_dir}/prediction_requests.parquet",
        models_dir,
        tmp_path / "answers",
    )
    assert list(tmp_path.glob("answers/*/*.json"))


def test_pipeline_from_pages_and_geojson_to_located_collisions(spark, run, tmp_path):
    def make_feature(feature_id, geometry_type, coordinates, **properties):
        return {
            "id": feature_id,
            "geometry": {"type": geometry_type, "coordinates": coordinates},
            "properties": properties,
        }

    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text(
        '[{"collision_id": "7", "latitude": "1.0", "longitude": "1.0"}]'
    )
    assert (
        json.loads(run("ingest-collisions", tmp_path / "pages", tmp_path / "store"))[
            "load"
        ]["inserted"]
        == 1
    )
    (tmp_path / "pages" / "2.json").write_text(
        '[{"collision_id": "7", "contributing_factor_vehicle_1": "Ice"}]'
    )
    run("follow-collisions", tmp_path / "pages", tmp_path / "store")
    assert "1. Ice" in run("report-factors", tmp_path / "store", tmp_path / "report")
    assert "|7 " in run(
        "find-collisions", tmp_path / "store", tmp_path / "found", "--box", 0, 2, 0, 2
    )

    streets = [
        make_feature(1, "Point", [1, 1]),
        make_feature(
            2, "LineString", [[0.999, 1.0005], [1.001, 1.0005]], street_name="Mill Lane"
        ),
        make_feature(
            3,
            "MultiLineString",
            [[[0.99, 1], [0.995, 1]], [[1.005, 1], [1.01, 1]]],
            street_name="Gap Road",
        ),
    ]
    zones = [
        make_feature(
            9,
            "Polygon",
            [[[0.9, 0.9], [1.1, 0.9], [1, 1.1], [0.9, 0.9]]],
            zone_name="Centre",
        )
    ]
    (tmp_path / "streets.geojsonl").write_text("\n".join(map(json.dumps, streets)))
    (tmp_path / "zones.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": zones}, indent=1)
    )
    source_args = (
        "--streets",
        tmp_path / "streets.geojsonl",
        "--zones",
        tmp_path / "zones.geojson",
    )
    run("load-layers", tmp_path / "layers", *source_args)
    run(
        "locate-collisions",
        tmp_path / "store",
        tmp_path / "layers",
        tmp_path / "located",
    )
    (row,) = collect_rows(read_table(spark, str(tmp_path / "located")))
    assert (row["street_name"], row["distance_m"], row["zone_name"]) == (
        "Mill Lane",
        55.66,
        "Centre",
    )


def test_live_command_matches_running_steps_individually(
    run, small_dir, saved_forest, tmp_path
):
    input_paths = [
        f"{small_dir}/{name}.parquet"
        for name in ("incident_reports", "weather_observations", "state_names")
    ]
    log_dir = tmp_path / "log"
    jobs_dir = tmp_path / "jobs"
    assert "accident-all" in run("publish-events", *input_paths, log_dir, jobs_dir)
    assert "alerts" in run("consume-events", log_dir, jobs_dir)
    run("score-events", log_dir, saved_forest, jobs_dir)
    feed = run("prediction-feed", log_dir, jobs_dir)
    assert feed.count("\n") > 50
    status = json.loads(run("feed-status", log_dir, jobs_dir))
    assert status["feed_size"] == sum(status["severity_counts"].values()) == 50
    assert (
        run(
            "live",
            *input_paths,
            saved_forest,
            tmp_path / "other-log",
            tmp_path / "chain",
        )
        == feed
    )


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "ingest-collisions" in capsys.readouterr().out
