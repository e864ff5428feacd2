"""Tests for training, saving and scoring severity models, evaluated on held-out rows."""

import csv
import json
import math
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from roadrisk.functions.features import FEATURES
from roadrisk.jobs.predict import serve_predictions
from roadrisk.jobs.train_model import train_model
from roadrisk.ml.model import ModelKind
from roadrisk.ml.preparation import FeaturePreparation
from roadrisk.ml.store import load_model, save_model
from roadrisk.ml.training import (
    BoostingParams,
    ForestParams,
    fit_model,
    split_examples,
    training_set,
)
from roadrisk.operators.balancing import ClassBalance, severity_level_indicators
from roadrisk.operators.cleaning import (
    filter_scorable_accidents,
    compute_weather_means,
    filter_valid_accidents,
    with_time_parts,
)
from roadrisk.plans import models, preparation, preparation_sql
from roadrisk.sources.accident_csv import HEADER_TO_COLUMN
from roadrisk.sources.tables import load_table
from tests.support import (
    QUICK_BOOSTING,
    QUICK_FOREST,
    assert_valid_predictions,
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

# A baseline that always predicts the same severity level has a mean recall of 0.25.
MIN_RECALL = 0.5


def mean_recall(rows):
    true_positives = Counter(
        row["severity"] for row in rows if row["severity"] == row["predicted_severity"]
    )
    class_counts = Counter(row["severity"] for row in rows)
    return (
        sum(true_positives[level] / class_counts[level] for level in (1, 2, 3, 4)) / 4
    )


def held_out(rows):
    return [row for row in rows if row["split"] == "test"]


@pytest.fixture(scope="module")
def usable_ids(data_dir):
    return sorted(
        row["accident_id"] for row in run_sql(data_dir, preparation_sql.CLEAN_ACCIDENTS)
    )


@pytest.fixture(scope="module")
def boosted(spark, data_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("boosted"))
    return model_dir, train_model(
        spark, f"{data_dir}/accidents.parquet", model_dir, QUICK_BOOSTING
    )


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (models.train_severity_boosted, QUICK_BOOSTING),
        (models.train_severity_forest, QUICK_FOREST),
    ],
)
def test_training_scores_every_valid_accident(spark, data_dir, usable_ids, query, size):
    rows = collect_rows(query(spark, data_dir, size))
    assert sorted(row["accident_id"] for row in rows) == usable_ids
    assert_valid_predictions(rows)
    assert mean_recall(held_out(rows)) > MIN_RECALL


def test_training_on_a_sample(spark, data_dir, usable_ids):
    rows = collect_rows(
        models.train_severity_on_sample(
            spark, data_dir, BoostingParams(iterations=3, depth=4)
        )
    )
    assert abs(len(rows) - 0.6 * len(usable_ids)) <= 2.5 * math.sqrt(len(usable_ids))
    assert len(held_out(rows)) / len(rows) == pytest.approx(0.2, abs=0.02)
    assert mean_recall(held_out(rows)) > MIN_RECALL


def test_report_metrics_match_mllib(data_dir, boosted):
    model_dir, run = boosted
    test_df = run.predictions.where("split = 'test'").select(
        F.col("severity").cast("double").alias("label"),
        F.col("predicted_severity").cast("double").alias("prediction"),
    )
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_f1": "f1",
    }
    for report_metric, mllib_metric in metric_names.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
            test_df
        )
        assert run.report["test"][report_metric] == pytest.approx(expected)
    assert (
        run.report["cleaning"] == run_sql(data_dir, preparation_sql.CLEANING_AUDIT)[0]
    )
    assert (
        sum(run.report["severity_distribution"].values())
        == run.report["rows_before_sampling"]
    )
    assert len(run.report["top_features"]) == 20
    assert (
        json.loads(next(Path(model_dir).glob("report/*/report.json")).read_text())
        == run.report
    )


def test_training_from_csv_with_missing_columns(spark, small_dir, tmp_path):
    header_map = {
        header.upper(): column
        for header, column in HEADER_TO_COLUMN.items()
        if column not in ("pressure", "sunrise_sunset")
    }
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        records = (
            [row[column] for column in header_map.values()]
            for row in read_table_rows(small_dir, "accidents")
        )
        csv.writer(file).writerows([list(header_map), *records])
    run = train_model(
        spark,
        str(tmp_path / "export.csv"),
        str(tmp_path / "models"),
        ForestParams(trees=3, depth=3),
    )
    assert (
        run.report["cleaning"] == run_sql(small_dir, preparation_sql.CLEANING_AUDIT)[0]
    )
    assert_valid_predictions(collect_rows(run.predictions))


@pytest.mark.parametrize(
    "settings", [BoostingParams(iterations=2, depth=2), ForestParams(trees=2, depth=2)]
)
def test_save_and_load_preserves_edge_case_predictions(
    spark, odd_dir, small_dir, tmp_path, settings
):
    """The edge-case table has no severity 4 or pressure values, and all categories in the small table are unseen."""
    model = fit_model(split_examples(load_table(spark, odd_dir, "accidents")), settings)
    save_model(spark, model, str(tmp_path))
    combined_df = load_table(spark, odd_dir, "accidents").union(
        load_table(spark, small_dir, "accidents")
    )
    input_df = with_time_parts(filter_scorable_accidents(combined_df))
    expected = collect_rows(model.score(input_df))
    assert len(expected) == input_df.count()
    assert_valid_predictions(expected)
    assert_same_rows(load_model(spark, str(tmp_path)).score(input_df), expected)
    assert 0 < model.preparation.drop_unseen(input_df).count() < len(expected)


def test_holdout_rows_do_not_leak_into_feature_preparation(spark, small_dir):
    examples = split_examples(load_table(spark, small_dir, "accidents"))
    perturbed_examples = examples.withColumns(
        {
            name: F.when(F.col("split") == "test", value).otherwise(F.col(name))
            for name, value in {
                "temperature": 1e6,
                "weather_condition": "Leaked",
                "severity": 4,
            }.items()
        }
    )
    with training_set(examples) as baseline, training_set(
        perturbed_examples
    ) as perturbed:
        assert (baseline.preparation, baseline.balance) == (
            perturbed.preparation,
            perturbed.balance,
        )
        assert_same_rows(baseline.preparation.codes, perturbed.preparation.codes)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_computes_means_and_class_counts_in_one_scan(spark, request, tables):
    valid_df = filter_valid_accidents(
        load_table(spark, request.getfixturevalue(tables), "accidents")
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = valid_df.where(
        F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
    )
    fitted, counts = FeaturePreparation.fit_and_count(
        instrumented_df, severity_level_indicators()
    )
    assert fitted.means == pytest.approx(compute_weather_means(valid_df))
    assert ClassBalance.from_counts(counts) == ClassBalance.of(valid_df)
    assert rows_read.value == valid_df.count()


def test_training_is_independent_of_partitioning(spark, data_dir):
    examples = split_examples(load_table(spark, data_dir, "accidents"))
    first, second = (
        fit_model(df, ForestParams(trees=3, depth=4))
        for df in (examples, examples.repartition(13, "city"))
    )
    assert_same_rows(
        *(
            model.score(examples).select("accident_id", "probabilities")
            for model in (first, second)
        )
    )


def test_supports_high_cardinality_categorical_features(spark, data_dir, tmp_path):
    rows = [
        row
        | {"accident_id": i, "weather_condition": f"condition {i}", "description": None}
        for i, row in enumerate((read_table_rows(data_dir, "accidents") * 2)[:13_500])
    ]
    input_dir = write_tables(tmp_path, accidents=rows)
    assert len(preparation.feature_vectors(spark, input_dir).first().features) > 13_000
    model_dir = models.train_and_save(
        spark, input_dir, ForestParams(trees=2, depth=1, bins=2)
    )
    assert (
        load_model(spark, model_dir).preparation.category_counts["weather_condition"]
        > 10_000
    )
    assert_valid_predictions(
        collect_rows(models.score_accidents_saved_model(spark, input_dir, model_dir))
    )


def test_duplicate_csv_rows_get_unique_ids_and_same_split(spark, tmp_path):
    lines = [f"{1 + i % 4},2021-01-01 10:00:00,{i},5" for i in range(40)]
    (tmp_path / "export.csv").write_text(
        "\n".join(["Severity,Start_Time,Start_Lat,Start_Lng", *lines * 7])
    )
    run = train_model(
        spark,
        str(tmp_path / "export.csv"),
        str(tmp_path / "models"),
        ForestParams(trees=1, depth=1),
    )
    rows = collect_rows(run.predictions)
    assert len({row["accident_id"] for row in rows}) == len(rows) == 280
    assert all(
        count % 7 == 0
        for count in Counter((row["split"], row["severity"]) for row in rows).values()
    )


def test_training_raises_without_valid_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable"):
        models.train_severity_forest(spark, empty_dir)


def test_boosted_models_are_preferred_only_when_complete(
    spark, boosted, saved_forest, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    shutil.copytree(saved_forest, tmp_path, dirs_exist_ok=True)
    shutil.copytree(
        boosted[0],
        tmp_path,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns("level-3"),
    )
    assert load_model(spark, str(tmp_path)).kind is ModelKind.FOREST
    shutil.copytree(boosted[0], tmp_path, dirs_exist_ok=True)
    assert load_model(spark, str(tmp_path)).kind is ModelKind.ONE_VS_REST_BOOSTED


def test_saved_forest_scores_all_scorable_accidents(spark, data_dir, saved_forest):
    rows = collect_rows(
        models.score_accidents_saved_model(spark, data_dir, saved_forest)
    )
    scorable_sql = """SELECT accident_id, severity, 'forest' AS model_kind FROM accidents
        WHERE start_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)"""
    assert_same_rows(
        [dict(list(row.items())[:3]) for row in rows], run_sql(data_dir, scorable_sql)
    )
    assert_valid_predictions(rows)
    assert mean_recall(rows) > MIN_RECALL


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_responses_echo_inputs_and_match_direct_scoring(
    spark, request, boosted, tables
):
    input_dir = request.getfixturevalue(tables)
    requests_df = load_table(spark, input_dir, "prediction_requests").withColumn(
        "month", F.month("received_at")
    )
    parsed_df = preparation.request_defaults(spark, input_dir).join(
        requests_df, "request_id"
    )
    scored_df = load_model(spark, boosted[0]).score(parsed_df.where("status = 'ok'"))
    expected_df = scored_df.unionByName(
        parsed_df.where("status = 'rejected'"), allowMissingColumns=True
    ).withColumnsRenamed(
        {"weather_condition": "weather", "sunrise_sunset": "time_of_day"}
    )
    responses_df = models.predict_requests(spark, input_dir, boosted[0])
    assert_same_rows(responses_df, expected_df.select(*responses_df.columns))


def test_responses_are_written_as_json(spark, data_dir, boosted, tmp_path):
    serve_predictions(
        load_table(spark, data_dir, "prediction_requests"), boosted[0], str(tmp_path)
    )
    responses = [
        json.loads(line)
        for path in tmp_path.glob("*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert {tuple(response) for response in responses} == {
        (
            "request_id",
            "status",
            "predicted_severity",
            "probabilities",
            "input_summary",
        ),
        ("request_id", "status", "error"),
    }
    assert (
        len({response.get("predicted_severity") for response in responses} - {None})
        >= 3
    )


def test_importances_map_to_correct_features(spark, data_dir):
    rows = sorted(
        collect_rows(models.feature_importance(spark, data_dir, QUICK_BOOSTING)),
        key=lambda row: row["rank"],
    )
    names = [row["feature"] for row in rows]
    assert sorted(names) == sorted(FEATURES)
    assert rows == sorted(rows, key=lambda row: (-row["importance"], row["feature"]))
    assert sum(row["importance"] for row in rows) == pytest.approx(1)
    assert max(names.index("junction"), names.index("traffic_signal")) < names.index(
        "season"
    )


def test_tuning_refits_with_best_hyperparameters(spark, data_dir, usable_ids):
    rows = collect_rows(
        models.tune_severity_forest(
            spark, data_dir, depths=(4, 6), tree_counts=(12, 24)
        )
    )
    best, *others = sorted(
        rows, key=lambda row: (-row["mean_f1"], row["max_depth"], row["num_trees"])
    )
    assert len({(row["max_depth"], row["num_trees"]) for row in rows}) == 4
    assert best["is_best"] and best["test_mean_recall"] > MIN_RECALL
    assert all(not row["is_best"] and row["test_mean_recall"] is None for row in others)
    assert {row["usable_rows"] for row in rows} == {len(usable_ids)}


def test_compared_models_share_one_test_set(spark, data_dir, usable_ids):
    rows = collect_rows(
        models.compare_severity_models(spark, data_dir, QUICK_BOOSTING, QUICK_FOREST)
    )
    assert {row["model"] for row in rows} == set(ModelKind)
    class_counts = {
        tuple(sum(row["confusion"][start : start + 4]) for start in (0, 4, 8, 12))
        for row in rows
    }
    assert len(class_counts) == 1
    for row in rows:
        true_positives = row["confusion"][::5]
        assert (row["usable_rows"], row["test_rows"]) == (
            len(usable_ids),
            sum(row["confusion"]),
        )
        assert row["accuracy"] == pytest.approx(sum(true_positives) / row["test_rows"])
        assert row["mean_recall"] == pytest.approx(
            sum(tp / n for tp, n in zip(true_positives, *class_counts)) / 4
        )
        assert row["mean_recall"] > MIN_RECALL
