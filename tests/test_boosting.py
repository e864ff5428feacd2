"""Parity tests for histogram-based gradient boosting against MLlib."""

import random

import numpy as np
import pytest

from roadrisk.functions.features import CATEGORY_DEFAULTS, MODEL_INPUTS
from roadrisk.ml import boosting
from roadrisk.ml.store import load_model, save_model
from roadrisk.ml.training import (
    BoostingParams,
    fit_model,
    set_probability_output_only,
    training_set,
)

SETTINGS = BoostingParams(iterations=3, depth=2)


def make_synthetic_examples(spark, num_rows):
    rng = random.Random(0)
    numeric_cols = [name for name in MODEL_INPUTS if name not in CATEGORY_DEFAULTS]

    def make_example(accident_id):
        row = {name: rng.choice([0.0, rng.uniform(-5, 20)]) for name in numeric_cols}
        condition = rng.choices(["Clear", "Rain", "Snow", "Fog"], [8, 4, 2, 1])[0]
        severity = (
            1
            + (condition == "Rain")
            + (row["temperature"] > rng.uniform(5, 15))
            + (rng.random() < 0.3)
        )
        base_fields = {
            "accident_id": accident_id,
            "split": "train",
            "severity": severity,
        }
        return (
            row
            | base_fields
            | {
                "weather_condition": condition,
                "sunrise_sunset": rng.choice(["Day", "Night"]),
            }
        )

    return spark.createDataFrame(
        [make_example(accident_id) for accident_id in range(num_rows)]
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return enough rows to span two partitions and trigger sampling for split thresholds."""
    return make_synthetic_examples(spark, 12_000)


@pytest.fixture(scope="module")
def model(examples):
    return fit_model(examples, SETTINGS)


@pytest.fixture(scope="module")
def mllib_level_3(examples):
    with training_set(examples) as data:
        return set_probability_output_only(SETTINGS.classifier(), "expected").fit(
            data.binary(3)
        )


def assert_scores_close(model, mllib_level_3, input_df):
    scored_df = mllib_level_3.transform(
        model.classifiers[2].transform(model.preparation.transform(input_df))
    )
    rows = scored_df.select("_level_3", "expected").collect()
    np.testing.assert_allclose(
        *([row[col_index][1] for row in rows] for col_index in (0, 1)), rtol=1e-9
    )


def test_scores_match_mllib(model, mllib_level_3, examples):
    assert_scores_close(model, mllib_level_3, examples)


def test_all_four_models_share_each_pass_unless_histograms_exceed_limit(
    spark, monkeypatch
):
    passes, original_split = [], boosting._split

    def spy_split(blocks, problems, routes, pending_nodes, first):
        passes.append([model_index for model_index, _ in pending_nodes])
        original_split(blocks, problems, routes, pending_nodes, first)

    def fit_and_dump_trees():
        fitted_model = fit_model(
            make_synthetic_examples(spark, 300), BoostingParams(iterations=1, depth=2)
        )
        return [
            classifier.toDebugString.splitlines()[1:]
            for classifier in fitted_model.classifiers
        ]

    monkeypatch.setattr(boosting, "_split", spy_split)
    shared_pass_trees = fit_and_dump_trees()
    assert [set(model_indices) for model_indices in passes] == [{0, 1, 2, 3}] * 2
    monkeypatch.setattr(boosting, "_CELLS_PER_PASS", 1)
    assert fit_and_dump_trees() == shared_pass_trees
    assert {len(model_indices) for model_indices in passes[2:]} == {1}


def test_feature_importances_match_mllib(model, mllib_level_3):
    actual, expected = (
        gbt.featureImportances.toArray()
        for gbt in (model.classifiers[2], mllib_level_3)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert set(list(model.feature_importance())[:2]) == {
        "weather_condition",
        "temperature",
    }


def test_reloaded_model_matches_mllib_on_unseen_categories(
    spark, model, mllib_level_3, tmp_path
):
    save_model(spark, model, str(tmp_path))
    unseen_df = make_synthetic_examples(spark, 200).replace("Snow", "Volcanic Ash")
    assert_scores_close(load_model(spark, str(tmp_path)), mllib_level_3, unseen_df)
