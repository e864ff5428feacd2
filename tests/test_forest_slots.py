"""Compare forests trained with categorical features in numeric versus nominal vector slots."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.functions.features import CATEGORY_DEFAULTS, MODEL_INPUTS
from roadrisk.ml import selection, training
from roadrisk.ml.training import ForestParams, fit_forest, training_set

CATEGORICAL_SPLIT_MARKER = " in {"


def make_synthetic_examples(spark, num_rows, night_predicate="id % 3 = 0"):
    """Generate examples whose first 100 rows pair ten rare conditions with high severity to encourage splits on them."""
    numeric_cols = (name for name in MODEL_INPUTS if name not in CATEGORY_DEFAULTS)
    return spark.range(num_rows).selectExpr(
        "id AS accident_id",
        "'train' AS split",
        f"if(id < 100, 3 + int({night_predicate}), 1 + int(pmod(hash(id), 10) < 2 + id % 2 * 4)) AS severity",
        *(f"double(pmod(hash(id, '{name}'), 50)) AS {name}" for name in numeric_cols),
        "if(id < 100, 'Rare ' || floor(sqrt(id)), if(id % 2 = 0, 'Clear', 'Rain')) AS weather_condition",
        f"if({night_predicate}, 'Night', 'Day') AS sunrise_sunset",
    )


def fit_numeric_and_categorical(examples_df, params, monkeypatch):
    with training_set(examples_df) as data:
        numeric_model = fit_forest(data, params)
        monkeypatch.setattr(
            training.TrainingSet,
            "_suits_numeric_slots",
            lambda *_: False,
            raising=False,
        )
        return numeric_model, fit_forest(data, params)


def assert_models_equivalent(models, examples_df):
    input_df = examples_df.where(F.col("accident_id") < 500)
    scores = (
        [
            row.probabilities
            for row in model.score(input_df).orderBy("accident_id").collect()
        ]
        for model in models
    )
    np.testing.assert_allclose(*scores, atol=1e-9)
    np.testing.assert_allclose(
        *(model.classifiers[0].featureImportances.toArray() for model in models),
        atol=1e-9,
    )


def test_numeric_slots_give_equivalent_forest_when_sample_misses_category(
    spark, monkeypatch
):
    examples_df = make_synthetic_examples(spark, 100_000)
    numeric_model, nominal_model = fit_numeric_and_categorical(
        examples_df, ForestParams(trees=8, depth=4, min_leaf_rows=2), monkeypatch
    )
    assert CATEGORICAL_SPLIT_MARKER in nominal_model.classifiers[0].toDebugString
    assert CATEGORICAL_SPLIT_MARKER not in numeric_model.classifiers[0].toDebugString
    assert_models_equivalent((numeric_model, nominal_model), examples_df)


@pytest.mark.parametrize(("night", "bins"), [("id < 2", 32), ("id % 3 = 0", 2)])
def test_slots_stay_nominal_when_split_threshold_could_be_missed(spark, night, bins):
    with training_set(make_synthetic_examples(spark, 1_000, night)) as data:
        assert (
            data.multiclass(bins).schema["features"] == data.vectors.schema["features"]
        )


@pytest.mark.parametrize("night", ["id % 3 = 0", "false"])
def test_numeric_vectors_round_to_original_vectors(spark, night):
    with training_set(make_synthetic_examples(spark, 200, night)) as data:
        numeric, original = (
            np.array(
                [row.features.toArray() for row in df.orderBy("accident_id").collect()]
            )
            for df in (data.multiclass(), data.vectors)
        )
    assert (numeric != original).any()
    np.testing.assert_array_equal(
        np.where(numeric == original, numeric, numeric.round()), original
    )


def test_tuning_fits_forests_on_numeric_slots(spark):
    tuning_result = selection.tune_forest(
        make_synthetic_examples(spark, 400), depths=(3,), tree_counts=(6,), folds=2
    )
    assert tuning_result.model.feature_importance()["weather_condition"] > 0
    assert (
        CATEGORICAL_SPLIT_MARKER not in tuning_result.model.classifiers[0].toDebugString
    )
