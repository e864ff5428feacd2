"""Check that forests train sequentially when their copies of the training data would not all fit in memory."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from roadrisk.ml import selection, training
from roadrisk.ml.training import BoostingParams, ForestParams
from tests.test_boosting import make_synthetic_examples


@pytest.fixture
def forests_running(monkeypatch):
    """Set a minimal memory budget and record the number of concurrent forest fits as each one starts."""
    active_fits = []
    concurrency_counts = []
    original_fit = RandomForestClassifier._fit

    def spy_fit(classifier, df):
        active_fits.append(classifier)
        concurrency_counts.append(len(active_fits))
        model = original_fit(classifier, df)
        active_fits.pop()
        return model

    monkeypatch.setattr(training, "_CACHE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    return concurrency_counts


def test_model_comparison_fits_forests_sequentially(spark, forests_running):
    selection.compare_models(
        make_synthetic_examples(spark, 200),
        BoostingParams(iterations=1, depth=1),
        ForestParams(trees=2, depth=1),
    )
    assert forests_running == [1] * 5


def test_tuning_fits_forests_sequentially(spark, forests_running):
    selection.tune_forest(
        make_synthetic_examples(spark, 200), depths=(1,), tree_counts=(2, 3), folds=2
    )
    assert forests_running == [1] * 5
