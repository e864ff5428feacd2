"""Train, apply and evaluate severity models.

Models are full-size by default. For a smaller model, pass settings such as ``ForestParams(trees=24, depth=6)``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.jobs.predict import serve_predictions, score_accidents
from roadrisk.jobs.train_model import (
    SAMPLE_BOOSTING,
    SAMPLE_FRACTION,
    train_model,
    tune_model,
)
from roadrisk.ml.selection import DEPTHS, TREE_COUNTS, compare_models
from roadrisk.ml.store import save_model
from roadrisk.ml.training import BoostingParams, ForestParams, fit_model, split_examples
from roadrisk.operators import evaluation
from roadrisk.operators.columns import create_literal_df
from roadrisk.sources.tables import load_table, table_path
from roadrisk.workspace import scratch_folder


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_examples(load_table(spark, data_dir, "accidents"))


def _train(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingParams | ForestParams,
    fraction: float = 1.0,
) -> DataFrame:
    input_path = table_path(data_dir, "accidents")
    output_dir = scratch_folder(spark, "models")
    return train_model(spark, input_path, output_dir, settings, fraction).predictions


def train_and_save(
    spark: SparkSession, data_dir: str, settings: BoostingParams | ForestParams
) -> str:
    """Fit a model on the accidents table, save it to a scratch directory and return that path."""
    model_dir = scratch_folder(spark, "models")
    save_model(spark, fit_model(_load_examples(spark, data_dir), settings), model_dir)
    return model_dir


def train_severity_boosted(
    spark: SparkSession, data_dir: str, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train, evaluate and save four boosted models, and return a prediction for each valid accident."""
    return _train(spark, data_dir, settings)


def train_severity_forest(
    spark: SparkSession, data_dir: str, settings: ForestParams = ForestParams()
) -> DataFrame:
    """Train, evaluate and save a random forest, and return a prediction for each valid accident."""
    return _train(spark, data_dir, settings)


def train_severity_on_sample(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingParams = SAMPLE_BOOSTING,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Train boosted models at lower cost, by default with half the iterations on a 60% sample."""
    return _train(spark, data_dir, settings, fraction)


def tune_severity_forest(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
) -> DataFrame:
    """Tune the random forest's depth and tree count with cross-validation, and save the best model."""
    input_path = table_path(data_dir, "accidents")
    output_dir = scratch_folder(spark, "models")
    return tune_model(
        spark, input_path, output_dir, depths=depths, tree_counts=tree_counts
    )


def compare_severity_models(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingParams = BoostingParams(),
    forest: ForestParams = ForestParams(),
) -> DataFrame:
    """Return test metrics for the three model types on the same train/test split."""
    return compare_models(_load_examples(spark, data_dir), boosting, forest)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Rank the 21 features by their importance in the boosted models."""
    importances = fit_model(
        _load_examples(spark, data_dir), settings
    ).feature_importance()
    ranked = enumerate(importances.items(), 1)
    return create_literal_df(
        spark,
        [
            {"feature": name, "importance": score, "rank": rank}
            for rank, (name, score) in ranked
        ],
    )


def score_accidents_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ForestParams = ForestParams(),
) -> DataFrame:
    """Score historical accidents with the model in ``model_dir``, or train a random forest first if omitted."""
    model_dir = model_dir or train_and_save(spark, data_dir, settings)
    return score_accidents(load_table(spark, data_dir, "accidents"), model_dir)


def predict_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score prediction requests with the model in ``model_dir``, or train boosted models first if omitted."""
    model_dir = model_dir or train_and_save(spark, data_dir, settings)
    requests = load_table(spark, data_dir, "prediction_requests")
    input_summary = F.col("input_summary")
    return serve_predictions(
        requests, model_dir, scratch_folder(spark, "answers")
    ).select(
        "request_id",
        "status",
        input_summary["location"][0].alias("latitude"),
        input_summary["location"][1].alias("longitude"),
        *(
            input_summary[name].alias(name)
            for name in ("hour", "day_of_week", "weather", "time_of_day")
        ),
        "predicted_severity",
        "probabilities",
    )


def combine_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each accident's severity from the per-class scores written by four external jobs."""
    scores = load_table(spark, data_dir, "class_scores")
    return evaluation.combine_class_scores(
        load_table(spark, data_dir, "accidents"), scores
    )


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for the combined class scores."""
    return evaluation.evaluate(combine_class_scores(spark, data_dir)).select(
        "accidents", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored accidents by actual and predicted severity."""
    return evaluation.confusion_matrix(combine_class_scores(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of severity levels predicted from the combined class scores."""
    return evaluation.prediction_distribution(combine_class_scores(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per severity level for the combined class scores."""
    return evaluation.per_class_metrics(combine_class_scores(spark, data_dir))
