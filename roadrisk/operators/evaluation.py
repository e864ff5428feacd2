"""Predict severity from class scores and evaluate predictions against the ground truth.

The metrics take rows with ``severity`` and ``predicted_severity`` and ignore those whose actual severity
is not 1 to 4. All derive from the 16 counts of the confusion matrix, so each needs a single pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.numbers import finite_or_null, ratio_or_zero
from roadrisk.functions.severity import is_valid, most_likely_severity, normalize_scores
from roadrisk.schemas import SEVERITY_LEVELS

_NUM_CLASSES = len(SEVERITY_LEVELS)


def combine_class_scores(accidents: DataFrame, class_scores: DataFrame) -> DataFrame:
    """Return probabilities and a predicted severity for each accident that has a score for all four classes.

    The scores are pivoted to one row per accident, which also deduplicates them, and joined once.
    """
    score = finite_or_null(F.get("probability", 1))
    score_cols = [f"score_{level}" for level in SEVERITY_LEVELS]
    pivoted_df = (
        class_scores.groupBy("accident_id")
        .agg(
            *(
                F.max(F.when(F.col("class_index") == index, score)).alias(name)
                for index, name in enumerate(score_cols)
            )
        )
        .dropna(subset=score_cols)
    )
    probabilities = normalize_scores([F.col(name) for name in score_cols])
    return accidents.join(pivoted_df, "accident_id").select(
        "accident_id",
        "severity",
        *(
            value.alias(f"probability_{level}")
            for level, value in zip(SEVERITY_LEVELS, probabilities)
        ),
        most_likely_severity(F.array(*score_cols)).alias("predicted_severity"),
    )


def _count_by(predictions: DataFrame, *group_cols: str) -> DataFrame:
    return (
        predictions.where(is_valid(F.col("severity")))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("accidents"))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count accidents for each observed pair of actual and predicted severity."""
    return _count_by(predictions, "severity", "predicted_severity")


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Return the count and share of accidents for each predicted severity."""
    share = F.col("accidents") / F.sum("accidents").over(Window.partitionBy())
    return _count_by(predictions, "predicted_severity").withColumn("share", share)


def _level_metrics(index: Column) -> Column:
    confusion = F.col("confusion")
    actual_count = sum(
        confusion[index * _NUM_CLASSES + other] for other in range(_NUM_CLASSES)
    )
    predicted_count = sum(
        confusion[other * _NUM_CLASSES + index] for other in range(_NUM_CLASSES)
    )
    true_positives = confusion[index * _NUM_CLASSES + index]
    return F.struct(
        (index + 1).alias("severity"),
        actual_count.alias("actual"),
        predicted_count.alias("predicted"),
        true_positives.alias("correct"),
        ratio_or_zero(true_positives, predicted_count).alias("precision"),
        ratio_or_zero(true_positives, actual_count).alias("recall"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with all evaluation metrics.

    ``confusion`` is the confusion matrix flattened by actual, then predicted class, and ``levels`` holds the
    per-class metrics. The weighted metrics weight each class by its support; ``mean_recall`` is the macro
    average, so it reflects performance on rare classes.
    """

    def sum_over_levels(metric: Callable[[Column], Column]) -> Column:
        return F.aggregate("levels", F.lit(0.0), lambda acc, level: acc + metric(level))

    def weighted_average(metric: Callable[[Column], Column]) -> Column:
        return F.try_divide(
            sum_over_levels(lambda level: metric(level) * level["actual"]), "accidents"
        )

    def f1(level: Column) -> Column:
        return ratio_or_zero(2 * level["correct"], level["actual"] + level["predicted"])

    confusion_counts = (
        F.count_if(
            (F.col("severity") == actual) & (F.col("predicted_severity") == predicted)
        )
        for actual in SEVERITY_LEVELS
        for predicted in SEVERITY_LEVELS
    )
    return (
        predictions.where(is_valid(F.col("severity")))
        .agg(
            F.count("*").alias("accidents"),
            F.array(*confusion_counts).alias("confusion"),
        )
        .withColumn(
            "levels", F.transform(F.lit(list(range(_NUM_CLASSES))), _level_metrics)
        )
        .withColumns(
            {
                "accuracy": F.try_divide(
                    sum_over_levels(lambda level: level["correct"]), "accidents"
                ),
                "weighted_precision": weighted_average(
                    lambda level: level["precision"]
                ),
                "weighted_recall": weighted_average(lambda level: level["recall"]),
                "weighted_f1": weighted_average(f1),
                "mean_recall": sum_over_levels(lambda level: level["recall"])
                / _NUM_CLASSES,
            }
        )
    )


def per_class_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row per severity level with its actual, predicted and correct counts, precision and recall."""
    return evaluate(predictions).select(F.inline("levels"))
