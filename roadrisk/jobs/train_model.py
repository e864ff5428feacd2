"""Train, evaluate and save severity models."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.ml import selection
from roadrisk.ml.store import save_model
from roadrisk.ml.training import (
    BoostingParams,
    ForestParams,
    fit_model,
    held_out,
    split_examples,
)
from roadrisk.operators.cleaning import audit_counts
from roadrisk.operators.columns import create_literal_df
from roadrisk.operators.evaluation import evaluate
from roadrisk.operators.sampling import in_sample
from roadrisk.schemas import SEVERITY_LEVELS
from roadrisk.sources.accidents import assign_unique_accident_ids, read_accidents
from roadrisk.sources.documents import write_json
from roadrisk.sources.tables import write_table
from roadrisk.sources.versions import VersionedFolder
from roadrisk.workspace import run_concurrently

MAX_REPORTED_FEATURES = 20

# Settings for a cheaper training run: half the iterations, on a sample of the accidents.
SAMPLE_BOOSTING = BoostingParams(iterations=50)
SAMPLE_FRACTION = 0.6


class TrainingRun(NamedTuple):
    """Training output: the split and prediction for every usable accident, and the saved report."""

    predictions: DataFrame
    report: dict


def _compute_input_stats(accidents: DataFrame, sample_fraction: float) -> dict:
    """Compute row counts before and after sampling, and the sample's severity and cleaning counts, in one pass."""
    level_counts = (
        F.count_if(F.col("severity") == level).alias(str(level))
        for level in SEVERITY_LEVELS
    )
    group_stats = (
        accidents.groupBy(in_sample(sample_fraction).alias("sampled"))
        .agg(
            F.struct(*audit_counts()).alias("cleaning"),
            F.struct(*level_counts).alias("severities"),
        )
        .collect()
    )
    sample_stats = next(row for row in group_stats if row.sampled)
    return {
        "rows_before_sampling": sum(row.cleaning.rows_in for row in group_stats),
        "rows_after_sampling": sample_stats.cleaning.rows_in,
        "severity_distribution": {
            **sample_stats.severities.asDict(),
            "other": sample_stats.cleaning.rows_in - sum(sample_stats.severities),
        },
        "cleaning": sample_stats.cleaning.asDict(),
    }


def _compute_test_metrics(predictions: DataFrame) -> dict:
    """Compute metrics on the test split. The confusion matrix has one row per true severity level."""
    metrics = evaluate(held_out(predictions)).first().asDict(recursive=True)
    cells = metrics.pop("confusion")
    num_levels = len(SEVERITY_LEVELS)
    return {
        **metrics,
        "confusion_matrix": [
            cells[start : start + num_levels]
            for start in range(0, len(cells), num_levels)
        ],
        "predictions_per_level": {
            str(level["severity"]): level["predicted"] for level in metrics["levels"]
        },
    }


def train_model(
    spark: SparkSession,
    source: str,
    output: str,
    params: BoostingParams | ForestParams,
    sample_fraction: float = 1.0,
) -> TrainingRun:
    """Fit a model on 80% of the usable accidents in ``source``, a CSV export or a table.

    Replaces any model of the same kind in ``output``. Writes the scored rows to ``<output>/predictions``,
    and the input statistics, test metrics and top feature importances to ``<output>/report``.
    """
    is_sampled = in_sample(sample_fraction)
    accidents = read_accidents(spark, source)
    examples = split_examples(accidents.where(is_sampled))
    model = fit_model(examples, params)
    scored = model.score(examples).select(
        "accident_id", "split", "severity", "predicted_severity", "probabilities"
    )
    actions = (
        lambda: write_table(
            assign_unique_accident_ids(scored), f"{output}/predictions", "replace"
        ),
        lambda: _compute_input_stats(accidents, sample_fraction),
        lambda: save_model(spark, model, output),
    )
    predictions, input_stats, _ = run_concurrently(
        spark, lambda action: action(), actions
    )
    report = {
        "model": model.kind.value,
        "settings": vars(params),
        **input_stats,
        "test": _compute_test_metrics(predictions),
        "top_features": dict(
            list(model.feature_importance().items())[:MAX_REPORTED_FEATURES]
        ),
    }
    with VersionedFolder(spark, f"{output}/report").new_version() as folder:
        write_json(spark, f"{folder}/report.json", report)
    return TrainingRun(predictions, report)


def tune_model(spark: SparkSession, source: str, output: str, **grid) -> DataFrame:
    """Tune the forest over ``grid`` (see :func:`roadrisk.ml.selection.tune_forest`) and save the best model.

    Returns one row per grid point. The test split is used only to evaluate the best model.
    """
    examples = split_examples(read_accidents(spark, source))
    tuning = selection.tune_forest(examples, **grid)
    save_model(spark, tuning.model, output)
    metrics = evaluate(tuning.model.score(held_out(examples))).first()
    grid_results = [
        {
            "max_depth": max_depth,
            "num_trees": num_trees,
            "usable_rows": F.lit(tuning.train_rows + metrics.accidents).cast("bigint"),
            "mean_f1": mean_f1,
            "is_best": (max_depth, num_trees) == tuning.best,
        }
        for (max_depth, num_trees), mean_f1 in tuning.mean_f1.items()
    ]
    return create_literal_df(spark, grid_results).withColumn(
        "test_mean_recall", F.when(F.col("is_best"), metrics.mean_recall)
    )
