"""Hyperparameter tuning and model comparison."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.ml.model import ModelKind, SeverityModel
from roadrisk.ml.training import (
    BoostingParams,
    ForestParams,
    fit_forest,
    fit_one_vs_rest,
    held_out,
    set_probability_output_only,
    training_set,
)
from roadrisk.operators.evaluation import evaluate
from roadrisk.operators.sampling import assign_fold
from roadrisk.schemas import SEVERITY_LEVELS
from roadrisk.workspace import run_concurrently

DEPTHS = (10, 15, 20)
TREE_COUNTS = (100, 150, 200)


class TuningResult(NamedTuple):
    """Grid search result: the mean F1 per (depth, tree count), the best combination, and the refitted model."""

    mean_f1: dict[tuple[int, int], float]
    best: tuple[int, int]
    model: SeverityModel
    train_rows: int


def tune_forest(
    examples_df: DataFrame,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    folds: int = 3,
    parallelism: int = 4,
) -> TuningResult:
    """Grid-search a random forest by cross-validated weighted F1 on the 'train' split. Ties go to the smaller forest.

    Up to ``parallelism`` forests are fitted concurrently, subject to available memory.
    """
    param_grid = sorted(set(product(depths, tree_counts)))
    forest = ForestParams().classifier()
    validator = CrossValidator(
        estimator=forest,
        estimatorParamMaps=[
            {forest.maxDepth: depth, forest.numTrees: num_trees}
            for depth, num_trees in param_grid
        ],
        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
        numFolds=folds,
        foldCol="fold",
    )
    with training_set(examples_df) as train_data:
        validator.setParallelism(
            min(parallelism, train_data.forests_at_once(max(tree_counts)))
        )
        cv_model = validator.fit(
            train_data.multiclass().withColumn("fold", assign_fold(folds))
        )
    mean_f1 = dict(zip(param_grid, map(float, cv_model.avgMetrics)))
    model = SeverityModel(
        ModelKind.FOREST,
        train_data.preparation,
        (set_probability_output_only(cv_model.bestModel, "_levels"),),
    )
    return TuningResult(
        mean_f1, max(param_grid, key=mean_f1.get), model, train_data.balance.total
    )


def compare_models(
    examples_df: DataFrame, boosting_params: BoostingParams, forest_params: ForestParams
) -> DataFrame:
    """Fit each model kind on the same 'train' split and return one row of test metrics per model."""
    candidates = (
        (fit_forest, forest_params),
        (fit_one_vs_rest, boosting_params),
        (fit_one_vs_rest, forest_params),
    )
    with training_set(examples_df) as train_data:
        parallelism = (
            len(candidates)
            if train_data.forests_at_once(forest_params.trees) > len(SEVERITY_LEVELS)
            else 1
        )
        models = run_concurrently(
            examples_df.sparkSession,
            lambda candidate: candidate[0](train_data, candidate[1]),
            candidates,
            parallelism,
        )

    def compute_metrics(model: SeverityModel) -> DataFrame:
        return evaluate(model.score(held_out(examples_df))).select(
            F.lit(model.kind.value).alias("model"),
            (F.col("accidents") + train_data.balance.total).alias("usable_rows"),
            F.col("accidents").alias("test_rows"),
            "confusion",
            "accuracy",
            "weighted_f1",
            "mean_recall",
        )

    return reduce(DataFrame.unionByName, map(compute_metrics, models)).fillna(0.0)
