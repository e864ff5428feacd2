"""Train class-weighted tree ensembles."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassifier,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.features import CATEGORY_DEFAULTS, MODEL_INPUTS
from roadrisk.ml.boosting import fit_boosted
from roadrisk.ml.model import ModelKind, SeverityModel
from roadrisk.ml.preparation import FeaturePreparation, as_nominal
from roadrisk.operators.balancing import ClassBalance, severity_level_indicators
from roadrisk.operators.cleaning import filter_valid_accidents, with_time_parts
from roadrisk.operators.sampling import SEED, train_test_split
from roadrisk.schemas import SEVERITY_LEVELS
from roadrisk.workspace import run_concurrently

Classifier = TypeVar(
    "Classifier", ProbabilisticClassifier, ProbabilisticClassificationModel
)

# Training rows per partition.
_SMALLEST_PARTITION = 8_000
_LARGEST_PARTITION = 1_000_000

# Memory budget for the training data cached by concurrently fitted forests.
_CACHE_BYTES_PER_CORE = 256 << 20

# Above this vector size, dense vectors may cost more than they save.
_MAX_DENSE_FEATURES = 1_000

# MLlib reliably finds a numeric slot's split threshold if the slot is zero in at least this fraction of rows (about
# 50 in its sample of 10,000), and if there is a bin for each of the slot's three values and for zero.
_LEAST_EMPTY_SHARE, _SLOT_BINS = 0.005, 4


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree model."""

    iterations: int = 100
    depth: int = 12
    step: float = 0.1
    min_leaf_rows: int = 10
    bins: int = 32
    seed: int = SEED

    def classifier(self) -> GBTClassifier:
        """Create an unfitted classifier with these hyperparameters."""
        return GBTClassifier(
            maxIter=self.iterations,
            maxDepth=self.depth,
            stepSize=self.step,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
            weightCol="weight",
        )


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest."""

    trees: int = 100
    depth: int = 12
    row_share: float = 0.8
    min_leaf_rows: int = 10
    bins: int = 32
    seed: int = SEED

    def classifier(self) -> RandomForestClassifier:
        """Create an unfitted classifier with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            subsamplingRate=self.row_share,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            weightCol="weight",
        )


def split_examples(accidents: DataFrame) -> DataFrame:
    """Return valid accidents with all model inputs and a train/test ``split`` column."""
    return train_test_split(with_time_parts(filter_valid_accidents(accidents)))


def held_out(examples: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return examples.where(F.col("split") == "test")


@dataclass(frozen=True)
class TrainingSet:
    """Training data as feature ``vectors``, and as ``coded`` columns with a category index per one-hot block.

    Both are lazy and only computed when a model needs them.
    """

    vectors: DataFrame
    coded: DataFrame
    preparation: FeaturePreparation
    balance: ClassBalance

    def forests_at_once(self, trees: int) -> int:
        """Return how many forests can be fitted concurrently within the memory budget.

        Each forest caches its own copy of the rows, with one value per vector slot and per tree. Copies that spill
        to disk are read back for every tree level.
        """
        bytes_per_forest = self.balance.total * (
            100 + 4 * (len(self.preparation.slot_features()) + trees)
        )
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return max(cores * _CACHE_BYTES_PER_CORE // bytes_per_forest, 1)

    def _suits_numeric_slots(self, bins: int) -> bool:
        if (
            bins < _SLOT_BINS
            or len(self.preparation.slot_features()) > _MAX_DENSE_FEATURES
        ):
            return False
        # The first slot of a one-hot block is the most frequent category, so it has the fewest zeros.
        zero_counts = self.coded.agg(
            *(F.count_if(F.col(name) > 0) for name in CATEGORY_DEFAULTS)
        ).first()
        return not any(
            0 < count < _LEAST_EMPTY_SHARE * self.balance.total for count in zero_counts
        )

    def multiclass(self, bins: int = ForestParams.bins) -> DataFrame:
        """Return vectors with ``label`` and ``weight`` for training multiclass trees with ``maxBins=bins``.

        With more than two classes, a single nominal slot makes MLlib several times slower on all features.
        Slots are therefore encoded as numeric whenever that produces the same splits.
        """
        self.coded.persist(StorageLevel.MEMORY_AND_DISK)
        vectors = self.vectors
        if self._suits_numeric_slots(bins):
            vectors = self.preparation.numeric_vectors(
                self.coded, "accident_id", "severity"
            )
        # Declaring the number of classes gives four probabilities even if a class is absent from the training data.
        label = as_nominal(F.col("severity") - 1, "label", len(SEVERITY_LEVELS))
        return vectors.select("*", label, self.balance.class_weight().alias("weight"))

    def binary(self, level: int) -> DataFrame:
        """Return vectors with the one-vs-rest ``label`` and ``weight`` for ``level``."""
        columns = self.balance.against_the_rest(level)
        label = as_nominal(columns["binary_label"], "label", 2)
        return self.vectors.select(
            "features", label, columns["binary_weight"].alias("weight")
        )


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort so that each row's partition and position depend only on the data.

    Sampling is done per partition, so this is required for the same data to give the same model on any cluster,
    even after an executor is lost. Partition count and size grow at the same rate, up to a maximum size.
    """
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _SMALLEST_PARTITION), row_count / _LARGEST_PARTITION)
    )
    return df.repartition(num_partitions, "accident_id").sortWithinPartitions(
        "accident_id"
    )


@contextmanager
def training_set(examples: DataFrame) -> Iterator[TrainingSet]:
    """Prepare and cache the 'train' split of ``examples``. Test rows are excluded to prevent data leakage."""
    train_df = examples.where(F.col("split") == "train").select(
        "accident_id", "severity", *MODEL_INPUTS
    )
    preparation, class_counts = FeaturePreparation.fit_and_count(
        train_df, severity_level_indicators()
    )
    balance = ClassBalance.from_counts(class_counts)
    if not balance.total:
        raise ValueError("There are no usable accidents to train on")
    vectors = _repartition_deterministically(
        preparation.transform(train_df).drop(*MODEL_INPUTS), balance.total
    )
    indexed_df = _repartition_deterministically(
        preparation.coded(train_df, "accident_id", "severity"), balance.total
    )
    vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield TrainingSet(vectors, indexed_df, preparation, balance)
    finally:
        vectors.unpersist()
        indexed_df.unpersist()


def set_probability_output_only(
    classifier: Classifier, probability_col: str
) -> Classifier:
    """Configure a classifier to output only its probability column, so that several can be chained."""
    return (
        classifier.setProbabilityCol(probability_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def fit_forest(data: TrainingSet, settings: ForestParams) -> SeverityModel:
    """Fit a multiclass random forest on all four severity levels."""
    forest = set_probability_output_only(settings.classifier(), "_levels").fit(
        data.multiclass(settings.bins)
    )
    return SeverityModel(ModelKind.FOREST, data.preparation, (forest,))


def fit_one_vs_rest(
    data: TrainingSet, settings: BoostingParams | ForestParams
) -> SeverityModel:
    """Fit one binary classifier per severity level, concurrently where memory allows.

    MLlib's ``OneVsRest`` would share one weight column across classes and does not output probabilities.
    """
    classifiers = {
        level: set_probability_output_only(settings.classifier(), f"_level_{level}")
        for level in SEVERITY_LEVELS
    }
    if isinstance(settings, BoostingParams):
        cardinalities = [
            data.preparation.category_counts[name] for name in CATEGORY_DEFAULTS
        ]
        gbt_models = fit_boosted(
            data.coded.drop("accident_id"),
            cardinalities,
            data.balance,
            list(classifiers.values()),
        )
        return SeverityModel(
            ModelKind.ONE_VS_REST_BOOSTED, data.preparation, tuple(gbt_models)
        )

    def fit_binary(level: int) -> ProbabilisticClassificationModel:
        return classifiers[level].fit(data.binary(level))

    forests = run_concurrently(
        data.vectors.sparkSession,
        fit_binary,
        SEVERITY_LEVELS,
        data.forests_at_once(settings.trees),
    )
    return SeverityModel(ModelKind.ONE_VS_REST_FOREST, data.preparation, tuple(forests))


def fit_model(
    examples: DataFrame, settings: BoostingParams | ForestParams
) -> SeverityModel:
    """Fit four boosted models or one random forest on the 'train' split, depending on ``settings``."""
    with training_set(examples) as data:
        return (
            fit_one_vs_rest(data, settings)
            if isinstance(settings, BoostingParams)
            else fit_forest(data, settings)
        )
