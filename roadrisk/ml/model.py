"""A fitted severity model."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.features import FEATURES
from roadrisk.functions.severity import most_likely_severity, normalize_scores
from roadrisk.ml.preparation import FeaturePreparation
from roadrisk.operators.columns import with_column_evaluated_once


class ModelKind(StrEnum):
    """Model type: a single multiclass classifier, or a one-vs-rest classifier per severity level."""

    FOREST = "forest"
    ONE_VS_REST_BOOSTED = "one_vs_rest_boosted"
    ONE_VS_REST_FOREST = "one_vs_rest_forest"


@dataclass(frozen=True)
class SeverityModel:
    """Feature preparation plus either one multiclass classifier or four binary ones, ordered by severity level."""

    kind: ModelKind
    preparation: FeaturePreparation
    classifiers: tuple[ProbabilisticClassificationModel, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_severity`` (1 to 4) and the four class ``probabilities`` to a batch or streaming DataFrame.

        The classifiers are applied sequentially to each row, without a shuffle or Python UDFs.
        """
        scored_df = self.preparation.transform(df)
        for classifier in self.classifiers:
            scored_df = classifier.transform(scored_df)
        outputs = [
            vector_to_array(F.col(classifier.getProbabilityCol()))
            for classifier in self.classifiers
        ]
        scores = (
            outputs[0]
            if self.kind is ModelKind.FOREST
            else F.array(*(output[1] for output in outputs))
        )
        probabilities = F.array(
            *normalize_scores([F.col("_scores")[index] for index in range(4)])
        )
        return (
            with_column_evaluated_once(scored_df, "_scores", scores)
            .withColumn("probabilities", probabilities)
            .select(
                *df.columns,
                most_likely_severity(F.col("probabilities")).alias(
                    "predicted_severity"
                ),
                "probabilities",
            )
        )

    def feature_importance(self) -> dict[str, float]:
        """Return normalized gain-based feature importances, averaged over the classifiers, in descending order."""
        importance = dict.fromkeys(FEATURES, 0.0)
        slot_features = self.preparation.slot_features()
        for classifier in self.classifiers:
            for feature, slot_importance in zip(
                slot_features, classifier.featureImportances.toArray(), strict=True
            ):
                importance[feature] += float(slot_importance) / len(self.classifiers)
        return dict(sorted(importance.items(), key=lambda entry: (-entry[1], entry[0])))
