"""Save and load severity models."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from roadrisk.ml.model import ModelKind, SeverityModel
from roadrisk.ml.preparation import CODES_SCHEMA, FeaturePreparation
from roadrisk.schemas import SEVERITY_LEVELS
from roadrisk.sources import filesystem
from roadrisk.sources.documents import read_json, write_json
from roadrisk.sources.versions import VersionedFolder
from roadrisk.workspace import run_concurrently

LOAD_ORDER = (ModelKind.ONE_VS_REST_BOOSTED, ModelKind.FOREST)

_PREPARATION_FILE = "preparation.json"
_CATEGORY_CODES_DIR = "category-codes"


def _classifier_paths(folder: str, kind: ModelKind) -> list[str]:
    if kind is ModelKind.FOREST:
        return [f"{folder}/all-levels"]
    return [f"{folder}/level-{level}" for level in SEVERITY_LEVELS]


def save_model(spark: SparkSession, model: SeverityModel, root: str) -> None:
    """Save the model as the current version of its kind. If the save fails, the previous version stays current."""
    with VersionedFolder(spark, f"{root}/{model.kind}").new_version() as folder:
        preparation = model.preparation
        feature_stats = {
            "means": preparation.means,
            "category_counts": preparation.category_counts,
        }
        write_json(spark, f"{folder}/{_PREPARATION_FILE}", feature_stats)
        classifiers_with_paths = zip(
            model.classifiers, _classifier_paths(folder, model.kind), strict=True
        )
        save_tasks = [
            partial(classifier.save, path)
            for classifier, path in classifiers_with_paths
        ]
        save_tasks.append(
            partial(preparation.codes.write.parquet, f"{folder}/{_CATEGORY_CODES_DIR}")
        )
        run_concurrently(spark, lambda save: save(), save_tasks)


def load_model(
    spark: SparkSession, root: str, kinds: Sequence[ModelKind] = LOAD_ORDER
) -> SeverityModel:
    """Load the first model in ``kinds`` whose artifacts all exist, or raise ``FileNotFoundError``."""
    for kind in kinds:
        folder = VersionedFolder(spark, f"{root}/{kind}").current()
        if folder is None:
            continue
        stats_path, codes_path, classifier_paths = (
            f"{folder}/{_PREPARATION_FILE}",
            f"{folder}/{_CATEGORY_CODES_DIR}",
            _classifier_paths(folder, kind),
        )
        if all(
            filesystem.exists(spark, path)
            for path in (stats_path, codes_path, *classifier_paths)
        ):
            is_boosted = kind is ModelKind.ONE_VS_REST_BOOSTED
            load_classifier = (
                GBTClassificationModel.load
                if is_boosted
                else RandomForestClassificationModel.load
            )
            classifiers = tuple(
                run_concurrently(spark, load_classifier, classifier_paths)
            )
            codes_df = spark.read.schema(CODES_SCHEMA).parquet(codes_path)
            return SeverityModel(
                kind,
                FeaturePreparation(**read_json(spark, stats_path), codes=codes_df),
                classifiers,
            )
    raise FileNotFoundError(f"There is no complete saved model in {root}")
