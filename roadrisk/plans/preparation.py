"""Load, validate and clean historical accidents, and build model features from them."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.features import CATEGORY_DEFAULTS
from roadrisk.jobs.load_accidents import load_accidents
from roadrisk.ml.preparation import FeaturePreparation, index_categories
from roadrisk.operators import balancing, cleaning, requests, sampling
from roadrisk.operators.columns import profile_table
from roadrisk.schemas import (
    COORDINATE_COLUMNS,
    WEATHER_READING_COLUMNS,
    ROAD_FLAG_COLUMNS,
)
from roadrisk.sources import accident_csv
from roadrisk.sources.tables import load_table, table_path
from roadrisk.workspace import scratch_folder


def _load_landed_files(spark: SparkSession, data_dir: str) -> accident_csv.CsvFiles:
    return accident_csv.split_line_table(
        load_table(spark, data_dir, "accident_csv_lines")
    )


def _load_valid_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_accidents(load_table(spark, data_dir, "accidents"))


def accident_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation status, column and line counts, and missing headers."""
    checks = accident_csv.validate_headers(_load_landed_files(spark, data_dir).files)
    return checks.select(
        "file_id", "status", "column_count", "data_lines", "missing_headers"
    )


def load_accident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into a typed table and read it back."""
    return load_accidents(
        _load_landed_files(spark, data_dir), scratch_folder(spark, "accident-load")
    ).accidents


def accident_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the accidents table as stored, reporting each column's data type and null count."""
    return profile_table(spark.read.parquet(table_path(data_dir, "accidents")))


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid accidents with labels added and missing values imputed."""
    return cleaning.clean_accidents(load_table(spark, data_dir, "accidents")).select(
        "accident_id",
        "label",
        "start_time",
        *COORDINATE_COLUMNS,
        *WEATHER_READING_COLUMNS,
        *CATEGORY_DEFAULTS,
        *ROAD_FLAG_COLUMNS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents dropped during cleaning, by reason."""
    return cleaning.cleaning_audit(load_table(spark, data_dir, "accidents"))


def accident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 21 features for each valid accident."""
    cleaned = cleaning.clean_accidents(load_table(spark, data_dir, "accidents"))
    return cleaning.select_features(
        cleaning.with_time_parts(cleaned), "accident_id", "label"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training class weight for each severity level."""
    return balancing.class_weights(_load_valid_accidents(spark, data_dir))


def one_vs_rest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid accident's binary label and weight for the four one-vs-rest classifiers."""
    return balancing.one_vs_rest_labels(_load_valid_accidents(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indices the models use to encode the weather and day/night categories."""
    return index_categories(_load_valid_accidents(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector for each valid accident."""
    inputs = cleaning.with_time_parts(_load_valid_accidents(spark, data_dir))
    vectors = FeaturePreparation.fit(inputs).transform(inputs)
    return vectors.select(
        "accident_id", "label", vector_to_array("features").alias("features")
    )


def sample_accidents(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a reproducible random sample of the accidents table."""
    sample = sampling.sample_rows(load_table(spark, data_dir, "accidents"), fraction)
    return sample.select("accident_id", "severity", "start_time", "state")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid accident to the training or test set using an 80/20 split."""
    return sampling.train_test_split(_load_valid_accidents(spark, data_dir)).select(
        "accident_id", "severity", "split"
    )


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prediction requests into 14 typed fields, using defaults for missing values."""
    parsed = requests.parse_requests(load_table(spark, data_dir, "prediction_requests"))
    return parsed.select("request_id", "status", *requests.REQUEST_DEFAULTS)
