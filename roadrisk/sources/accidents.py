"""Read historical accidents from CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.columns import conform_columns
from roadrisk.operators.date_ranges import YEAR_COLUMN
from roadrisk.schemas import ACCIDENT_FIELDS
from roadrisk.sources import accident_csv, filesystem
from roadrisk.sources.tables import read_table
from roadrisk.workspace import materialize

_SHARED_BY_DUPLICATES = "shared_by_copies"


def read_accidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed accidents from a CSV file or directory. Every file must be an export with a severity column."""
    csv_files = accident_csv.read_csv_files(spark, path)
    checks = materialize(accident_csv.validate_headers(csv_files.files), "csv-checks")
    if invalid_file := checks.where(F.col("status") != "ok").first():
        raise ValueError(
            f"{invalid_file.file_path} has no severity column ({invalid_file.status})"
        )
    return accident_csv.parse_accidents(csv_files.lines, checks)


def read_accidents(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export or Parquet table and conform it to the standard schema. Only severity is required.

    CSV is parsed once into a scratch table because training scans its input several times. If there is no
    ``accident_id`` column, a row hash is used, so duplicates stay together in a train/test split.
    """
    is_csv = filesystem.has_suffix(spark, path, ("csv", "CSV", "csv.gz"))
    raw_accidents = (
        materialize(read_accidents_csv(spark, path), "accidents")
        if is_csv
        else read_table(spark, path)
    )
    target_schema = {"accident_id": "bigint", "source_id": "string", **ACCIDENT_FIELDS}
    if YEAR_COLUMN in raw_accidents.columns:
        target_schema[YEAR_COLUMN] = "int"
    accidents = conform_columns(
        raw_accidents,
        target_schema,
        required=["severity"],
        aliases=accident_csv.HEADER_TO_COLUMN,
    )
    if "accident_id" not in map(str.lower, raw_accidents.columns):
        hashed = accidents.withColumn(
            "accident_id", F.xxhash64("source_id", *ACCIDENT_FIELDS)
        )
        accidents = hashed.withMetadata("accident_id", {_SHARED_BY_DUPLICATES: True})
    return accidents.drop("source_id")


def assign_unique_accident_ids(df: DataFrame) -> DataFrame:
    """Make ``accident_id`` unique if :func:`read_accidents` derived it from a row hash, which duplicates share."""
    if _SHARED_BY_DUPLICATES not in df.schema["accident_id"].metadata:
        return df
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Explode in two stages to keep the arrays small even if a row has billions of duplicates.
    numbered = row_counts.selectExpr(
        "*", "explode(sequence(0, _copies - 1, 65536)) AS _from"
    ).selectExpr(
        "*", "explode(sequence(_from, least(_from + 65536, _copies) - 1)) AS _copy"
    )
    return numbered.withColumn(
        "accident_id", F.xxhash64("accident_id", "_copy")
    ).select(*df.columns)
