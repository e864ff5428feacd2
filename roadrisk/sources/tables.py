"""Parquet I/O: read the standard input tables, and append to or replace output tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadrisk.schemas import TABLE_SCHEMAS, to_schema_ddl
from roadrisk.sources import filesystem
from roadrisk.sources.documents import read_json, write_json
from roadrisk.sources.versions import VersionedFolder

WRITE_MODES = ("append", "replace")

# An empty partitioned table has no data files to infer its schema from.
_SCHEMA_FILE = "_schema.json"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` with its declared schema."""
    return spark.read.schema(to_schema_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a standard table's Parquet files as they land under ``path``."""
    reader = spark.readStream.schema(to_schema_ddl(TABLE_SCHEMAS[table_name])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`, or any plain Parquet path."""
    filesystem.require_exists(spark, path)
    version = VersionedFolder(spark, path).current()
    if not schema and version and filesystem.exists(spark, f"{version}/{_SCHEMA_FILE}"):
        schema = StructType.fromJson(read_json(spark, f"{version}/{_SCHEMA_FILE}"))
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        version or path
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it can be eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def write_files(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[Column | str] = (),
) -> None:
    """Append Parquet files to ``folder``. Partitioning and sorting enable data skipping on later reads."""
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)


def write_table(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Append ``df`` to the table at ``path`` or replace its contents, and return the whole table."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    versions = VersionedFolder(spark, path)
    folder = versions.current()
    if folder is None and filesystem.list_names(spark, path, "{*.parquet,*=*}"):
        raise FileExistsError(
            f"{path} holds a table that was not written by this library"
        )
    if folder and mode == "append":
        write_files(df, folder, partition_by, sort_by)
    else:
        with versions.new_version() as folder:
            write_json(spark, f"{folder}/{_SCHEMA_FILE}", df.schema.jsonValue())
            write_files(df, folder, partition_by, sort_by)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome``: 'rejected' if ``reason`` is set, otherwise 'accepted'. Only rejected rows retain ``raw``."""
    is_rejected = F.col("reason").isNotNull()
    return df.withColumns(
        {
            "raw": F.when(is_rejected, F.col("raw")),
            "outcome": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )


def split_by_outcome(df: DataFrame) -> ValidationResult:
    """Split a table partitioned by ``outcome`` into accepted and rejected rows."""
    return ValidationResult(
        df.where(F.col("outcome") == "accepted").drop("outcome", "reason", "raw"),
        df.where(F.col("outcome") == "rejected").drop("outcome"),
    )


def write_by_outcome(df: DataFrame, folder: str) -> DataFrame:
    """Write accepted and rejected rows to separate partitions in one pass, and return them as written."""
    labeled = with_outcome(df)
    write_files(labeled, folder, partition_by=["outcome"])
    return df.sparkSession.read.schema(labeled.schema).parquet(folder)
