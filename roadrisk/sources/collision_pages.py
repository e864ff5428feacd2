"""Read downloaded pages of collision records, stored as one JSON file per page.

The digits in a file's name form its ``page_id``, which determines the latest value for a record. They
must therefore increase monotonically across downloads, as in ``20240227-0001.json``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.sources import filesystem

_READ_OPTIONS = {
    "wholetext": "true",
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": "true",
}


def _to_pages(files: DataFrame) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    invalid_name_error = F.raise_error(
        F.concat(F.lit("The name of a page file must hold its number: "), file_name)
    )
    page_id = F.coalesce(
        F.regexp_replace(file_name, r"\D", "").try_cast("bigint"), invalid_name_error
    )
    return files.select(page_id.alias("page_id"), "body")


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the page files in a directory as rows of ``page_id`` and ``body``."""
    filesystem.require_exists(spark, input_dir)
    return _to_pages(spark.read.load(input_dir, "text", "body string", **_READ_OPTIONS))


def stream_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream page files from a directory as they arrive."""
    filesystem.require_exists(spark, input_dir)
    return _to_pages(
        spark.readStream.load(input_dir, "text", "body string", **_READ_OPTIONS)
    )
