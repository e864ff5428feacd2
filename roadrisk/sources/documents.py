"""Read and write reports as single, named JSON files."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions.json_fields import serialize_json
from roadrisk.operators.columns import records
from roadrisk.sources import filesystem

_OPENING, _ENTRY, _CLOSING = range(3)


def _build_document_lines(report: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each document's opening text, entries and closing brackets as sorted lines within one partition."""
    templates = [
        {"document": name, "text": serialize_json(name)} for name in report.columns
    ]
    prefix = F.rtrim("text", F.lit("]}"))
    envelope = [
        {"part": _OPENING, "line": prefix},
        {"part": _CLOSING, "line": F.substr("text", F.length(prefix) + 1)},
    ]
    lines = (
        report.select(records(templates))
        .select("document", records(envelope))
        .unionByName(
            entries.withColumn("part", F.lit(_ENTRY)), allowMissingColumns=True
        )
    )
    next_part = F.lead("part").over(
        Window.partitionBy("document").orderBy("part", "position")
    )
    comma = F.when((F.col("part") == _ENTRY) & (next_part == _ENTRY), ",")
    return (
        lines.withColumn("line", F.concat_ws("", "line", comma))
        .sortWithinPartitions("document", "part", "position")
        .select("document", "line")
    )


def export_documents(report: DataFrame, entries: DataFrame, folder: str) -> None:
    """Write each nested column of a single-row DataFrame to ``<folder>/<column>.json``.

    A document may end with an empty array or map, which is populated from ``entries`` (``document``,
    ``position`` and a JSON ``line``). An executor streams entries to the file, so their number is unlimited.
    """
    spark = report.sparkSession
    staging = filesystem.ManagedFolder(spark, f"{folder}/_parts")
    writer = (
        _build_document_lines(report, entries)
        .write.mode("append")
        .partitionBy("document")
    )
    writer.option("maxRecordsPerFile", 0).text(staging.path, compression="none")
    for name in report.columns:
        (part_file,) = filesystem.list_names(
            spark, f"{staging.path}/document={name}", "part-*"
        )
        staging.move_out(f"document={name}/{part_file}", f"{folder}/{name}.json")
    staging.remove()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a dictionary as an indented JSON file."""
    filesystem.write_text(
        spark, path, json.dumps(document, indent=2, default=str) + "\n"
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file."""
    return json.loads(filesystem.read_text(spark, path))
