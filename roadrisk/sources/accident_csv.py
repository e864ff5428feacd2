"""Read accident CSV exports whose headers may differ between files.

Spark's CSV reader applies one column order to all files. This module instead builds a small table of
per-file column positions and joins it to the lines, so one job can read any mix of layouts and large
files are still split across tasks. Multiline records are not supported.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.clock import parse_local_timestamp
from roadrisk.functions.numbers import parse_number
from roadrisk.functions.text import split_csv_line, null_if_empty, unquote
from roadrisk.operators.columns import with_column_evaluated_once
from roadrisk.schemas import ACCIDENT_FIELDS
from roadrisk.sources import filesystem
from roadrisk.workspace import materialize

# Map source CSV headers to standard column names.
HEADER_TO_COLUMN = {
    "Severity": "severity",
    "Start_Time": "start_time",
    "Start_Lat": "latitude",
    "Start_Lng": "longitude",
    "State": "state",
    "City": "city",
    "County": "county",
    "Temperature(F)": "temperature",
    "Humidity(%)": "humidity",
    "Pressure(in)": "pressure",
    "Visibility(mi)": "visibility",
    "Wind_Speed(mph)": "wind_speed",
    "Weather_Condition": "weather_condition",
    "Sunrise_Sunset": "sunrise_sunset",
    "Crossing": "crossing",
    "Junction": "junction",
    "Traffic_Signal": "traffic_signal",
}
_LOADED_HEADERS = {"ID": "source_id", **HEADER_TO_COLUMN}

# A first line containing only one of these values indicates a JSON or plain-text file.
_NON_CSV_MARKERS = ("{", "_c0", "value")

_PARSERS = {
    "string": lambda text: text,
    "int": lambda text: F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int")),
    "double": parse_number,
    "boolean": lambda text: F.when(
        text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast("boolean")
    ),
    "timestamp_ntz": lambda text: parse_local_timestamp(text, " "),
}


class CsvFiles(NamedTuple):
    """CSV input split into ``files`` (file_id, header, data_lines) and non-header ``lines`` (file_id, line)."""

    files: DataFrame
    lines: DataFrame


def split_line_table(raw_lines: DataFrame) -> CsvFiles:
    """Split a landing table of (file_id, line_no, line) rows into file metadata and data lines."""
    is_header = F.col("line_no") == 1
    is_data = ~is_header & (F.col("line") != "")
    # Group by the header text first so the full scan can use a plain hash aggregation.
    files = (
        raw_lines.groupBy("file_id", F.when(is_header, F.col("line")).alias("header"))
        .agg(F.count_if(is_data).alias("data_lines"))
        .groupBy("file_id")
        .agg(F.max("header").alias("header"), F.sum("data_lines").alias("data_lines"))
    )
    return CsvFiles(files, raw_lines.where(is_data).select("file_id", "line"))


def read_csv_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read a CSV file or directory. The returned ``files`` also includes a ``file_path`` column."""
    filesystem.require_exists(spark, path)
    raw_lines = spark.read.text(path)
    file_path = F.col("_metadata.file_path")
    first_block_line = F.when(
        F.col("_metadata.file_block_start") == 0,
        F.struct(F.monotonically_increasing_id(), "value"),
    )
    is_blank = F.col("value").rlike(r"^[\x00- ]++\z")
    header = F.min("early")["value"]
    file_stats = (
        raw_lines.select(file_path, "value", first_block_line.alias("early"))
        .groupBy("file_path")
        .agg(
            header.alias("header"),
            (F.count_if(F.col("value") != "") - (header != "").cast("int")).alias(
                "data_lines"
            ),
            F.bool_or(is_blank).alias("has_blanks"),
        )
    )
    file_stats = materialize(file_stats, "csv-files")
    # Empty files produce no rows, so they can only be found in the directory listing.
    empty_files = spark.createDataFrame(
        pa.table(
            {
                "file_path": pa.array(
                    filesystem.list_empty_files(spark, path), pa.string()
                )
            }
        )
    )
    files = (
        file_stats.drop("has_blanks")
        .unionByName(empty_files, allowMissingColumns=True)
        .fillna(0, "data_lines")
    )

    # Disable quoting and use a delimiter absent from the data to read whole lines, skipping each file's header.
    lines = spark.read.csv(
        path, "line string", header=True, sep="\x1f\x1e\x1f", quote=""
    )
    # The CSV reader skips whitespace-only lines, so recover them by rereading the affected files as text.
    paths_with_blanks = [
        row.file_path
        for row in file_stats.where("has_blanks").select("file_path").collect()
    ]
    blank_lines = raw_lines.where(file_path.isin(paths_with_blanks) & is_blank)
    file_id = F.xxhash64(file_path).alias("file_id")
    lines = lines.select(file_id, "line").union(blank_lines.select(file_id, "value"))
    return CsvFiles(files.select(F.xxhash64("file_path").alias("file_id"), "*"), lines)


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header.

    Adds ``status`` ('ok', 'not_csv' or 'no_severity'), ``column_count``, ``missing_headers`` and
    ``layout``, which holds the zero-based field index of each loaded column, or -1 if it is missing.
    """
    names = F.col("names")
    header = null_if_empty(F.col("header"))
    lowercase_names = F.transform(names, lambda name: F.lower(name))
    layout = F.struct(
        *(
            (F.array_position(lowercase_names, header_name.lower()) - 1)
            .cast("int")
            .alias(column)
            for header_name, column in _LOADED_HEADERS.items()
        )
    )
    is_missing = {
        header_name: F.col("layout")[column] < 0
        for header_name, column in HEADER_TO_COLUMN.items()
    }
    not_csv = (F.size(names) == 0) | (
        (F.size(names) == 1) & F.get(names, 0).isin(*_NON_CSV_MARKERS)
    )
    return (
        files.withColumn(
            "names", F.coalesce(F.transform(split_csv_line(header), unquote), F.array())
        )
        .withColumn("layout", layout)
        .withColumns(
            {
                "status": F.when(not_csv, "not_csv")
                .when(is_missing["Severity"], "no_severity")
                .otherwise("ok"),
                "column_count": F.size(names),
                "missing_headers": F.array_compact(
                    F.array(
                        *(
                            F.when(is_missing[header_name], header_name)
                            for header_name in sorted(HEADER_TO_COLUMN)
                        )
                    )
                ),
            }
        )
        .drop("names", "header")
    )


def parse_accidents(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Parse lines from valid files into typed accident records. Unparseable values become null.

    Materialize ``checks`` first so Spark can broadcast it when it is small enough, or otherwise
    split the skewed join partitions caused by large files.
    """
    lines_with_layout = lines.join(
        checks.where(F.col("status") == "ok").select("file_id", "layout"), "file_id"
    )
    columns = _LOADED_HEADERS.values()
    raw_fields = with_column_evaluated_once(
        lines_with_layout, "fields", split_csv_line(F.col("line"))
    ).select(
        "file_id",
        *(
            unquote(F.get("fields", F.col("layout")[name])).alias(name)
            for name in columns
        )
    )
    return raw_fields.withColumns(
        {
            name: _PARSERS[ACCIDENT_FIELDS.get(name, "string")](
                null_if_empty(F.col(name))
            )
            for name in columns
        }
    )
