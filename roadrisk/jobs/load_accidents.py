"""Load landed CSV exports into the typed accident table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.date_ranges import YEAR_COLUMN
from roadrisk.sources.accident_csv import CsvFiles, validate_headers, parse_accidents
from roadrisk.sources.tables import write_table
from roadrisk.workspace import materialize


class AccidentLoadResult(NamedTuple):
    """The full table after a load, and the files rejected by that load with their ``status``."""

    accidents: DataFrame
    rejected_files: DataFrame


def load_accidents(
    csv: CsvFiles, output: str, mode: str = "append"
) -> AccidentLoadResult:
    """Parse the CSV files and append to or replace ``<output>/accidents``, depending on ``mode``.

    Per-file validation results are written to ``<output>/files`` in the same mode. Accidents are partitioned
    by year and sorted by start time, so date filters skip most other data. The CSV lines are not shuffled.
    """
    header_checks = materialize(validate_headers(csv.files), "csv-checks")
    write_table(header_checks, f"{output}/files", mode)
    parsed = parse_accidents(csv.lines, header_checks).withColumn(
        YEAR_COLUMN, F.year("start_time")
    )
    table = write_table(
        parsed,
        f"{output}/accidents",
        mode,
        partition_by=[YEAR_COLUMN],
        sort_by=["start_time"],
    )
    return AccidentLoadResult(
        table.drop(YEAR_COLUMN),
        header_checks.where(F.col("status") != "ok").drop("layout"),
    )
