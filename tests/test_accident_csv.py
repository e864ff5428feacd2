"""Tests for loading CSV exports, using Python's csv module as the reference parser."""

import csv
import math
import re
from collections import defaultdict
from datetime import datetime

import pytest

from roadrisk.jobs.load_accidents import load_accidents
from roadrisk.operators.date_ranges import filter_date_range
from roadrisk.plans import preparation
from roadrisk.schemas import ACCIDENT_FIELDS
from roadrisk.sources.accident_csv import HEADER_TO_COLUMN, read_csv_files
from roadrisk.sources.accidents import read_accidents
from roadrisk.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
    write_tables,
)

# Synthetic test data, including the corrupted values.
EDGE_CASE_FILES = [
    [
        'city,"SEVERITY",Severity,start_time,Start_Lat, State,Junction,id',
        '"Aby, ""Old"" Town",2,4,2024-03-10 02:30:00.123456789,1e2,XX,TRUE,A-1',
        " padded ,-7,4,2023-02-30 10:00:00,NaN,XX,yes,A-2,surplus",
        '"",3000000000,,2023-01-01T10:00:00,1.5d,,1',
        "back\\slash,2.0,,2023-01-01 10:00:00Z,Infinity",
        'half"quoted,1,,2021-06-01 00:00:00,-.5,,false',
        'half"quoted,1,,2021-06-01 00:00:00,-.5,,false',
        '"' + '""x' * 20_000 + '",3',
        '"never closed,3',
        "",
        ",,,",
        'city,"SEVERITY",Severity,start_time,Start_Lat, State,Junction,id',
    ],
    ["Severity"],
    ["ID,City", "A-3,Aby"],
    ["{", '  "Severity": 2', "}"],
    ['"value"', "2"],
]


def parse_value(data_type, text):
    patterns = {
        "int": r"[+-]?\d{1,9}",
        "double": r"[-+.\deE]+",
        "boolean": "(?i)true|false",
        "timestamp_ntz": r"[\d-]{10} [\d:]{8}(\.\d+)?",
        "string": ".+",
    }
    parsers = {
        "int": int,
        "double": float,
        "boolean": lambda s: s.lower() == "true",
        "string": str,
    }
    try:
        value = (
            parsers.get(data_type, datetime.fromisoformat)(text)
            if re.fullmatch(patterns[data_type], text)
            else None
        )
    except ValueError:
        return None
    return None if value in (math.inf, -math.inf) else value


def compute_expected_files(data_dir):
    files = defaultdict(lambda: {"header": [], "records": []})
    for row in read_table_rows(data_dir, "accident_csv_lines"):
        file = files[row["file_id"]]
        fields = next(csv.reader([row["line"]]))
        if row["line_no"] == 1:
            file["header"] = fields
        elif fields:
            file["records"].append(fields)
    return files


def compute_expected_accidents(data_dir):
    accidents = []
    for file_id, file in compute_expected_files(data_dir).items():
        header = [name.lower() for name in file["header"]]
        for record in file["records"] if "severity" in header else ():
            raw_values = dict(reversed(list(zip(header, record + [""] * len(header)))))
            values = {
                column: parse_value(
                    ACCIDENT_FIELDS.get(column, "string"),
                    raw_values.get(header_name.lower(), ""),
                )
                for header_name, column in {
                    "ID": "source_id",
                    **HEADER_TO_COLUMN,
                }.items()
            }
            accidents.append({"file_id": file_id, **values})
    return accidents


def drop_file_id(rows):
    return [
        {name: value for name, value in row.items() if name != "file_id"}
        for row in rows
    ]


@pytest.fixture(scope="module")
def odd_lines_dir(tmp_path_factory):
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, file in enumerate([*EDGE_CASE_FILES, ["", "Severity"]])
        for line_no, line in enumerate(file, 1)
    ]
    headerless_line = {"file_id": 99, "line_no": 2, "line": "Severity"}
    return write_tables(
        tmp_path_factory.mktemp("odd-lines"),
        accident_csv_lines=[*reversed(lines), headerless_line],
    )


@pytest.fixture(params=["data_dir", "odd_lines_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    for file_id, lines in enumerate(EDGE_CASE_FILES):
        (tmp_path / "exports" / f"{file_id}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8-sig"
        )
    return tmp_path / "exports"


def test_parses_lines_into_typed_accident_records(spark, folder):
    assert_same_rows(
        preparation.load_accident_csv(spark, folder), compute_expected_accidents(folder)
    )


def test_file_checks_match_reference(spark, folder):
    expected = []
    for file_id, file in compute_expected_files(folder).items():
        missing_headers = sorted(
            name
            for name in HEADER_TO_COLUMN
            if name.lower() not in map(str.lower, file["header"])
        )
        status = "no_severity" if "Severity" in missing_headers else "ok"
        expected.append(
            {
                "file_id": file_id,
                "status": (
                    "not_csv"
                    if file["header"] in ([], ["{"], ["_c0"], ["value"])
                    else status
                ),
                "column_count": len(file["header"]),
                "data_lines": len(file["records"]),
                "missing_headers": missing_headers,
            }
        )
    assert_same_rows(preparation.accident_file_checks(spark, folder), expected)


def test_directory_load_supports_append_and_replace_modes(
    spark, odd_lines_dir, exports, tmp_path
):
    expected = drop_file_id(compute_expected_accidents(odd_lines_dir))
    output_dir = str(tmp_path / "history")
    for mode, n_copies in (("append", 1), ("append", 2), ("replace", 1)):
        result = load_accidents(read_csv_files(spark, str(exports)), output_dir, mode)
        assert_same_rows(
            drop_file_id(collect_rows(result.accidents)), expected * n_copies
        )
        assert (
            read_table(spark, f"{output_dir}/files").count()
            == len(EDGE_CASE_FILES) * n_copies
        )
    rejected = {
        row["file_path"][-5:]: row["status"]
        for row in collect_rows(result.rejected_files)
    }
    assert rejected == {"2.csv": "no_severity", "3.csv": "not_csv", "4.csv": "not_csv"}


def test_directory_load_matches_line_table_for_empty_files_and_blank_lines(
    spark, tmp_path
):
    files = [
        [],
        ["", "Severity", "2"],
        [" ", "Severity"],
        ["State,Severity", "  ", "", "BV,3", "\t", "  "],
    ]
    (tmp_path / "new exports").mkdir()
    for file_id, lines in enumerate(files):
        (tmp_path / "new exports" / f"{file_id}.csv").write_text("\n".join(lines))
    line_rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines or [""], 1)
    ]
    tables_dir = write_tables(tmp_path, accident_csv_lines=line_rows)
    result = load_accidents(
        read_csv_files(spark, str(tmp_path / "new exports")), str(tmp_path / "history")
    )
    assert sorted(row.state for row in result.accidents.collect()) == [
        "\t",
        "  ",
        "  ",
        "BV",
    ]
    expected_df = preparation.accident_file_checks(spark, tables_dir).drop("file_id")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/history/files").select(*expected_df.columns),
        expected_df,
    )


def test_large_file_is_split_across_partitions(spark, spark_settings, tmp_path):
    (tmp_path / "large.csv").write_text(
        "ID,Severity\n" + "".join(f"{n},{n % 4 + 1}\n" for n in range(5000))
    )
    spark_settings({"spark.sql.files.maxPartitionBytes": 4096})
    files = read_csv_files(spark, str(tmp_path / "large.csv"))
    assert files.lines.rdd.getNumPartitions() > 5
    rows = collect_rows(load_accidents(files, str(tmp_path / "history")).accidents)
    assert sorted((int(row["source_id"]), row["severity"]) for row in rows) == [
        (n, n % 4 + 1) for n in range(5000)
    ]


def test_date_filter_prunes_year_partitions(spark, exports, tmp_path):
    load_accidents(read_csv_files(spark, str(exports)), str(tmp_path / "history"))
    filtered_df = filter_date_range(
        read_accidents(spark, f"{tmp_path}/history/accidents"),
        "2021-01-01",
        "2021-12-31",
    )
    assert filtered_df.count() == 2
    assert re.search(
        r"PartitionFilters: \[[^\]]*start_year#\d+ >= 2021",
        get_executed_plan(filtered_df),
    )


def test_raises_on_missing_input_or_severity_column(spark, exports, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        read_accidents(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="severity"):
        read_accidents(spark, str(exports / "2.csv"))
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="severity"):
        read_accidents(spark, str(tmp_path / "table"))


def test_table_with_export_headers_is_conformed_to_schema(spark, tmp_path):
    spark.sql(
        "SELECT '3' AS SEVERITY, 'warm' AS `Humidity(%)`, 41 AS `temperature(f)`"
    ).write.parquet(f"{tmp_path}/t")
    row = read_accidents(spark, f"{tmp_path}/t").first()
    assert (row.severity, row.temperature, row.humidity, row.city) == (
        3,
        41.0,
        None,
        None,
    )
    assert row.accident_id is not None
