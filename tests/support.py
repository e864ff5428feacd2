"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from roadrisk.ml.training import BoostingParams, ForestParams
from roadrisk.schemas import TABLE_SCHEMAS

QUICK_BOOSTING = BoostingParams(iterations=6, depth=4)
QUICK_FOREST = ForestParams(trees=24, depth=6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_type(data_type: str) -> pa.DataType:
    if data_type.startswith("array<"):
        return pa.list_(_to_arrow_type(data_type[6:-1]))
    if data_type.startswith("struct<"):
        fields = (field.split(": ") for field in data_type[7:-1].split(", "))
        return pa.struct(
            [(name, _to_arrow_type(field_type)) for name, field_type in fields]
        )
    return _ARROW_TYPES[data_type]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [
                (column, _to_arrow_type(data_type))
                for column, data_type in TABLE_SCHEMAS[table_name].items()
            ]
        ),
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> str:
    """Atomically write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(to_arrow_table(table_name, rows), temp_path)
    temp_path.rename(path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to a Parquet file in ``folder`` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, without time zone conversion."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return "[" + ",".join(map(_sort_key, value)) + "]"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_rows(dataset) if isinstance(dataset, DataFrame) else dataset,
            key=_sort_key,
        )
        for dataset in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its executed physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_valid_predictions(rows: list[dict]) -> None:
    """Assert that each row has four probabilities summing to 1 and predicts the argmax severity (lowest on ties)."""
    assert rows
    for row in rows:
        probabilities = row["probabilities"]
        assert (
            len(probabilities) == 4
            and min(probabilities) >= 0
            and math.isclose(sum(probabilities), 1)
        )
        assert row["predicted_severity"] == probabilities.index(max(probabilities)) + 1


def uncommit_last_batch(folder: Path) -> None:
    """Delete the latest commit of each checkpoint in ``folder`` to simulate a crash just after the last batch write."""
    for commits_dir in folder.glob("**/checkpoint/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
