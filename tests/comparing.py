"""Helpers for comparing results with expected rows computed in DuckDB or Python."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hireledger.sources.schemas import SCHEMAS


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_records(folder: Path) -> list[dict]:
    """Recursively read a folder's CSV files in path order, using the standard library reader."""
    rows = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order. Floats use a 1e-9 tolerance."""
    actual = _sort_rows(records(actual) if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
