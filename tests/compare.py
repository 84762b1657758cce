"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from roadmart.jobs.cross_check import build_cross_check_sql
from roadmart.sources.datasets import DATASETS, dataset_path
from roadmart.sources.table import Table


def list_data_files(table: Table) -> set[str]:
    return {
        str(file.relative_to(table.path))
        for file in Path(table.path).rglob("*.parquet")
    }


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def run_cross_check(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run a cross-check query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            connection.register(dataset, pq.read_table(dataset_path(data_dir, dataset)))
        result = connection.sql(build_cross_check_sql(name))
        return result.columns, result.fetchall()


def get_cross_check_records(data_dir: str, name: str) -> list[dict]:
    columns, rows = run_cross_check(data_dir, name)
    return [dict(zip(columns, row)) for row in rows]


def group_rows(rows: Iterable[dict], *keys: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    get_key = itemgetter(*keys)
    for row in rows:
        groups[get_key(row)].append(row)
    return groups


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts. Unlike with `collect`, `timestamp` values are timezone-aware."""
    return df.toArrow().to_pylist()


def _sort_key(row: Sequence) -> tuple:
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
        for value in row
    ]
    return [str(value) for value in normalized if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows. Doubles are compared with a tolerance."""
    actual = sorted(
        (tuple(record.values()) for record in collect_records(df)), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
