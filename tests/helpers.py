from __future__ import annotations

import functools
import json
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from types import SimpleNamespace
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import SCHEMAS


@functools.cache
def load(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def connect_duckdb(
    data_dir: str, tables: Iterable[str] | None = None
) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in tables or (path.stem for path in Path(data_dir).glob("*.parquet")):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def table(spark: SparkSession, name: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[name])


def apply(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    *columns: Sequence[str | None],
) -> list[Any]:
    """Apply a column function to the given string columns and collect the result for each row."""
    column_names = [f"text{index}" for index in range(len(columns))]
    df = create_small_df(
        spark,
        zip(*columns, strict=True),
        ", ".join(f"{name} string" for name in column_names),
    )
    return [value for (value,) in df.select(column_fn(*column_names)).collect()]


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_json_lines(directory: str) -> list[dict]:
    part_files = sorted(local_path(directory).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats with a relative tolerance of 1e-9."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
