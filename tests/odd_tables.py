"""Edge-case copies of the smallest tables: nulls, blanks, hot keys, sparse and negative ids, NaN, shuffled rows.

All corruption is synthetic and exists only for tests. Only the tables' guaranteed key constraints are preserved.
"""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from sqlassay.sources.tables import SCHEMAS

TABLES = (*SCHEMAS, "nation", "region", "part", "supplier")
ID_COLUMNS = {
    "source_id",
    "example_id",
    "prediction_id",
    "question_id",
    "request_id",
    "failure_id",
    "row_no",
}
NON_NULLABLE_COLUMNS = ID_COLUMNS | {
    *(
        "dataset",
        "file_name",
        "line_no",
        "variant_name",
        "side",
        "attempt",
        "table_name",
        "ordinal",
        "column_name",
    ),
    *(
        "predicted_at",
        "started_at",
        "received_at",
        "finished_at",
        "c_custkey",
        "o_orderkey",
        "l_orderkey",
        "event_id",
    ),
}
# To create skew, about a third of the rows copy these columns from the table's first row.
SKEWED_COLUMNS = {
    "source_rows": ("question", "context", "answer"),
    "instruction_records": ("instruction", "input_text", "schema_text", "output_text"),
    "predictions": ("example_id",),
    "failure_notes": ("category",),
    "customer": ("c_name", "c_nationkey", "c_acctbal"),
    "orders": ("o_custkey", "o_orderdate"),
    "lineitem": ("l_orderkey",),
}
EDGE_CASE_TEXTS = ("", " ", " \x1f\n", "Straße ΟΔΟΣ ıİ 😀", "'", "(", "/*")


def write(source_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = (
            _corrupt_rows(name, original.to_pylist())
            if name in SCHEMAS
            else original.to_pylist()
        )
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _corrupt_rows(table_name: str, rows: list[dict]) -> list[dict]:
    rng = random.Random(table_name)
    hot_values = {
        column: rows[0][column] for column in SKEWED_COLUMNS.get(table_name, ())
    }
    corrupted = []
    for row in rows:
        row = {**row, **hot_values} if rng.random() < 1 / 3 else row
        corrupted.append(
            {
                column: _corrupt_value(table_name, column, value, rng)
                for column, value in row.items()
            }
        )
    if table_name in ("predictions", "sql_requests", "model_attempts"):
        key_columns = (
            ("request_id", "attempt")
            if table_name == "model_attempts"
            else (next(iter(rows[0])),)
        )
        corrupted = list(
            {
                tuple(row[column] for column in key_columns): row for row in corrupted
            }.values()
        )
        corrupted += rng.choices(corrupted[:3], k=len(corrupted) // 2)
    rng.shuffle(corrupted)
    return corrupted


def _corrupt_value(table_name: str, column: str, value: Any, rng: random.Random) -> Any:
    if column in ID_COLUMNS:
        return (value - 20) ** 3 * 1_000_003
    if column == "predicted_at" and rng.random() < 0.1:
        return datetime.datetime(2025, 3, 9, 2, 30)
    if (
        column in NON_NULLABLE_COLUMNS
        or (table_name, column) == ("db_columns", "db_id")
        or rng.random() > 0.06
    ):
        return value
    if isinstance(value, str):
        return rng.choice(
            [None, value.upper(), f" {value}\x1c", *rng.sample(EDGE_CASE_TEXTS, 2)]
        )
    if column == "value":
        return rng.choice([None, -0.0, math.nan])
    return rng.choice([None, -0.0, 0.0]) if isinstance(value, float) else None
