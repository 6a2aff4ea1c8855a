"""Read the SQLite database files that benchmarks ship, in parallel.

Each task reads one row ID range of one table. Row IDs can be any 64-bit integer, so ranges are computed iteratively:
an oversized range is trimmed to its first rows, and the remainder is split into subranges for the next iteration.
Files are read in place and never modified, so they must be on a file system mounted on every executor.
"""

from __future__ import annotations

import functools
import itertools
import sqlite3
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sqlassay.errors import DataError, require
from sqlassay.operators.task_code import register_pickle_by_value
from sqlassay.sources import files
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import CELLS_TYPE
from sqlassay.sources.workspace import materialize_and_count

ROWS_PER_TASK = 250_000

_SUBRANGES_PER_SPLIT = 64
# Bytes that a task buffers before emitting a batch, and the fixed overhead counted for each value.
_BATCH_BYTES, _VALUE_BYTES = 4 << 20, 32
_ROW_ID_NAMES = ("rowid", "_rowid_", "oid")
_CELL_FIELDS = {
    "int_value": (int, pa.int64()),
    "real_value": (float, pa.float64()),
    "text_value": (str, pa.string()),
    "blob_value": (bytes, pa.binary()),
}
_TABLES_SCHEMA = "db_id string, path string, table_name string, names array<string>, types array<string>, key string"
_RANGES_SCHEMA = "table_no long, path string, table_name string, key string, low long, high long, is_small boolean"


def list_tables(spark: SparkSession, pattern: str) -> list[Row]:
    """List the tables in the files that match a glob pattern, with their column ``names`` and declared ``types``.

    The ``db_id`` is the file name without its extension. Views, virtual tables and SQLite internal tables are excluded.
    A file with a non-empty WAL or rollback journal is rejected, since reading it in place would miss those changes.
    """
    matches = files.find(spark, pattern)
    require(
        all(path.startswith("file:") for path in matches),
        "Database files must be on a mounted file system.",
    )
    paths = {Path(path).stem: path.removeprefix("file:") for path in matches}
    if not matches or len(paths) < len(matches):
        raise DataError(
            f"{pattern} must match at least one file, and no two of the same name."
        )
    for journal in (
        Path(path + suffix)
        for path in paths.values()
        for suffix in ("-wal", "-journal")
    ):
        if journal.exists() and journal.stat().st_size:
            raise DataError(f"{journal} holds changes that its database may lack.")
    databases = create_small_df(spark, paths.items(), "db_id string, path string")
    return sorted(_map_ranges(databases, len(paths), _tables, _TABLES_SCHEMA).collect())


def compute_row_ranges(
    spark: SparkSession, tables: Sequence[Row], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Split each table into inclusive row ID ranges, ``low`` to ``high``, of at most ``rows_per_task`` rows.

    ``table_no`` is the table's index in ``tables``. No task skips more than ``rows_per_task`` rows to find a boundary.
    A table without row IDs gets a single range regardless of its size.
    """
    require(rows_per_task > 0, "A task must read at least one row.")
    full_ranges = [
        (i, table.path, table.table_name, table.key, -(2**63), 2**63 - 1, not table.key)
        for i, table in enumerate(tables)
    ]
    range_dfs = [create_small_df(spark, full_ranges, _RANGES_SCHEMA)]
    num_pending = len(full_ranges)
    while num_pending:
        subranges = _map_ranges(
            range_dfs[-1].filter("NOT is_small"),
            num_pending,
            functools.partial(_split_range, size=rows_per_task),
            _RANGES_SCHEMA,
        )
        subranges, num_pending = materialize_and_count(
            subranges, F.count_if(~F.col("is_small"))
        )
        range_dfs.append(subranges)
    return functools.reduce(lambda acc, df: acc.union(df), range_dfs).filter("is_small")


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read each row in the ranges as ``table_no``, ``row_id`` and ``cells``. Invalid UTF-8 in text becomes U+FFFD."""
    return _map_ranges(
        ranges,
        ranges.count(),
        _read_range_rows,
        f"table_no long, row_id long, cells {CELLS_TYPE}",
    )


def _map_ranges(
    parts: DataFrame,
    num_tasks: int,
    read: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with closing(
                sqlite3.connect(
                    f"{Path(part['path']).as_uri()}?mode=ro&immutable=1", uri=True
                )
            ) as database:
                database.text_factory = functools.partial(
                    bytes.decode, errors="replace"
                )
                try:
                    database.execute("PRAGMA trusted_schema = OFF")
                    yield from read(database, SimpleNamespace(**part))
                except sqlite3.DatabaseError as exc:
                    raise DataError(f"{part['path']} can't be read: {exc}") from exc

    register_pickle_by_value()
    return parts.repartition(max(num_tasks, 1)).mapInArrow(read_partition, schema)


def _tables(
    database: sqlite3.Connection, file: SimpleNamespace
) -> Iterator[pa.RecordBatch]:
    tables_sql = "SELECT name FROM sqlite_master WHERE type = 'table' AND rootpage AND name NOT GLOB 'sqlite_*'"
    for (table,) in database.execute(tables_sql).fetchall():
        names, types = zip(
            *database.execute(
                "SELECT name, type FROM pragma_table_xinfo(?) ORDER BY cid", [table]
            )
        )
        key = next(
            (name for name in _ROW_ID_NAMES if name not in map(str.lower, names)), ""
        )
        try:
            database.execute(f"SELECT {key} FROM {_quote_identifier(table)} LIMIT 0")
        except sqlite3.OperationalError:
            key = ""
        yield pa.RecordBatch.from_pylist(
            [dict(vars(file), table_name=table, names=names, types=types, key=key)]
        )


def _split_range(
    database: sqlite3.Connection, part: SimpleNamespace, size: int
) -> Iterator[pa.RecordBatch]:
    def fetch_row_id(direction: str, offset: int) -> int | None:
        subquery = f"SELECT {part.key} FROM {_build_from_clause(part)} {direction} LIMIT 1 OFFSET {offset}"
        return database.execute(f"SELECT ({subquery})").fetchone()[0]

    max_id = fetch_row_id("DESC", 0)
    split_id = fetch_row_id("ASC", size)
    if max_id is None:
        return
    subranges = [
        dict(
            vars(part), high=max_id if split_id is None else split_id - 1, is_small=True
        )
    ]
    if split_id is not None:
        width = max(size, (max_id - split_id) // _SUBRANGES_PER_SPLIT + 1)
        starts = range(split_id, max_id + 1, width)
        subranges += [
            dict(
                vars(part),
                low=low,
                high=min(low + width - 1, max_id),
                is_small=width == size,
            )
            for low in starts
        ]
    yield pa.RecordBatch.from_pylist(subranges)


def _read_range_rows(
    database: sqlite3.Connection, part: SimpleNamespace
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in database.execute(
        f"SELECT {part.key or 0}, * FROM {_build_from_clause(part)}"
    ):
        buffer.append(row)
        buffer_bytes += _VALUE_BYTES * len(row) + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield _to_record_batch(part.table_no, buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(part.table_no, buffer)


def _to_record_batch(table_no: int, rows: list[tuple]) -> pa.RecordBatch:
    values = [value for row in rows for value in row[1:]]
    field_arrays = [
        pa.array(
            [value if type(value) is py_type else None for value in values], arrow_type
        )
        for py_type, arrow_type in _CELL_FIELDS.values()
    ]
    offsets = np.arange(0, len(values) + 1, len(rows[0]) - 1, dtype=np.int32)
    cells = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, list(_CELL_FIELDS))
    )
    row_ids = pa.array([row[0] for row in rows], pa.int64())
    return pa.record_batch(
        {"table_no": pa.repeat(table_no, len(rows)), "row_id": row_ids, "cells": cells}
    )


def _build_from_clause(part: SimpleNamespace) -> str:
    range_clause = (
        f" WHERE {part.key} BETWEEN {part.low} AND {part.high} ORDER BY {part.key}"
    )
    return _quote_identifier(part.table_name) + (range_clause if part.key else "")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
