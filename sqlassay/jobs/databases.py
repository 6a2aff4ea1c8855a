"""Job that imports a benchmark's SQLite databases as Parquet tables its queries can run against."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.errors import DataError
from sqlassay.operators.column_types import typed_value, with_column_types
from sqlassay.sources.database_files import (
    ROWS_PER_TASK,
    list_tables,
    read_ranges,
    compute_row_ranges,
)
from sqlassay.sources.outputs import Run, start_run
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import SCHEMAS, table_path
from sqlassay.sources.workspace import new_scratch_path

_DATABASES_DIR = "databases"
_MAX_CONCURRENT_WRITES = 8
# Excludes path separators, glob characters and the leading "_" or "." that Spark's readers treat as hidden.
_FOLDER_NAME_PATTERN = r"[^\W_][\w .-]*"


def import_databases(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> Run:
    """Write every table of the SQLite files that match ``pattern``, such as ``dbs/*/*.sqlite``, as Parquet.

    The report includes the ``table_layout`` to run benchmarks with. The ``db_columns`` catalog keeps the declared types
    for use in prompts. The main result, ``columns``, describes each column's contents and storage type. Empty tables
    are written too. Raises ``DataError`` if a database or table name is not a valid directory name.
    """
    tables = list_tables(spark, pattern)
    for table in tables:
        if not all(
            re.fullmatch(_FOLDER_NAME_PATTERN, name)
            for name in (table.db_id, table.table_name)
        ):
            raise DataError(
                f"The table {table.table_name!r} of {table.db_id!r} can't be given a folder of that name."
            )
    rows = _stage_rows(read_ranges(compute_row_ranges(spark, tables, rows_per_task)))

    run = start_run(spark, output_dir)
    columns = run.write_table(
        "columns",
        with_column_types(_build_catalog(spark, tables), rows, "table_no").drop(
            "table_no"
        ),
    )
    columns.select(*StructType.fromDDL(SCHEMAS["db_columns"]).names).write.parquet(
        table_path(run.folder, "db_columns")
    )
    storage_types = {
        (row.db_id, row.table_name, row.ordinal): row.stored_as
        for row in columns.collect()
    }

    def write_table(table_no: int, table: Row) -> None:
        column_types = [
            storage_types[table.db_id, table.table_name, ordinal]
            for ordinal in range(len(table.names))
        ]
        typed_columns = (
            typed_value(F.col("cells")[ordinal], dtype)
            for ordinal, dtype in enumerate(column_types)
        )
        table_df = (
            rows.filter(F.col("table_no") == table_no)
            .select(*typed_columns)
            .toDF(*table.names)
        )
        table_df.write.parquet(run.path(_DATABASES_DIR, table.db_id, table.table_name))

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        list(pool.map(write_table, range(len(tables)), tables))
    report = {
        "table_layout": run.path(_DATABASES_DIR, "{db_id}", "{table}"),
        "tables": len(tables),
        "rows": rows.count(),
    }
    return run.publish(report, columns)


def _build_catalog(spark: SparkSession, tables: Sequence[Row]) -> DataFrame:
    columns = [
        (table_no, table.db_id, table.table_name, ordinal, *column)
        for table_no, table in enumerate(tables)
        for ordinal, column in enumerate(zip(table.names, table.types))
    ]
    return create_small_df(spark, columns, f"table_no long, {SCHEMAS['db_columns']}")


def _stage_rows(rows: DataFrame) -> DataFrame:
    """Stage the rows as Parquet partitioned by table, so writing a table scans only its own partition."""
    staging_path = new_scratch_path(rows.sparkSession, "cells")
    rows.sortWithinPartitions("table_no", "row_id").write.partitionBy(
        "table_no"
    ).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)
