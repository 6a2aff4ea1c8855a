"""Read benchmark databases stored as folders of Parquet tables or as namespaces in a Spark catalog.

A table layout is a location template with ``{db_id}`` and ``{table}`` placeholders: either a path such as
``dbs/{db_id}/{table}``, or a table identifier such as ``catalog:lake.bench_{db_id}.{table}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sqlassay.dialect.tokens import quoted_name
from sqlassay.errors import require
from sqlassay.sources import files
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import SCHEMAS

# Tables maps table names to locations. Databases maps database IDs to their Tables.
Tables = Mapping[str, str]
Databases = Mapping[str, Tables]

CATALOG_PREFIX = "catalog:"

_CONCURRENT_READS = 8


def resolve_table_location(table_layout: str, db_id: str, table: str) -> str:
    """Return a table's location. Catalog identifiers are quoted so that neither name can escape its namespace."""
    layout = str(table_layout)
    if not layout.startswith(CATALOG_PREFIX):
        return layout.format(db_id=db_id, table=table)
    parts = layout.removeprefix(CATALOG_PREFIX).split(".")
    return CATALOG_PREFIX + ".".join(
        quoted_name(part.format(db_id=db_id, table=table)) for part in parts
    )


def read_location(spark: SparkSession, location: str) -> DataFrame:
    name = location.removeprefix(CATALOG_PREFIX)
    return spark.read.parquet(location) if name == location else spark.table(name)


def find_tables(spark: SparkSession, table_layout: str, db_id: str = "") -> Tables:
    """Return a database's tables, or an empty mapping if it is missing. ``db_id`` is a literal, not a glob or path."""
    layout = str(table_layout)
    require("{table}" in layout, "The table layout must have the field {table}.")
    return (
        _list_catalog_tables if layout.startswith(CATALOG_PREFIX) else _list_file_tables
    )(spark, layout, db_id)


def read_catalog(
    spark: SparkSession, table_layout: str, db_ids: Iterable[str]
) -> DataFrame:
    """Build the ``db_columns`` table from the table schemas of the given databases."""

    def describe_columns(db_id: str, table: str, location: str) -> list[tuple]:
        fields = enumerate(read_location(spark, location).schema)
        return [
            (db_id, table, ordinal, field.name, field.dataType.simpleString().upper())
            for ordinal, field in fields
        ]

    tables = [
        (db_id, *table)
        for db_id in db_ids
        for table in find_tables(spark, table_layout, db_id).items()
    ]
    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        rows = [
            row
            for column_rows in pool.map(lambda table: describe_columns(*table), tables)
            for row in column_rows
        ]
    return create_small_df(spark, rows, SCHEMAS["db_columns"])


def _list_file_tables(spark: SparkSession, layout: str, db_id: str) -> Tables:
    if "/" in db_id or db_id in (".", ".."):
        return {}
    before, _, after = layout.partition("{table}")
    pattern = layout.format(db_id=re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", db_id), table="*")
    prefix, suffix = (
        part.format(db_id=db_id)
        for part in (before.rpartition("/")[2], after.rstrip("/"))
    )
    tables = {
        path.removesuffix(suffix).rpartition("/")[2][len(prefix) :]: path
        for path in files.find(spark, pattern)
    }
    return {
        name: path for name, path in tables.items() if not name.startswith(("_", "."))
    }


def _list_catalog_tables(spark: SparkSession, layout: str, db_id: str) -> Tables:
    require(
        layout.endswith(".{table}"), "A table layout in a catalog must end in .{table}."
    )
    if not re.fullmatch(r"[\w -]*", db_id):
        return {}
    namespace = resolve_table_location(
        layout.removesuffix(".{table}"), db_id, ""
    ).removeprefix(CATALOG_PREFIX)
    try:
        table_rows = (
            spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").collect()
        )
    except AnalysisException as exc:
        if exc.getCondition() != "SCHEMA_NOT_FOUND":
            raise
        return {}
    return {
        row.tableName: resolve_table_location(layout, db_id, row.tableName)
        for row in table_rows
    }
