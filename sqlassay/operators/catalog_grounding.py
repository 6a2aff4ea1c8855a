"""Ground queries by joining the identifiers they reference to a table of database catalogs.

Attaching a database's full catalog to each of its queries would cost O(queries * catalog size). Instead, each query
looks up only the entries it references and is validated against that subset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.grounding import (
    ground_names,
    optional_catalog,
    resolve_qualifier,
)
from sqlassay.functions.query_names import query_names
from sqlassay.operators.catalogs import render_tables
from sqlassay.operators.partitioning import salted_lookup_join, repartition_if_small
from sqlassay.sources.workspace import materialize_to_parquet

# Matches any table or column. Uppercase, so it cannot collide with a case-folded identifier.
_WILDCARD = "ANY"
_ENTRY_KEY = ("db_id", "table_name", "column_name")


def with_catalog_verdict(
    queries: DataFrame,
    sql_column: str,
    db_columns: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Add the grounding ``verdict`` of ``sql_column`` against the rendered schema of each row's ``db_id``.

    ``key_columns`` must identify one row, or a few rows from the same database. Such rows share one catalog subset,
    which is safe because unreferenced entries never affect a query's verdict. All columns of ``queries`` are
    materialized, so pass only the ones you need.
    """
    parsed = materialize_to_parquet(
        repartition_if_small(queries, F.xxhash64(*key_columns)).withColumn(
            "names", query_names(sql_column)
        )
    )
    references = parsed.select(
        *key_columns, "db_id", F.inline(_referenced_entries(F.col("names")))
    )
    matched = salted_lookup_join(
        references, _catalog_entries(db_columns), _ENTRY_KEY, "inner"
    )

    table = F.struct(
        F.col("table_name").alias("name"), F.array("column_name").alias("columns")
    )
    catalog_subset = F.struct(
        F.max("problem").alias("problem"), F.collect_set(table).alias("tables")
    )
    joined = parsed.join(
        matched.groupBy(*key_columns).agg(catalog_subset.alias("catalog")),
        list(key_columns),
        "left",
    )
    return joined.select(
        *queries.columns, ground_names("names", "catalog")["verdict"].alias("verdict")
    )


def _catalog_entries(db_columns: DataFrame) -> DataFrame:
    """Return one lookup row per schema, per table, per column name in a schema, and per table-column pair.

    Each table's DDL is parsed separately, so no task holds a whole database. As when parsing the full schema text, a
    later table overrides an earlier one with the same name, and an unparseable statement is only reported if no other
    statement parses.
    """
    parsed = (
        render_tables(db_columns)
        .dropna()
        .withColumn("catalog", optional_catalog("statement"))
    )
    tables = parsed.select(
        "db_id", "table_name", "catalog.problem", F.inline_outer("catalog.tables")
    )
    latest = tables.groupBy("db_id", "name", "problem").agg(
        F.max_by("columns", "table_name").alias("columns")
    )
    columns = latest.select(
        "db_id", "problem", "name", F.explode_outer("columns").alias("column")
    )
    entries = F.array(
        *(
            _entry_struct(table, column)
            for table in (_WILDCARD, F.col("name"))
            for column in (_WILDCARD, F.col("column"))
        )
    )
    fatal_problem = F.max(F.nullif("problem", F.lit("unreadable")))
    problem = F.coalesce(
        fatal_problem, F.when(F.every(F.isnotnull("problem")), "unreadable")
    )
    return (
        columns.select("db_id", "problem", F.inline(entries))
        .groupBy(*_ENTRY_KEY)
        .agg(problem.alias("problem"))
    )


def _referenced_entries(names: Column) -> Column:
    def entries_for_column(column: Column) -> Column:
        name = column["column_name"]
        qualifier = column["qualifier"]
        qualified_entries = F.transform(
            resolve_qualifier(names, qualifier),
            lambda table_ref: _entry_struct(table_ref["table_name"], name),
        )
        return F.when(
            qualifier == "", F.array(_entry_struct(_WILDCARD, name))
        ).otherwise(qualified_entries)

    table_entries = F.transform(
        names["tables"],
        lambda table_ref: _entry_struct(table_ref["table_name"], _WILDCARD),
    )
    entries = F.array_union(
        table_entries, F.flatten(F.transform(names["columns"], entries_for_column))
    )
    return F.concat(
        F.array(_entry_struct(_WILDCARD, _WILDCARD)), F.coalesce(entries, F.array())
    )


def _entry_struct(table: Column | str, column: Column | str) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name")
    )
