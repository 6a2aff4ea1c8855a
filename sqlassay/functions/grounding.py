"""Check that a query references only tables and columns in its schema, to catch hallucinated identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import (
    ColumnOrName,
    as_column,
    built_once,
    array_has,
    let,
    let_all,
)
from sqlassay.functions.query_names import query_names
from sqlassay.functions.safety import keyword_gate
from sqlassay.functions.schema_text import schema_catalog
from sqlassay.functions.text import is_blank

PASSING_VERDICTS = ("skipped", "ok")


@built_once
def optional_catalog(schema: ColumnOrName) -> Column:
    """Return the ``schema_catalog``, or null if no schema was provided."""
    return F.when(~is_blank(schema), schema_catalog(schema))


@built_once
def ground(sql: ColumnOrName, schema: ColumnOrName) -> Column:
    """Validate a query against its schema text and return ``struct(verdict, violations)``.

    The verdict is the first match among ``skipped`` (no schema), ``bad_schema``, ``not_query``,
    ``unknown_table``, ``unknown_column`` and ``ok``. The violations are distinct ``struct(kind, name)``, tables
    first; the other kinds are ``qualifier``, ``qualified_column`` and ``bare_column``.
    """
    return let_all(
        [F.when(~is_blank(schema), query_names(sql)), optional_catalog(schema)],
        ground_names,
    )


@built_once
def ground_names(names: ColumnOrName, catalog: ColumnOrName) -> Column:
    """Run the ``ground`` check on precomputed ``query_names`` and ``optional_catalog`` columns."""
    names, catalog = as_column(names), as_column(catalog)

    def build_result(violations: Column) -> Column:
        verdict = (
            F.when(catalog.isNull(), "skipped")
            .when(catalog["problem"].isNotNull(), "bad_schema")
            .when(names.isNull(), "not_query")
            .when(F.size(violations) == 0, "ok")
            .when(violations[0]["kind"] == "table", "unknown_table")
            .otherwise("unknown_column")
        )
        return F.struct(verdict.alias("verdict"), violations.alias("violations"))

    can_validate = catalog["tables"].isNotNull() & names.isNotNull()
    return let(
        F.when(can_validate, _find_violations(names, catalog["tables"])).otherwise(
            F.array()
        ),
        build_result,
    )


@built_once
def rejection(sql: ColumnOrName, schema: ColumnOrName) -> Column:
    """Return ``struct(reason, name)`` for SQL that must not be shown to a user, or null if it is safe and grounded.

    The reason comes from ``keyword_gate``, or else the grounding verdict; the name is the first unknown identifier.
    """

    def grounding_rejection(grounding: Column) -> Column:
        details = F.struct(
            grounding["verdict"].alias("reason"),
            F.get(grounding["violations"]["name"], 0).alias("name"),
        )
        return F.when(~grounding["verdict"].isin(*PASSING_VERDICTS), details)

    def safety_rejection(reason: Column) -> Column:
        return F.when(
            reason.isNotNull(),
            F.struct(reason.alias("reason"), F.lit(None).alias("name")),
        )

    return F.coalesce(
        let(keyword_gate(sql), safety_rejection),
        let(ground(sql, schema), grounding_rejection),
    )


def resolve_qualifier(names: Column, qualifier: Column) -> Column:
    """Return the table references in ``query_names`` whose name or alias matches the qualifier."""
    return F.filter(
        names["tables"], lambda read: qualifier.isin(read["table_name"], read["alias"])
    )


def is_unknown_table(read: Column, tables: Column) -> Column:
    """Check whether a table reference from ``query_names`` is neither a CTE nor one of the catalog's ``tables``."""
    return ~read["is_cte"] & ~array_has(tables["name"], read["table_name"])


def column_violation(column: Column, names: Column, tables: Column) -> Column:
    """Return ``struct(kind, name)`` if a column from ``query_names`` doesn't resolve against the catalog's ``tables``."""
    qualifier = column["qualifier"]
    name = column["column_name"]

    def check_qualified(table_refs: Column) -> Column:
        """Check a qualified column, skipping CTEs (no catalog columns) and unknown tables (reported once, not per column)."""
        table_names = table_refs["table_name"]
        in_catalog = F.exists(
            tables,
            lambda table: array_has(table_names, table["name"])
            & array_has(table["columns"], name),
        )
        is_exempt = F.exists(
            table_refs, lambda read: read["is_cte"] | is_unknown_table(read, tables)
        )
        return F.when(
            F.size(table_refs) == 0, _make_violation("qualifier", qualifier)
        ).when(~(in_catalog | is_exempt), _make_violation("qualified_column", name))

    # A quoted unqualified name always passes: many dialects treat it as a string literal if no column matches.
    is_valid_unqualified = column["quoted"] | F.exists(
        tables, lambda table: array_has(table["columns"], name)
    )
    return (
        F.when(column["is_output_alias"], None)
        .when(
            qualifier == "",
            F.when(~is_valid_unqualified, _make_violation("bare_column", name)),
        )
        .when(
            ~array_has(names["derived"], qualifier),
            let(resolve_qualifier(names, qualifier), check_qualified),
        )
    )


def _find_violations(names: Column, tables: Column) -> Column:
    unknown_tables = F.filter(
        names["tables"], lambda read: is_unknown_table(read, tables)
    )
    column_violations = F.transform(
        names["columns"], lambda column: column_violation(column, names, tables)
    )
    return F.array_union(
        F.transform(
            unknown_tables, lambda read: _make_violation("table", read["table_name"])
        ),
        F.filter(column_violations, lambda violation: violation.isNotNull()),
    )


def _make_violation(kind: str, name: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), name.alias("name"))
