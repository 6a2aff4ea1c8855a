"""Build error messages for rejected SQL, citing the first unknown table, alias or column as written in the query."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import (
    ColumnOrName,
    as_column,
    built_once,
    let,
    let_all,
    map_lookup,
)
from sqlassay.functions.grounding import (
    column_violation,
    is_unknown_table,
    resolve_qualifier,
)
from sqlassay.functions.prompts import REJECTION_MESSAGES
from sqlassay.functions.query_names import (
    last_part,
    query_names_with_positions,
    qualifier_part,
)
from sqlassay.functions.schema_text import SCHEMA_MESSAGES, schema_catalog
from sqlassay.functions.token_line import original_name_at

# Service clients depend on these messages. The first %s is the offending identifier and the second is its table.
VIOLATION_MESSAGES = {
    "table": "Generated SQL references unknown table '%s'.",
    "qualifier": "Generated SQL references unknown table or alias '%s'.",
    "bare_column": "Generated SQL references unknown column '%s'.",
    "qualified_column": "Generated SQL references unknown column '%s' on table '%s'.",
}
ERROR_MESSAGES = {
    "empty_input": "Input cannot be empty.",
    "not_query": "Generated SQL must contain one read-only query",
    **{
        reason: REJECTION_MESSAGES[reason]
        for reason in ("empty", "unsupported", "unsafe")
    },
}


@built_once
def first_offence(sql: ColumnOrName, schema: ColumnOrName) -> Column:
    """Return ``struct(kind, offender, table_name)`` for the leftmost unknown table, or else the leftmost invalid column.

    ``table_name`` is the alphabetically first table that a column's qualifier resolves to. Null if there is no violation.
    """

    def find_first_violation(names: Column, tables: Column) -> Column:
        def build_violation(
            rank: int, reference: Column, kind: Column, table_name: Column
        ) -> Column:
            fields = {
                "rank": F.lit(rank),
                "place": reference["place"],
                "kind": kind,
                "table_name": table_name,
            }
            return F.when(
                kind.isNotNull(),
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )

        def check_table(table_ref: Column) -> Column:
            return build_violation(
                0,
                table_ref,
                F.when(is_unknown_table(table_ref, tables), "table"),
                table_ref["table_name"],
            )

        def check_column(column: Column) -> Column:
            resolved_table = F.array_min(
                resolve_qualifier(names, column["qualifier"])["table_name"]
            )
            return build_violation(
                1,
                column,
                column_violation(column, names, tables)["kind"],
                resolved_table,
            )

        return F.array_min(
            F.concat(
                F.transform(names["tables"], check_table),
                F.transform(names["columns"], check_column),
            )
        )

    def build_result(violation: Column) -> Column:
        def extract_identifier(path: Column) -> Column:
            return F.when(
                violation["kind"] == "qualifier", qualifier_part(path)
            ).otherwise(last_part(path))

        name = let(original_name_at(sql, violation["place"]), extract_identifier).alias(
            "offender"
        )
        kind, table_name = (
            violation[field].alias(field) for field in ("kind", "table_name")
        )
        return F.when(violation.isNotNull(), F.struct(kind, name, table_name))

    return let(
        let_all(
            [query_names_with_positions(sql), schema_catalog(schema)["tables"]],
            find_first_violation,
        ),
        build_result,
    )


@built_once
def rejection_detail(
    error: ColumnOrName, offence: ColumnOrName, schema: ColumnOrName
) -> Column:
    """Return the message for a response's ``error`` and ``first_offence``, or null if it isn't a client error."""
    offence = as_column(offence)
    template = map_lookup(VIOLATION_MESSAGES, offence["kind"])
    return F.coalesce(
        map_lookup(ERROR_MESSAGES, error),
        F.printf(template, offence["offender"], offence["table_name"]),
        F.when(
            as_column(error) == "bad_schema",
            map_lookup(SCHEMA_MESSAGES, schema_catalog(schema)["problem"]),
        ),
    )
