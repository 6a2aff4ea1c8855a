"""Parse tables and columns from free-form schema text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, built_once, let
from sqlassay.functions.sql_text import (
    NAME,
    NAME_CHAR,
    folded_code,
    truncate_nesting,
    has_balanced_parentheses,
    plain_name,
)
from sqlassay.functions.text import SPACE, SPACE_CHARS, find_all_matches

# Keywords that start a table constraint rather than a column definition.
CONSTRAINT_KEYWORDS = ("primary", "foreign", "unique", "check", "constraint")

# The error message that service clients expect for each schema error code.
SCHEMA_MESSAGES = {
    "unbalanced": "Schema must use CREATE TABLE statements or table(columns) definitions",
    "unreadable": "Schema must use CREATE TABLE statements or table(columns) definitions",
    "no_tables": "Schema does not contain any table definitions",
    "table_without_columns": "Each schema table must define at least one column",
}

_OPTIONAL_SPACE = f"{SPACE}*+"
_WORD_BREAK = f"(?!{NAME_CHAR}){_OPTIONAL_SPACE}"
_TABLE_DEFINITION = rf"{NAME}{_OPTIONAL_SPACE}\([^)]*+\)"
_STATEMENT_END = rf"{_OPTIONAL_SPACE}(?=[;)])"
_CREATE_TABLE = rf"(?:^|;){_OPTIONAL_SPACE}create{_WORD_BREAK}table{_WORD_BREAK}(?:if{_WORD_BREAK}not{_WORD_BREAK}exists{_WORD_BREAK})?({_TABLE_DEFINITION}){_STATEMENT_END}"
_COMPACT_SCHEMA = rf"^(?:[;{SPACE_CHARS}]++|{_TABLE_DEFINITION}{_STATEMENT_END})*+\)"
_COLUMN = rf"(?:^[^(]*+\(|,){_OPTIONAL_SPACE}(?!(?:{'|'.join(CONSTRAINT_KEYWORDS)})(?!{NAME_CHAR}))({NAME})"


@built_once
def schema_catalog(schema: ColumnOrName) -> Column:
    """Parse schema text into ``struct(problem, tables)``, with one case-folded ``struct(name, columns)`` per table.

    The text either contains ``CREATE TABLE`` statements, in which case everything else is ignored, or is entirely in
    the compact form ``t(a, b); u(c)``. Tables are deduplicated by name, keeping the last definition. For an invalid
    schema, ``tables`` is null and ``problem`` is ``unbalanced``, ``unreadable``, ``no_tables`` or
    ``table_without_columns``.
    """

    def parse(code: Column) -> Column:
        is_balanced = ~code.contains("`") & has_balanced_parentheses(code)
        return F.when(
            is_balanced,
            let(let(truncate_nesting(code, depth=1), _tables), _validate_tables),
        ).otherwise(_schema_error("unbalanced"))

    return let(folded_code(schema), parse)


def _tables(code: Column) -> Column:
    """Extract all table definitions in order, or return null if the text matches neither supported format."""
    compact_definitions = F.when(
        code.rlike(_COMPACT_SCHEMA), find_all_matches(code, _TABLE_DEFINITION)
    )
    ddl_definitions = find_all_matches(code, _CREATE_TABLE, 1)
    definitions = let(
        ddl_definitions,
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(
            compact_definitions
        ),
    )
    return F.transform(
        definitions,
        lambda definition: F.struct(
            plain_name(F.regexp_extract(definition, NAME, 0)).alias("name"),
            F.array_distinct(
                F.transform(find_all_matches(definition, _COLUMN, 1), plain_name)
            ).alias("columns"),
        ),
    )


def _validate_tables(tables: Column) -> Column:
    def deduplicate(reversed_names: Column) -> Column:
        last_definitions = F.filter(
            tables,
            lambda table, index: F.array_position(reversed_names, table["name"]) + index
            == F.size(reversed_names),
        )
        return F.when(
            F.size(F.array_distinct(reversed_names)) == F.size(reversed_names), tables
        ).otherwise(last_definitions)

    return (
        F.when(tables.isNull(), _schema_error("unreadable"))
        .when(F.size(tables) == 0, _schema_error("no_tables"))
        .when(
            F.exists(tables["columns"], lambda columns: F.size(columns) == 0),
            _schema_error("table_without_columns"),
        )
        .otherwise(
            F.struct(
                F.lit(None).alias("problem"),
                let(F.reverse(tables["name"]), deduplicate).alias("tables"),
            )
        )
    )


def _schema_error(error_code: str) -> Column:
    return F.struct(F.lit(error_code).alias("problem"), F.lit(None).alias("tables"))
