"""Extract table and column identifiers from a query using DuckDB's AST, and check them against a schema."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import Any, NamedTuple

import duckdb

from tests.brute_force import text

_QUOTED_NAME_MARKER = "☃"
_PARSER_CONNECTION = duckdb.connect()


class QueryIdentifiers(NamedTuple):
    tables: set[tuple[str, str, bool]]
    columns: set[tuple[str, str, bool, bool]]
    derived: set[str]


@functools.cache
def names(sql: str) -> QueryIdentifiers | None:
    """Return the identifiers referenced by the query, or None if it fails to parse."""
    tree = json.loads(
        _PARSER_CONNECTION.execute(
            "SELECT json_serialize_sql(?::VARCHAR)", [_normalize_sql(sql)]
        ).fetchone()[0]
    )
    if tree["error"]:
        return None
    nodes = list(_walk_ast(tree))
    cte_names = {
        _strip_quoted_marker(entry["key"])
        for node in nodes
        for entry in node.get("cte_map", {}).get("map", [])
    }
    aliases = {
        _strip_quoted_marker(item["alias"])
        for node in nodes
        for item in node.get("select_list", [])
        if item.get("alias")
    }
    tables = set()
    columns = set()
    derived = set(cte_names)
    for node in nodes:
        if node.get("type") == "BASE_TABLE":
            name = _strip_quoted_marker(node["table_name"])
            tables.add(
                (name, _strip_quoted_marker(node["alias"]) or name, name in cte_names)
            )
        elif node.get("type") == "SUBQUERY" and "class" not in node and node["alias"]:
            derived.add(_strip_quoted_marker(node["alias"]))
        paths = [node["column_names"]] if node.get("type") == "COLUMN_REF" else []
        for path in paths + [[name] for name in node.get("using_columns", [])]:
            qualifier, name = ["", *path][-2:]
            columns.add(
                (
                    _strip_quoted_marker(qualifier),
                    _strip_quoted_marker(name),
                    name != _strip_quoted_marker(name),
                    _strip_quoted_marker(name) in aliases,
                )
            )
    return QueryIdentifiers(tables, columns, derived)


def violations(sql: str | None, schema: str | None) -> set[tuple[str, str]]:
    catalog = text.catalog(schema)
    if catalog is None or not text.form(sql).single_query:
        return set()
    identifiers = names(sql)
    unresolved = {
        ("table", name)
        for name, _, is_cte in identifiers.tables
        if not is_cte and name not in catalog
    }
    for qualifier, column, is_quoted, is_alias in identifiers.columns:
        matching_tables = [
            (name, is_cte)
            for name, alias, is_cte in identifiers.tables
            if qualifier in (name, alias)
        ]
        if (
            is_alias
            or qualifier in identifiers.derived
            or any(is_cte or name not in catalog for name, is_cte in matching_tables)
        ):
            continue
        if not qualifier:
            if not is_quoted and not any(
                column in columns for columns in catalog.values()
            ):
                unresolved.add(("bare_column", column))
        elif not matching_tables:
            unresolved.add(("qualifier", qualifier))
        elif not any(column in catalog[name] for name, _ in matching_tables):
            unresolved.add(("qualified_column", column))
    return unresolved


def verdict(sql: str | None, schema: str | None) -> str:
    if text.blank(schema):
        return "skipped"
    if text.catalog(schema) is None:
        return "bad_schema"
    if not text.form(sql).single_query:
        return "not_query"
    kinds = {kind for kind, _ in violations(sql, schema)}
    return "unknown_table" if "table" in kinds else "unknown_column" if kinds else "ok"


def _normalize_sql(sql: str) -> str:
    """Normalize whitespace and rewrite each quoted identifier with double quotes and a marker prefix."""
    parts = []
    for prev_token, token in zip(
        [None, *text.tokenize_without_comments(sql)],
        text.tokenize_without_comments(sql),
    ):
        if token.kind == "quoted":
            rendered = '"' + _QUOTED_NAME_MARKER + token.text.replace('"', '""') + '"'
        else:
            rendered = "'1'" if token.kind == "literal" else token.text.strip(";")
        needs_space = prev_token is not None and "mark" not in (
            prev_token.kind,
            token.kind,
        )
        parts.append(" " * needs_space + rendered)
    return "".join(parts)


def _strip_quoted_marker(name: str) -> str:
    return name.removeprefix(_QUOTED_NAME_MARKER)


def _walk_ast(tree: Any) -> Iterator[dict]:
    if isinstance(tree, dict):
        yield tree
        tree = list(tree.values())
    if isinstance(tree, list):
        for child in tree:
            yield from _walk_ast(child)
