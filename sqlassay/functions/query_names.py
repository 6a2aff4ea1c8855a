"""Extract the tables, aliases and columns that a query references, using regular expressions instead of a parser.

The patterns match the query's ``token_line`` with its parentheses flattened, where ``(`` is a placeholder for a whole
parenthesized group and ``)`` terminates one. In that form, adjacent tokens determine an identifier's role. Scopes are
not tracked: a name defined anywhere in the query is visible throughout it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import (
    ColumnOrName,
    built_once,
    array_has,
    let,
    let_all,
)
from sqlassay.functions.sql_text import (
    DIALECT_QUOTES,
    flatten_nesting,
    plain_name,
    sql_form,
)
from sqlassay.functions.text import find_all_matches
from sqlassay.functions.token_line import PATH, token_line

_ExtraFieldsFn = Callable[[Column], list[Column]]

_CLAUSE_END = r"(?:\)|WHERE|BY|HAVING|QUALIFY|LIMIT|UNION|INTERSECT|EXCEPT|SELECT)"
_SELECT_LIST = rf" SELECT(?: (?!FROM|{_CLAUSE_END})\S++)*+"
# A parenthesis where a FROM list expects a table, and a cheap pre-check for one that may not contain a subquery.
_SOURCE_OPEN_PAREN = r"(?:FROM|JOIN|,) \("
_TABLE_GROUP = rf"(?:{_SELECT_LIST}(?= FROM)|(?= JOIN)|\G(?<=\())(?: (?!{_CLAUSE_END}|{_SOURCE_OPEN_PAREN})\S++)*+ {_SOURCE_OPEN_PAREN}"
_NOT_SUBQUERY = " (?!SELECT|WITH|VALUES|JOIN)"
_MAYBE_TABLE_GROUP = rf"\((?<=(?:FROM|JOIN|,) \(){_NOT_SUBQUERY}"
# Captures the select list and the FROM list. A FROM without a SELECT, as in SUBSTRING, doesn't match.
_FROM_CLAUSE = rf"(?:({_SELECT_LIST}) FROM| JOIN)((?: (?!{_CLAUSE_END})\S++)*+)"
# An item in a FROM list. Captures the table or table function name (empty for a subquery) and the alias.
_SOURCE = rf" (?:,|JOIN) (?:({PATH})(?: \()?|\()(?: AS)?(?: ({PATH}))?"
_CTE_NAME = rf" (?:WITH|,) ({PATH}) AS \("
# An identifier that ends a select item, after AS or after a complete expression.
_OUTPUT_ALIAS = rf" (?:AS|END|\?|(?<!ON )\(|{PATH}) ({PATH})(?= ,| SELECT|\z)"
# An operand, captured if it is a column. Identifiers right after it are aliases or types, and are consumed uncaptured.
_OPERAND = rf" (?:AS|END|\?|(?<!DISTINCT ON )\(|({PATH})(?! \(| AS \())(?: {PATH})*+"


@built_once
def query_names(sql: ColumnOrName) -> Column:
    """Return distinct identifiers, unquoted and case-folded, as a struct of arrays; null unless ``sql`` is a single query.

    * ``tables``: ``struct(table_name, alias, is_cte)`` for every named source in a FROM clause
    * ``columns``: ``struct(qualifier, column_name, quoted, is_output_alias)``; the qualifier is '' if unqualified
    * ``derived``: the CTE names and subquery aliases, whose columns are not in any schema

    Square brackets quote an identifier just like double quotes.
    """
    names = let(
        let(token_line(sql), _levels),
        lambda line: _extract_names(line, lambda path: []),
    )
    return F.when(sql_form(sql, DIALECT_QUOTES)["single_query"], names)


def query_names_with_positions(sql: ColumnOrName) -> Column:
    """Like ``query_names``, but keep every reference with its ``token_line`` index as ``place``. Requires a valid query."""

    def prefix_position(token: Column, position: Column) -> Column:
        return F.when(
            token.rlike(f"^{PATH}"), F.concat_ws("..", position, token)
        ).otherwise(token)

    def extract_position(path: Column) -> list[Column]:
        return [F.substring_index(path, ".", 1).cast("int").alias("place")]

    indexed_line = F.array_join(
        F.transform(F.split(token_line(sql), " "), prefix_position), " "
    )
    return let(
        let(indexed_line, _levels), lambda line: _extract_names(line, extract_position)
    )


def last_part(path: Column) -> Column:
    return plain_name(F.substring_index(path, ".", -1))


def qualifier_part(path: Column) -> Column:
    """Return the second-to-last part of a dotted path, or '' for an unqualified name."""
    return plain_name(
        F.substring_index(
            F.substring_index(F.concat(F.lit("."), path), ".", -2), ".", 1
        )
    )


def _levels(line: Column) -> Column:
    """Flatten the line and prefix parenthesized tables, as in ``FROM (t, (u JOIN v))``, with JOIN so they match like others.

    The n-th opening parenthesis refers to the part after the n-th closing one. Each pass handles one more nesting level.
    """

    def mark_next_level(flat_line: Column) -> Column:
        def mark_table_groups(open_parens: Column) -> Column:
            def prefix_join(part: Column, index: Column) -> Column:
                is_table_group = (F.get(open_parens, index - 1) == "(T") & part.rlike(
                    f"^{_NOT_SUBQUERY}"
                )
                return F.when(is_table_group, F.concat(F.lit(" JOIN"), part)).otherwise(
                    part
                )

            return F.array_join(
                F.transform(F.split(flat_line, r"\)"), prefix_join), ")"
            )

        return let(
            find_all_matches(F.regexp_replace(flat_line, _TABLE_GROUP, "$0T"), r"\(T?"),
            mark_table_groups,
        )

    def step_until_stable(last_two: Column, _: Column) -> Column:
        return F.when(last_two[0] == last_two[1], last_two).otherwise(
            F.array(mark_next_level(last_two[0]), last_two[0])
        )

    passes = F.when(
        line.rlike(_MAYBE_TABLE_GROUP), find_all_matches(line, r"\(")
    ).otherwise(F.array())
    return F.aggregate(
        passes, F.array(flatten_nesting(line), F.lit("")), step_until_stable
    )[0]


def _extract_names(line: Column, extra_fields: _ExtraFieldsFn) -> Column:
    def build_result(
        from_lists: Column, cte_names: Column, output_aliases: Column
    ) -> Column:
        source_matches = F.arrays_zip(
            find_all_matches(from_lists, _SOURCE, 1),
            find_all_matches(from_lists, _SOURCE, 2),
        )
        return let(
            source_matches.cast("array<struct<name string, alias string>>"),
            lambda sources: F.struct(
                _tables(sources, cte_names, extra_fields).alias("tables"),
                _extract_columns(line, from_lists, output_aliases, extra_fields).alias(
                    "columns"
                ),
                F.array_union(cte_names, _subquery_aliases(sources)).alias("derived"),
            ),
        )

    # Concatenate all FROM clauses into one comma-separated list, including join conditions.
    from_lists = F.concat_ws(" ,", F.lit(""), find_all_matches(line, _FROM_CLAUSE, 2))
    cte_names = find_all_matches(line, _CTE_NAME, 1)
    output_aliases = find_all_matches(
        F.concat_ws("", find_all_matches(line, _SELECT_LIST)), _OUTPUT_ALIAS, 1
    )
    return let_all(
        [
            from_lists,
            F.transform(cte_names, last_part),
            F.transform(output_aliases, last_part),
        ],
        build_result,
    )


def _tables(sources: Column, cte_names: Column, extra_fields: _ExtraFieldsFn) -> Column:
    def to_table_ref(source: Column) -> Column:
        name = last_part(source["name"])
        alias = F.when(source["alias"] == "", name).otherwise(
            last_part(source["alias"])
        )
        is_cte = array_has(cte_names, name).alias("is_cte")
        return F.struct(
            name.alias("table_name"),
            alias.alias("alias"),
            is_cte,
            *extra_fields(source["name"]),
        )

    return F.array_distinct(
        F.transform(
            F.filter(sources, lambda source: source["name"] != ""), to_table_ref
        )
    )


def _subquery_aliases(sources: Column) -> Column:
    subqueries = F.filter(
        sources, lambda source: (source["name"] == "") & (source["alias"] != "")
    )
    return F.transform(subqueries["alias"], last_part)


def _extract_columns(
    line: Column,
    from_lists: Column,
    output_aliases: Column,
    extra_fields: _ExtraFieldsFn,
) -> Column:
    def to_column_ref(path: Column) -> Column:
        name = last_part(path)
        return F.struct(
            qualifier_part(path).alias("qualifier"),
            name.alias("column_name"),
            path.endswith('"').alias("quoted"),
            array_has(output_aliases, name).alias("is_output_alias"),
            *extra_fields(path),
        )

    expressions = F.concat(
        F.regexp_replace(line, _FROM_CLAUSE, "$1 FROM"),
        F.regexp_replace(from_lists, _SOURCE, " ,"),
    )
    paths = F.array_distinct(find_all_matches(expressions, _OPERAND, 1))
    return F.array_distinct(
        F.transform(
            F.filter(paths, lambda path: (path != "") & ~path.endswith("*")),
            to_column_ref,
        )
    )
