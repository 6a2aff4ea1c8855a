"""Fingerprint the structure of a query so it can be compared with others without executing it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, as_column, built_once, let
from sqlassay.functions.sql_text import (
    tokenize_sql,
    mask_sql,
    sql_form,
    unquote,
    rewrite_nested_parts,
)
from sqlassay.functions.text import (
    WORD_CHARS,
    WORD_END,
    WORD_START,
    casefold,
    find_all_matches,
)

# Keywords that start a clause, and keywords that make up a query's pattern.
CLAUSE_KEYWORDS = (
    "with select from where group having order limit union intersect except".split()
)
PATTERN_KEYWORDS = """
    with select distinct from left join where and or not in exists between like group having order limit
    union intersect except case over count sum avg min max
""".split()


@built_once
def query_pattern(sql: ColumnOrName) -> Column:
    """Return the query's ``PATTERN_KEYWORDS`` at any nesting depth, uppercased; null unless ``sql`` is a single query."""
    keywords = find_all_matches(
        mask_sql(sql), f"(?i){WORD_START}(?:{'|'.join(PATTERN_KEYWORDS)}){WORD_END}"
    )
    return F.when(sql_form(sql)["single_query"], F.upper(F.array_join(keywords, " ")))


@built_once
def clause_digests(sql: ColumnOrName) -> Column:
    """Map each top-level clause type to a hash of its tokens; null unless ``sql`` is a single query.

    Identifier quoting and case, comments, whitespace and semicolons are ignored. Literals are hashed verbatim.
    """

    def encode_token(token: Column) -> Column:
        """Hex-encode a token so that quoted text can't be mistaken for a parenthesis or a clause marker."""
        is_quoted = token.startswith('"') | token.startswith("`")
        encoded_name = F.concat(
            F.lit("n"),
            F.hex(let(F.when(is_quoted, unquote(token)).otherwise(token), casefold)),
        )
        clause_marker = F.when(
            F.lower(token).isin(CLAUSE_KEYWORDS), F.concat(F.lit("#"), F.lower(token))
        )
        return (
            F.when(
                is_quoted | token.rlike(f"^[{WORD_CHARS}]"),
                F.concat_ws(" ", clause_marker, encoded_name),
            )
            .when(token.isin("(", ")"), token)
            .otherwise(F.hex(token))
        )

    def hash_by_type(clauses: Column) -> Column:
        def build_entry(clause_type: Column) -> Column:
            matching_clauses = F.filter(
                clauses, lambda clause: clause.startswith(clause_type)
            )
            return F.struct(
                clause_type, F.unhex(F.sha2(F.array_join(matching_clauses, "#"), 256))
            )

        clause_types = F.array_distinct(
            F.transform(clauses, lambda clause: F.substring_index(clause, " ", 1))
        )
        return F.map_from_entries(F.transform(F.sort_array(clause_types), build_entry))

    encoded_line = F.array_join(F.transform(tokenize_sql(sql), encode_token), " ")
    marked_line = rewrite_nested_parts(
        encoded_line, lambda part: F.regexp_replace(part, "#[a-z]++ ", "")
    )
    return F.when(
        sql_form(sql)["single_query"],
        let(find_all_matches(marked_line, "#([^#]*[^# ])", 1), hash_by_type),
    )


def clause_differences(gold: ColumnOrName, actual: ColumnOrName) -> list[Column]:
    """Return the sorted clause types that are ``missing``, ``added`` and ``changed`` between two ``clause_digests``."""
    gold, actual = as_column(gold), as_column(actual)
    gold_types = F.map_keys(gold)
    actual_types = F.map_keys(actual)
    return [
        F.array_except(gold_types, actual_types).alias("missing"),
        F.array_except(actual_types, gold_types).alias("added"),
        F.filter(
            gold_types, lambda clause_type: gold[clause_type] != actual[clause_type]
        ).alias("changed"),
    ]
