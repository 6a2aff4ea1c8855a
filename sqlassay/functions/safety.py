"""Checks that SQL text is read-only. Each returns a rejection reason, or null if the SQL passes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, as_column, built_once
from sqlassay.functions.sql_text import (
    PLAIN_QUOTES,
    folded_code,
    hex_quoted,
    mask_sql,
    sql_form,
)
from sqlassay.functions.text import (
    NON_SPACE,
    SPACE,
    WORD_START,
    contains_any_word,
    is_blank,
    contains_any_substring,
)

# Keywords of read-only statements, keywords that modify data, and Spark functions that call arbitrary JVM code.
READ_KEYWORDS = ("select", "with", "show", "describe", "explain")
MUTATION_KEYWORDS = ("drop", "alter", "delete", "update", "insert")
REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")


@built_once
def keyword_gate(sql: ColumnOrName) -> Column:
    """Run a coarse keyword check on SQL that is shown to a user but not executed.

    Returns ``empty``, ``unsupported``, ``unsafe`` or null. Literals and comments are treated as code, and the SQL is
    unsafe if a mutation keyword is followed by a space. As a result, ``last_update > 1`` is rejected, while ``DROP``
    followed by a line break is not.
    """
    mutation_pattern = f"(?iu)(?:{'|'.join(MUTATION_KEYWORDS)}) {SPACE}*+{NON_SPACE}"
    return (
        F.when(is_blank(sql), "empty")
        .when(~contains_any_word(sql, READ_KEYWORDS), "unsupported")
        .when(
            contains_any_substring(sql, MUTATION_KEYWORDS)
            & as_column(sql).rlike(mutation_pattern),
            "unsafe",
        )
    )


@built_once
def strict_gate(sql: ColumnOrName) -> Column:
    """Validate SQL that will be executed, ignoring literals and comments.

    Returns ``mutation``, ``not_query``, ``reflection`` or null.
    """
    unquoted_names = "|".join(REFLECTION_FUNCTIONS)
    quoted_names = "|".join(map(hex_quoted, REFLECTION_FUNCTIONS))
    call_pattern = rf"(?:{WORD_START}(?:{unquoted_names})|{quoted_names}){SPACE}*+\("
    return (
        F.when(
            contains_any_substring(sql, MUTATION_KEYWORDS)
            & contains_any_word(mask_sql(sql), MUTATION_KEYWORDS),
            "mutation",
        )
        .when(~sql_form(sql)["single_query"], "not_query")
        .when(
            contains_any_substring(sql, REFLECTION_FUNCTIONS)
            & folded_code(sql, PLAIN_QUOTES).rlike(call_pattern),
            "reflection",
        )
    )
