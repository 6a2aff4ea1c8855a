"""Generate a synthetic seed corpus with six task types for every user table in the catalog."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.text import quote_identifier
from sqlassay.operators.catalogs import group_by_table, collect_in_order, is_user_table


class TaskTemplate(NamedTuple):
    """Task text with placeholders ``table``, ``key`` (first column), ``label`` (text) and ``measure`` (numeric)."""

    name: str
    instruction: str
    request: str
    answer: str


TASK_TEMPLATES = (
    TaskTemplate(
        "basic",
        "Write a SQL query that filters one table.",
        "List {key} for the rows of {table} in which {label} is filled in.",
        "SELECT t.{key} FROM {table} AS t WHERE t.{label} IS NOT NULL;",
    ),
    TaskTemplate(
        "intermediate",
        "Write a SQL query that groups and counts.",
        "How many rows of {table} are there for each {label}? Put the largest group first.",
        "SELECT t.{label}, COUNT(*) AS row_total FROM {table} AS t GROUP BY t.{label} ORDER BY row_total DESC;",
    ),
    TaskTemplate(
        "advanced",
        "Write a SQL query that ranks rows within groups.",
        "For each {label} in {table}, which {key} has the highest {measure}?",
        "SELECT r.group_value, r.row_key FROM (SELECT t.{label} AS group_value, t.{key} AS row_key, "
        "RANK() OVER (PARTITION BY t.{label} ORDER BY t.{measure} DESC) AS place FROM {table} AS t) AS r "
        "WHERE r.place = 1;",
    ),
    TaskTemplate(
        "explanation",
        "Say in plain words what the query returns.",
        "SELECT t.{label}, MAX(t.{measure}) AS highest FROM {table} AS t GROUP BY t.{label};",
        "The query gathers the rows of {table} that share a {label} and returns the highest {measure} of each group.",
    ),
    TaskTemplate(
        "correction",
        "Mend the query so that it runs.",
        "SELECT t.{key} FORM {table} AS t ORDER BY t.{measure} DESC LIMIT 10;",
        "SELECT t.{key} FROM {table} AS t ORDER BY t.{measure} DESC LIMIT 10;",
    ),
    TaskTemplate(
        "optimization",
        "Advise how to make the query cheaper.",
        "SELECT t.{key} FROM {table} AS t "
        "WHERE t.{measure} = (SELECT MAX(u.{measure}) FROM {table} AS u WHERE u.{label} = t.{label});",
        "The subquery may read {table} again for every row. Compute the highest {measure} once per {label} "
        "and join that result back, or add an index on {label} and {measure}.",
    ),
)

_TEXT_TYPE_PATTERN = "(?i)char|text|clob|string"
_NUMERIC_TYPE_PATTERN = "(?i)int|real|floa|doub|dec|num"


def build_seed_corpus(db_columns: DataFrame) -> DataFrame:
    """Build one record per user table and task, choosing the ``label`` and ``measure`` columns by declared data type."""
    quoted_column = quote_identifier("column_name")

    def ordinal_if_type_matches(pattern: str) -> Column:
        return F.when(F.col("data_type").rlike(pattern), F.col("ordinal"))

    tables = group_by_table(db_columns.filter(is_user_table())).agg(
        collect_in_order(quoted_column, "ordinal").alias("columns"),
        F.min_by(quoted_column, ordinal_if_type_matches(_TEXT_TYPE_PATTERN)).alias(
            "label"
        ),
        F.max_by(quoted_column, ordinal_if_type_matches(_NUMERIC_TYPE_PATTERN)).alias(
            "measure"
        ),
    )
    last_column = F.element_at("columns", -1)
    template_fields = {
        "table": quote_identifier("table_name"),
        "column_list": F.array_join("columns", ", "),
        "key": F.element_at("columns", 1),
        "label": F.coalesce("label", last_column),
        "measure": F.coalesce("measure", last_column),
    }
    records = (
        F.struct(
            F.lit(task.name).alias("task"),
            F.lit(task.instruction).alias("instruction"),
            _render_template(task.request).alias("input_text"),
            _render_template("{table}({column_list})").alias("schema_text"),
            _render_template(task.answer).alias("output_text"),
        )
        for task in TASK_TEMPLATES
    )
    return tables.withColumns(template_fields).select(
        "db_id", "table_name", F.inline(F.array(*records))
    )


def _render_template(template: str) -> Column:
    parts = []
    for text, field, _, _ in string.Formatter().parse(template):
        parts += [F.lit(text), F.col(field)] if field else [F.lit(text)]
    return F.concat(*parts)
