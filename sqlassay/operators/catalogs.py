"""Render database catalogs as schema text, and build benchmark prompts from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sqlassay.functions.prompts import (
    BENCHMARK_INSTRUCTION,
    fill_template,
    build_prompt,
    question_with_evidence,
)
from sqlassay.functions.text import quote_identifier, strip
from sqlassay.operators.partitioning import salted_lookup_join, repartition_if_small

INTERNAL_TABLE_PREFIX = "sqlite_"


def is_user_table() -> Column:
    return ~F.lower("table_name").startswith(INTERNAL_TABLE_PREFIX)


def group_by_table(db_columns: DataFrame) -> GroupedData:
    return repartition_if_small(db_columns, "db_id", "table_name").groupBy(
        "db_id", "table_name"
    )


def collect_in_order(value: Column, order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``, ascending."""
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("value"))))[
        "value"
    ]


def render_tables(db_columns: DataFrame) -> DataFrame:
    """Render each table's ``CREATE TABLE`` DDL as ``statement``, which is null for internal tables."""
    column_ddl = strip(F.concat_ws(" ", quote_identifier("column_name"), "data_type"))
    tables = group_by_table(db_columns).agg(
        collect_in_order(column_ddl, "ordinal").alias("columns")
    )
    statement = fill_template(
        "CREATE TABLE {} ({})",
        quote_identifier("table_name"),
        F.array_join("columns", ", "),
    )
    return tables.select(
        "db_id", "table_name", F.when(is_user_table(), statement).alias("statement")
    )


def render_schemas(db_columns: DataFrame) -> DataFrame:
    """Return each database's ``table_count`` and the DDL of its user tables as ``schema_text``, null if it has none.

    Columns are concatenated per table first, so the per-database aggregation collects only the strings in its output.
    """
    statements = collect_in_order(F.col("statement"), "table_name")
    return (
        render_tables(db_columns)
        .groupBy("db_id")
        .agg(
            F.count_if(is_user_table()).alias("table_count"),
            F.nullif(F.array_join(statements, "; "), F.lit("")).alias("schema_text"),
        )
    )


def with_benchmark_prompts(questions: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Add each question's record fields and ``prompt``, or set ``error`` to ``no_database`` or ``no_question``."""
    schemas = render_schemas(db_columns).select("db_id", "schema_text")
    error = F.when(F.isnull("schema_text"), "no_database").when(
        F.isnull("question"), "no_question"
    )
    input_text = F.when(error.isNull(), question_with_evidence("question", "evidence"))
    records = salted_lookup_join(questions, schemas, ["db_id"]).withColumns(
        {
            "error": error,
            "instruction": F.lit(BENCHMARK_INSTRUCTION),
            "input_text": input_text,
        }
    )
    return records.withColumns(
        {"prompt": build_prompt(), "expected": F.col("gold_sql")}
    )
