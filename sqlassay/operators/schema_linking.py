"""Find schema linking errors by comparing the columns used in gold queries with those used in predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.expressions import built_once, let
from sqlassay.functions.grounding import resolve_qualifier
from sqlassay.functions.model_output import sql_candidate
from sqlassay.functions.query_names import query_names
from sqlassay.functions.text import casefold
from sqlassay.operators.catalogs import is_user_table
from sqlassay.operators.partitioning import (
    repartition_if_small,
    with_columns_evaluated_once,
)
from sqlassay.operators.scoring import VARIANTS, get_latest_answers

_COLUMN_KEY = ["db_id", "table_name", "column_name"]


def compute_column_usage(
    questions: DataFrame, predictions: DataFrame, db_columns: DataFrame
) -> DataFrame:
    """Per case-folded user table column, count ``gold_uses`` and the questions where each variant missed or added it.

    A query uses a column if it reads the column's table and references the column, either unqualified or qualified by
    the table name or an alias. Text that is missing or not a single query uses no columns. A question's three queries
    are compared within one row, and counts are aggregated before the catalog join, so a database that most questions
    refer to does not become a hot key.
    """
    question_answers = repartition_if_small(questions, "question_id").join(
        get_latest_answers(predictions, "question_id"), "question_id", "left"
    )
    usage = with_columns_evaluated_once(
        question_answers,
        used=_extract_used_columns(
            "gold_sql", *(f"{variant}.actual" for variant in VARIANTS)
        ),
    )
    gold_columns = F.col("used")[0]
    events = {"gold_uses": gold_columns}
    for index, variant in enumerate(VARIANTS, 1):
        predicted_columns = F.col("used")[index]
        events |= {
            f"{variant}_missed": F.array_except(gold_columns, predicted_columns),
            f"{variant}_added": F.array_except(predicted_columns, gold_columns),
        }

    exploded_events = usage.select(
        "db_id", F.posexplode(F.array(*events.values())).alias("event", "columns")
    )
    counts = exploded_events.select("db_id", "event", F.inline("columns")).groupBy(
        *_COLUMN_KEY
    )
    counts = counts.agg(
        *(
            F.count_if(F.col("event") == index).alias(name)
            for index, name in enumerate(events)
        )
    )
    casefolded_names = {name: casefold(name) for name in _COLUMN_KEY[1:]}
    catalog = (
        db_columns.filter(is_user_table())
        .withColumns(casefolded_names)
        .select(*_COLUMN_KEY)
        .distinct()
    )
    return catalog.join(counts, _COLUMN_KEY, "left").fillna(0)


@built_once
def _extract_used_columns(*outputs: str) -> Column:
    def resolve_columns(names: Column) -> Column:
        def pair_with_tables(column: Column) -> Column:
            qualifier = column["qualifier"]
            table_refs = F.when(qualifier == "", names["tables"]).otherwise(
                resolve_qualifier(names, qualifier)
            )
            column_name = column["column_name"].alias("column_name")
            tables = F.filter(table_refs, lambda table_ref: ~table_ref["is_cte"])[
                "table_name"
            ]
            return F.transform(
                tables, lambda table: F.struct(table.alias("table_name"), column_name)
            )

        return F.coalesce(
            F.array_distinct(
                F.flatten(F.transform(names["columns"], pair_with_tables))
            ),
            F.array(),
        )

    return F.transform(
        F.array(*map(sql_candidate, outputs)),
        lambda sql: let(query_names(sql), resolve_columns),
    )
