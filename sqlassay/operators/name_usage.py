"""List the tables and columns each query references, with its schema grounding verdict, e.g. for an access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.grounding import ground_names, optional_catalog
from sqlassay.functions.query_names import query_names
from sqlassay.operators.partitioning import with_columns_evaluated_once


def with_referenced_names(
    queries: DataFrame, sql_col: str, schema_col: str
) -> DataFrame:
    """Add each query's sorted, distinct ``table_names`` and ``column_names``, and its grounding ``verdict``.

    Each query is parsed once for all three columns. Text that isn't a single query gets empty name arrays.
    """

    def sorted_distinct_names(field_path: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.coalesce(f"_names.{field_path}", F.array()))
        )

    parsed_df = with_columns_evaluated_once(
        queries, _names=query_names(sql_col), _catalog=optional_catalog(schema_col)
    )
    return parsed_df.select(
        *queries.columns,
        sorted_distinct_names("tables.table_name").alias("table_names"),
        sorted_distinct_names("columns.column_name").alias("column_names"),
        ground_names("_names", "_catalog")["verdict"].alias("verdict"),
    )
