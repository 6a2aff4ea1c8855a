"""Infer a single type for each column of dynamically typed rows.

In SQLite a declared type is only an affinity: an integer column may also contain ``''`` or ``'n/a'``. Losing those
values in a cast would change query results, so a column's type is inferred from all of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.result_values import cell_to_mixed_value

MIXED = "mixed"
# Maps each storage type to its field in the cell struct and the name of its count column.
_STORAGE_TYPE_FIELDS = {
    "bigint": ("int_value", "integers"),
    "double": ("real_value", "reals"),
    "string": ("text_value", "texts"),
    "binary": ("blob_value", "blobs"),
}
# Patterns in a declared type that determine the column's type affinity. The first match wins.
_DECLARED_TYPE_PATTERNS = {
    "int": "bigint",
    "char|clob|text": "string",
    "blob": "binary",
    "real|floa|doub": "double",
}


def with_column_types(columns: DataFrame, rows: DataFrame, table_key: str) -> DataFrame:
    """Add each column's counts of ``integers``, ``reals``, ``texts``, ``blobs`` and ``nulls`` in ``rows``.

    A column is identified by ``table_key`` and its ``ordinal`` in ``cells``. ``stored_as`` is the type of its values,
    ``mixed`` if they have several types, or the affinity of its ``data_type`` if it has no non-null values.
    """
    cells = rows.select(table_key, F.posexplode("cells").alias("ordinal", "cell"))
    count_exprs = {
        name: F.count(F.col("cell")[field])
        for field, name in _STORAGE_TYPE_FIELDS.values()
    }
    count_exprs["nulls"] = F.count("*") - sum(count_exprs.values())
    type_counts = cells.groupBy(table_key, "ordinal").agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )

    observed_types = F.array_compact(
        F.array(
            *(
                F.when(F.col(name) > 0, dtype)
                for dtype, (_, name) in _STORAGE_TYPE_FIELDS.items()
            )
        )
    )
    affinities = (
        F.when(F.lower("data_type").rlike(pattern), dtype)
        for pattern, dtype in _DECLARED_TYPE_PATTERNS.items()
    )
    stored_as = F.coalesce(
        F.when(F.size(observed_types) > 1, MIXED),
        F.get(observed_types, 0),
        *affinities,
        F.lit("bigint"),
    )
    return (
        columns.join(type_counts, [table_key, "ordinal"], "left")
        .fillna(0, list(count_exprs))
        .withColumn("stored_as", stored_as)
    )


def typed_value(cell: Column, stored_as: str) -> Column:
    return (
        cell_to_mixed_value(cell)
        if stored_as == MIXED
        else cell[_STORAGE_TYPE_FIELDS[stored_as][0]]
    )
