"""Notes on failed predictions, grouped for error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.operators.ordering import with_row_number_by_id
from sqlassay.operators.partitioning import salted_lookup_join

UNKNOWN_CATEGORY = "unknown"
UNKNOWN_MESSAGE = "unknown failure"


def rank_notes_by_category(notes: DataFrame) -> DataFrame:
    """Return each note with its ``position`` within its category and the ``category_size``.

    Messages stay as rows instead of being collected into an array, since one category can hold most of the notes.
    """
    filled_df = notes.fillna({"category": UNKNOWN_CATEGORY, "message": UNKNOWN_MESSAGE})
    sizes_df = filled_df.groupBy("category").agg(F.count("*").alias("category_size"))
    ranked_df = salted_lookup_join(
        with_row_number_by_id(filled_df, "failure_id", ["category"]),
        sizes_df,
        ["category"],
        probe=filled_df,
    )
    return ranked_df.select(
        "category", "position", "failure_id", "message", "category_size"
    )
