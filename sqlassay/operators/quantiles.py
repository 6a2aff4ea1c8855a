"""Approximate percentiles using mergeable sketches, which avoids sorting any group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)
RANK_ERROR = 0.001


def approximate_percentiles(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact non-null count and the estimated percentile.

    Each estimate is a value from the data whose rank is within ``RANK_ERROR`` of the requested percentile.
    """
    estimates = F.percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        round(1 / RANK_ERROR),
    )
    aggregated_df = (
        rows.filter(F.isnotnull(value_col))
        .groupBy(group_col)
        .agg(F.count("*").alias(count_col), estimates.alias(value_col))
    )
    return aggregated_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
    ).select(
        group_col,
        "percentile",
        count_col,
        F.col(value_col)[F.col("index")].alias(value_col),
    )
