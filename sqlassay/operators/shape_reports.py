"""Compare the structure of gold benchmark queries with their predictions and with the training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.expressions import value_where
from sqlassay.functions.model_output import sql_candidate
from sqlassay.functions.query_shapes import (
    clause_differences,
    clause_digests,
    query_pattern,
)
from sqlassay.operators.benchmark_reports import PREDICTION_KEY
from sqlassay.operators.partitioning import (
    repartition_if_small,
    with_columns_evaluated_once,
)
from sqlassay.operators.records import filter_valid_records
from sqlassay.operators.scoring import VARIANTS


def find_mismatched_clauses(questions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the clauses that differ between each prediction and its gold query, where both are single queries.

    Each gold query is parsed once regardless of the number of variants, and the join carries digests instead of SQL.
    """

    def compute_digests(df: DataFrame, sql_col: str, key_cols: list[str]) -> DataFrame:
        candidates = repartition_if_small(df, "question_id").select(
            *key_cols, sql_candidate(sql_col).alias("candidate")
        )
        return (
            with_columns_evaluated_once(
                candidates, **{sql_col: clause_digests("candidate")}
            )
            .drop("candidate")
            .dropna(subset=sql_col)
        )

    gold_digests = compute_digests(questions, "gold_sql", ["question_id"])
    pairs = compute_digests(predictions, "actual", PREDICTION_KEY).join(
        gold_digests, "question_id"
    )
    return pairs.select(*PREDICTION_KEY, *clause_differences("gold_sql", "actual"))


def compute_pattern_coverage(
    records: DataFrame, questions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count training records, benchmark questions and each variant's correct predictions per query pattern."""
    correctness_cols = (
        value_where("execution_correct", variant_name=variant).alias(variant)
        for variant in VARIANTS
    )
    benchmark_df = repartition_if_small(questions, "question_id").select(
        "question_id", sql_candidate("gold_sql").alias("output_text")
    )
    train_df, benchmark_df = (
        with_columns_evaluated_once(df, pattern=query_pattern("output_text"))
        .drop("output_text")
        .dropna(subset="pattern")
        for df in (
            filter_valid_records(records, "train").select("example_id", "output_text"),
            benchmark_df,
        )
    )
    evaluated_df = benchmark_df.join(
        outcomes.groupBy("question_id").agg(*correctness_cols), "question_id", "left"
    )
    by_pattern = train_df.unionByName(evaluated_df, allowMissingColumns=True).groupBy(
        "pattern"
    )
    return by_pattern.agg(
        F.count("example_id").alias("train_examples"),
        F.count("question_id").alias("questions"),
        F.count(VARIANTS[0]).alias("judged_questions"),
        *(F.count_if(variant).alias(f"{variant}_correct") for variant in VARIANTS),
    )
