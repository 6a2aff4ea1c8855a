"""Combine text metrics, schema guard verdicts and execution outcomes into benchmark reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.functions.expressions import true_rate, value_where
from sqlassay.functions.grounding import PASSING_VERDICTS
from sqlassay.functions.safety import keyword_gate
from sqlassay.functions.sql_text import sql_form
from sqlassay.operators.catalog_grounding import with_catalog_verdict
from sqlassay.operators.partitioning import (
    repartition_if_small,
    with_columns_evaluated_once,
)
from sqlassay.operators.scoring import (
    METRICS,
    VARIANTS,
    aggregate_by_variant,
    score_answers,
)
from sqlassay.sources.workspace import materialize_to_parquet

PREDICTION_KEY = ["question_id", "variant_name"]

# Outcomes that do not count as model failures.
_TERMINAL_OUTCOMES = ("correct", "gold_failed")


def evaluate_predictions(
    questions: DataFrame, predictions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Join each row of ``results.compute_execution_outcomes`` to its question and prediction, and add text metrics.

    All three inputs are joined on ``question_id`` only, so the text columns are shuffled once. The outcomes are
    materialized first, so no task holds both saved result rows and text columns.
    """
    outcome_columns = outcomes.drop(*PREDICTION_KEY, "db_id").columns
    by_question = materialize_to_parquet(outcomes.drop("db_id")).groupBy("question_id")
    outcome_lists = by_question.agg(
        F.collect_list(F.struct("variant_name", *outcome_columns)).alias("outcomes")
    )
    gold = repartition_if_small(questions, "question_id").withColumn(
        "expected", F.col("gold_sql")
    )
    scored = score_answers(
        gold.join(outcome_lists, "question_id"), predictions, "question_id"
    )
    variant_outcome = F.explode(
        F.filter(
            "outcomes", lambda outcome: outcome["variant_name"] == F.col("variant_name")
        )
    )
    scored_columns = scored.drop(*PREDICTION_KEY, "outcomes").columns
    return scored.withColumn("own", variant_outcome).select(
        *PREDICTION_KEY, *scored_columns, *(f"own.{name}" for name in outcome_columns)
    )


def with_grounding(
    evaluated: DataFrame, db_columns: DataFrame, *columns: str
) -> DataFrame:
    """Return each prediction's key, ``candidate``, the extra ``columns`` and its grounding ``verdict``.

    An existing ``verdict`` column, such as the one from ``assess_predictions``, is reused rather than recomputed.
    """
    if "verdict" in evaluated.columns:
        return evaluated.select(
            *PREDICTION_KEY, "db_id", "candidate", *columns, "verdict"
        )
    candidates = evaluated.select(*PREDICTION_KEY, "db_id", "candidate", *columns)
    return with_catalog_verdict(candidates, "candidate", db_columns, ["question_id"])


def assess_predictions(evaluated: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Return each prediction's metrics, ``outcome``, ``verdict`` and ``category``, the shared input of these reports."""
    return _with_category(
        with_grounding(evaluated, db_columns, *METRICS, "outcome", "execution_correct")
    )


def guard_audit(evaluated: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Compute the schema guard's confusion matrix and catch rate for each variant."""
    correct = F.col("execution_correct")
    accepted = F.col("verdict").isin(*PASSING_VERDICTS)
    return aggregate_by_variant(
        with_grounding(evaluated, db_columns, "execution_correct"),
        F.count_if(correct & accepted).alias("correct_accepted"),
        F.count_if(correct & ~accepted).alias("correct_rejected"),
        F.count_if(~correct & accepted).alias("wrong_accepted"),
        F.count_if(~correct & ~accepted).alias("wrong_rejected"),
        true_rate(F.when(~correct, ~accepted)).alias("catch_rate"),
    )


def guarded_answers(
    evaluated: DataFrame, db_columns: DataFrame, first_variant: str, repair_variant: str
) -> DataFrame:
    """Simulate, per question, a service that validates ``first_variant`` and falls back to ``repair_variant``.

    ``served`` is ``first``, ``repair`` or ``none``, and depends only on the SQL text and the schema. ``outcome`` and
    ``guarded_correct`` refer to ``served_sql``.
    """
    grounded = with_grounding(evaluated, db_columns, "outcome", "execution_correct")
    error = F.coalesce(
        keyword_gate("candidate"),
        F.when(~F.col("verdict").isin(*PASSING_VERDICTS), F.col("verdict")),
    )
    answer = F.struct(error.alias("error"), "candidate", "outcome", "execution_correct")
    variant_by_role = {"first": first_variant, "repair": repair_variant}
    by_question = with_columns_evaluated_once(grounded, answer=answer).groupBy(
        "question_id"
    )
    pivoted = by_question.agg(
        *(
            value_where("answer", variant_name=name).alias(role)
            for role, name in variant_by_role.items()
        )
    )

    served = (
        F.when(F.isnull("first.error"), "first")
        .when(F.isnull("repair.error"), "repair")
        .otherwise("none")
    )
    served_answer = F.when(served == "first", F.col("first")).when(
        served == "repair", F.col("repair")
    )
    return pivoted.select(
        "question_id",
        F.col("first.error").alias("first_error"),
        F.when(served != "first", F.col("repair.error")).alias("repair_error"),
        served.alias("served"),
        F.col("first.execution_correct").alias("unguarded_correct"),
        F.coalesce(served_answer["execution_correct"], F.lit(False)).alias(
            "guarded_correct"
        ),
        served_answer["candidate"].alias("served_sql"),
        served_answer["outcome"].alias("outcome"),
    )


def failure_categories(evaluated: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Assign each prediction a ``category``: the first stage that failed, from generation to result comparison."""
    masked = evaluated.withColumn(
        "candidate",
        F.when(~F.col("outcome").isin(*_TERMINAL_OUTCOMES), F.col("candidate")),
    )
    categorised = _with_category(
        with_grounding(masked, db_columns, "outcome", "exact_match")
    )
    return categorised.select(*PREDICTION_KEY, "db_id", "category", "exact_match")


def category_shares(categorised: DataFrame) -> DataFrame:
    counts = categorised.groupBy("variant_name", "category").agg(
        F.count("*").alias("questions"),
        F.count_if("exact_match").alias("exact_matches"),
    )
    share = F.col("questions") / F.sum("questions").over(
        Window.partitionBy("variant_name")
    )
    return counts.select(
        "variant_name", "category", "questions", share.alias("share"), "exact_matches"
    )


def database_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute, per database, each variant's execution accuracy and how many questions only that variant gets right."""
    questions = outcomes.groupBy("question_id", "db_id").agg(
        F.bool_or(F.col("outcome") == "gold_failed").alias("gold_failed"),
        *(
            value_where("execution_correct", variant_name=name).alias(name)
            for name in VARIANTS
        ),
    )
    base, adapter = map(F.col, VARIANTS)
    return questions.groupBy("db_id").agg(
        F.count("*").alias("questions"),
        F.count_if("gold_failed").alias("gold_failures"),
        true_rate(base).alias("base_accuracy"),
        true_rate(adapter).alias("adapter_accuracy"),
        F.count_if(base & ~adapter).alias("only_base"),
        F.count_if(adapter & ~base).alias("only_adapter"),
    )


def database_scorecard(assessed: DataFrame) -> DataFrame:
    """Report accuracy, schema guard rejections and the most frequent failure category per database and variant.

    Ties for ``main_failure`` are broken alphabetically. It is null if the model had no failures.
    """
    keys = ["db_id", "variant_name"]
    correct = F.col("execution_correct")
    rejected = ~F.col("verdict").isin(*PASSING_VERDICTS)
    failure = F.when(~F.col("category").isin(*_TERMINAL_OUTCOMES), F.col("category"))
    return assessed.groupBy(keys).agg(
        F.count("*").alias("questions"),
        true_rate(correct).alias("execution_accuracy"),
        F.count_if(~correct & rejected).alias("wrong_rejected"),
        F.count_if(correct & rejected).alias("correct_rejected"),
        F.mode(failure, deterministic=True).alias("main_failure"),
    )


def _with_category(grounded: DataFrame) -> DataFrame:
    return (
        grounded.withColumn("form", sql_form("candidate"))
        .withColumn("category", _failure_category())
        .drop("form")
    )


def _failure_category() -> Column:
    outcome = F.col("outcome")
    verdict = F.col("verdict")
    form = F.col("form")
    return (
        F.when(outcome.isin(*_TERMINAL_OUTCOMES), outcome)
        .when(F.col("candidate") == "", "no_answer")
        .when(~form["well_formed"], "invalid_sql")
        .when(
            ~form["single_query"] | keyword_gate("candidate").isNotNull(), "unsafe_sql"
        )
        .when(verdict == "unknown_table", "hallucinated_table")
        .when(verdict == "unknown_column", "hallucinated_column")
        .when(outcome.isin("run_failed", "too_many_rows"), "run_failed")
        .otherwise("semantic_mismatch")
    )
