"""Join predictions to their gold answers and compute text-based metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import DataError
from sqlassay.functions.expressions import true_rate
from sqlassay.functions.model_output import looks_like_sql, sql_candidate
from sqlassay.functions.safety import keyword_gate
from sqlassay.functions.sql_text import sql_form
from sqlassay.functions.text import is_blank, normalise_answer, null_to_empty
from sqlassay.operators.partitioning import align_to_buckets
from sqlassay.operators.records import filter_valid_records

VARIANTS = ("base", "adapter")
METRICS = ("non_empty", "exact_match", "sql_syntax_valid", "sql_safe")


def explode_variants(build_columns: Callable[[str], Sequence[Column]]) -> Column:
    """Return a generator expression emitting one row per variant, with ``variant_name`` and ``build_columns(variant)``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(variant).alias("variant_name"), *build_columns(variant))
                for variant in VARIANTS
            )
        )
    )


def get_latest_answers(predictions: DataFrame, key: str = "example_id") -> DataFrame:
    """Return one row per ``key`` with a column per variant: ``struct(actual)`` of its latest prediction, or null.

    The latest prediction has the highest ``prediction_id``. Predictions without an ID, such as freshly generated ones,
    are assumed to have no reruns.
    """
    version = (
        F.coalesce("prediction_id", F.lit(0))
        if "prediction_id" in predictions.columns
        else F.lit(0)
    )
    variant_col = F.col("variant_name")
    latest = (
        F.max_by(F.struct("actual"), F.when(variant_col == variant, version)).alias(
            variant
        )
        for variant in VARIANTS
    )
    return predictions.filter(variant_col.isin(*VARIANTS)).groupBy(key).agg(*latest)


def score_answers(gold: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Score each variant's latest answer against ``expected``. A ``missing`` answer is scored as empty text."""
    paired = _with_normalised_gold(_join_latest_answers(gold, predictions, key, "left"))
    answers = explode_variants(
        lambda variant: [
            F.col(variant)["actual"].alias("actual"),
            F.isnull(variant).alias("missing"),
        ]
    )
    return _with_metrics(paired.select("*", answers).drop(*VARIANTS))


def score_records(
    records: DataFrame, predictions: DataFrame, *splits: str
) -> DataFrame:
    """Apply ``score_answers`` to the valid instruction records in ``splits`` (all splits by default)."""
    gold = filter_valid_records(records, *splits).withColumnRenamed(
        "output_text", "expected"
    )
    return score_answers(gold, predictions, "example_id")


def with_text_metrics(pairs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns to rows with ``expected`` and ``actual``.

    If the gold answer is SQL, the extracted ``candidate`` is scored instead of the full prediction; otherwise the two
    SQL metrics are null. ``expected_form`` and ``actual_form`` are the normalised texts compared for exact match.
    """
    return _with_metrics(_with_normalised_gold(pairs))


def summarise(scores: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute metric rates and any ``extra_aggregates`` per variant. Without scores, counts are 0 and rates are null."""
    aggregates = [
        F.count("exact_match").alias("examples"),
        true_rate("exact_match").alias("exact_match_rate"),
        F.count("sql_syntax_valid").alias("sql_examples"),
        true_rate("sql_syntax_valid").alias("sql_syntax_valid_rate"),
        true_rate("sql_safe").alias("sql_safety_pass_rate"),
    ]
    return aggregate_by_variant(scores, *aggregates, *extra_aggregates)


def aggregate_by_variant(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by variant, including variants with no input rows. The aggregates must ignore nulls."""
    placeholder_rows = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(VARIANTS))).alias("variant_name")
    )
    return (
        df.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("variant_name")
        .agg(*aggregates)
    )


def pair_texts(
    records: DataFrame, predictions: DataFrame, strict: bool = False
) -> DataFrame:
    """Join the gold, base and adapter text of each example, with a ``pairing`` status showing which are missing.

    In ``strict`` mode, any status other than ``paired`` raises ``DataError``.
    """
    gold = records.select(
        "example_id",
        F.col("output_text").alias("expected"),
        F.lit(True).alias("recorded"),
    )
    has_base = F.isnotnull("base")
    has_adapter = F.isnotnull("adapter")
    pairing = (
        F.when(F.isnull("recorded"), "orphan")
        .when(has_base & has_adapter, "paired")
        .when(has_base, "base_only")
        .when(has_adapter, "adapter_only")
        .otherwise("neither")
    )
    pairs = _join_latest_answers(gold, predictions, "example_id", "full").select(
        "example_id",
        "expected",
        F.col("base.actual").alias("base_actual"),
        F.col("adapter.actual").alias("adapter_actual"),
        pairing.alias("pairing"),
    )
    if strict:
        pairings = pairs.select("example_id", "pairing")
        unpaired = (
            pairings.filter(F.col("pairing") != "paired").orderBy("example_id").first()
        )
        if unpaired:
            raise DataError(
                f"Example {unpaired.example_id} is not paired: {unpaired.pairing}."
            )
    return pairs


def _join_latest_answers(
    gold: DataFrame, predictions: DataFrame, key: str, how: str
) -> DataFrame:
    """Join the latest answers to ``gold``, which is not shuffled if it is bucketed by ``key``."""
    return gold.join(
        align_to_buckets(get_latest_answers(predictions, key), gold, key), key, how
    )


def _with_normalised_gold(gold: DataFrame) -> DataFrame:
    return gold.withColumns(
        {
            "gold_is_sql": looks_like_sql("expected"),
            "expected_form": normalise_answer("expected"),
        }
    )


def _with_metrics(pairs: DataFrame) -> DataFrame:
    is_sql = F.col("gold_is_sql")
    normalised = (
        pairs.withColumn("candidate", sql_candidate("actual"))
        .withColumn(
            "compared",
            F.when(is_sql, F.col("candidate")).otherwise(null_to_empty("actual")),
        )
        .withColumn("actual_form", normalise_answer("compared"))
    )
    metrics = {
        "non_empty": ~is_blank("actual"),
        "exact_match": F.col("expected_form") == F.col("actual_form"),
        "sql_syntax_valid": F.when(is_sql, sql_form("candidate")["well_formed"]),
        "sql_safe": F.when(is_sql, keyword_gate("candidate").isNull()),
    }
    return normalised.withColumns(metrics).drop("compared")
