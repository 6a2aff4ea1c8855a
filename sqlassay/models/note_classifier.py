"""Suggest a failure note's category from its message using naive Bayes over unigrams and bigrams.

The model is a table of counts, so leave-one-out prediction is exact and needs no retraining: a training note's own
contribution is subtracted from each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.expressions import let
from sqlassay.functions.text import WORD_CHARS, is_blank, find_all_matches, strip
from sqlassay.operators.failure_notes import UNKNOWN_CATEGORY
from sqlassay.operators.partitioning import salted_lookup_join, repartition_if_small

# Pseudo-count, in notes, that smooths each feature's category distribution toward the prior.
SMOOTHING_NOTES = 50.0

# Every note has this feature, so its counts equal the category sizes.
_BIAS_FEATURE = ""
# Evidence is summed in fixed point (integer millionths) so that summation order can't change a suggestion.
_EVIDENCE_UNIT = 1e-6


def clean_notes(notes: DataFrame) -> DataFrame:
    """Drop notes with a blank message and normalize the category into ``known_category`` (null if unlabeled)."""
    category = F.lower(strip("category"))
    known_category = F.when(~category.isin("", UNKNOWN_CATEGORY), category)
    valid_notes = repartition_if_small(notes.filter(~is_blank("message")), "failure_id")
    return valid_notes.select(
        "failure_id", known_category.alias("known_category"), "message"
    )


def train(notes: DataFrame) -> DataFrame:
    """Train on the output of ``clean_notes`` by counting notes per feature and category, per category, and overall."""
    labeled_notes = notes.filter(F.isnotnull("known_category")).withColumnRenamed(
        "known_category", "category"
    )
    category_counts = labeled_notes.groupBy("category").agg(
        F.count("*").alias("category_notes")
    )
    feature_counts = (
        labeled_notes.select("category", _explode_features())
        .groupBy("feature", "category")
        .agg(F.count("*").alias("notes"))
    )
    return (
        salted_lookup_join(
            feature_counts, category_counts, ["category"], "inner", probe=labeled_notes
        )
        .groupBy("feature")
        .agg(
            F.collect_list(F.struct("category", "notes", "category_notes")).alias(
                "counts"
            )
        )
        .withColumn("all_notes", F.lit(labeled_notes.count()).cast("long"))
    )


def suggest_categories(
    notes: DataFrame, model: DataFrame, *, trained_on: bool = False
) -> DataFrame:
    """Predict a ``suggested_category`` for each note from ``clean_notes``.

    Set ``trained_on`` if the model was trained on these notes, to get leave-one-out predictions.
    """
    features = notes.select("failure_id", "known_category", _explode_features())
    counts = salted_lookup_join(features, model, ["feature"]).select(
        "*", F.inline_outer("counts")
    )

    def leave_one_out(count_col: str, includes_note: Column) -> Column:
        return F.col(count_col) - (includes_note & F.lit(trained_on)).cast("int")

    is_own_category = F.col("category").eqNullSafe(F.col("known_category"))
    category_notes = leave_one_out("category_notes", is_own_category)
    prior = F.try_divide(
        category_notes, leave_one_out("all_notes", F.isnotnull("known_category"))
    )
    log_lift = F.log1p(
        F.try_divide(leave_one_out("notes", is_own_category), prior * SMOOTHING_NOTES)
    )
    evidence = F.when(F.col("feature") == _BIAS_FEATURE, F.log(prior)).otherwise(
        log_lift
    )
    category_scores = counts.groupBy("failure_id", "known_category", "category").agg(
        F.sum((evidence / _EVIDENCE_UNIT).cast("long")).alias("evidence")
    )
    best = F.max(F.when(F.isnotnull("evidence"), F.struct("evidence", "category")))
    return category_scores.groupBy("failure_id", "known_category").agg(
        best["category"].alias("suggested_category")
    )


def _explode_features() -> Column:
    def extract_features(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, index: F.concat_ws(" ", word, F.get(words, index + 1))
        )
        return F.array_distinct(F.concat(F.array(F.lit(_BIAS_FEATURE)), words, bigrams))

    return F.explode(
        let(find_all_matches(F.lower("message"), f"[{WORD_CHARS}]++"), extract_features)
    ).alias("feature")
