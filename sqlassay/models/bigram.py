"""Bigram model of the answers with add-one smoothing, used as the baseline loss for fine-tuned models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.operators.encoding import END_ID
from sqlassay.operators.records import TRAINING_SPLITS


def count_bigrams(encoded: DataFrame) -> DataFrame:
    """Count how often each unmasked ``label`` follows each ``previous`` id, with one count column per split."""
    prompt_length = F.col("prompt_length")
    answer_length = F.size("input_ids") - prompt_length
    previous, label = (
        F.slice("input_ids", prompt_length + offset, answer_length) for offset in (0, 1)
    )
    bigrams = encoded.select(
        "split_name",
        F.inline(F.arrays_zip(previous.alias("previous"), label.alias("label"))),
    )
    counts = (
        F.count_if(F.col("split_name") == split).alias(split)
        for split in TRAINING_SPLITS
    )
    return bigrams.groupBy("previous", "label").agg(*counts)


def count_labels(bigram_counts: DataFrame) -> int:
    """Return the vocabulary size: the distinct labels seen in training, plus one for out-of-vocabulary labels."""
    return (
        1 + bigram_counts.filter(F.col("train") > 0).select("label").distinct().count()
    )


def cross_entropy_by_split(bigram_counts: DataFrame, vocab_size: int) -> DataFrame:
    """Compute the mean of ``-ln((c(a, b) + 1) / (c(a) + vocab_size))`` over the bigrams of each split.

    The logarithm decomposes into a sum over bigrams and a sum over contexts, which avoids joining the two counts.
    Each example ends with exactly one ``END_ID``, so counting that label gives the number of examples.
    """
    context_counts = bigram_counts.groupBy("previous").agg(
        *(F.sum(split).alias(split) for split in TRAINING_SPLITS)
    )
    terms = bigram_counts.select(
        "label", (-F.log1p("train")).alias("term"), *TRAINING_SPLITS
    ).unionByName(
        context_counts.select(
            F.log(F.col("train") + vocab_size).alias("term"), *TRAINING_SPLITS
        ),
        allowMissingColumns=True,
    )
    by_split = terms.unpivot(
        ["label", "term"], list(TRAINING_SPLITS), "split_name", "events"
    )
    observed_terms = by_split.filter(F.col("events") > 0)
    label_tokens = F.sum(F.when(F.isnotnull("label"), F.col("events")))
    return observed_terms.groupBy("split_name").agg(
        F.sum(F.when(F.col("label") == END_ID, F.col("events"))).alias("examples"),
        label_tokens.alias("label_tokens"),
        (F.sum(F.col("term") * F.col("events")) / label_tokens).alias("loss"),
    )
