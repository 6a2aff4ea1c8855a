"""Deterministic shuffling, sampling and train/validation/test splitting."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import DataError, require
from sqlassay.functions.text import shuffle_key
from sqlassay.operators.ordering import top_per_group, top_rows, with_global_row_number
from sqlassay.operators.records import example_digest, validate_source_rows
from sqlassay.sources.workspace import pinned

DEFAULT_SEED = 42
DEFAULT_RATIOS = (0.7, 0.15, 0.15)
MIN_EXAMPLES = 4

_PREFIX_GROWTH_FACTOR = 3


class Splits(NamedTuple):
    """Records with ``position`` and ``split_name``, partitioned in position order, and the row count of each split."""

    records: DataFrame
    sizes: dict[str, int]


def deduplicate_examples(source: DataFrame, seed: int) -> DataFrame:
    """Deduplicate valid source rows case-insensitively, adding ``shuffle_key`` and keeping the row with the lowest."""
    valid_df = (
        validate_source_rows(source).filter("accepted").drop("accepted", "reason")
    )
    example = F.struct(
        shuffle_key("source_id", seed).alias("shuffle_key"), *valid_df.columns
    )
    keyed_df = valid_df.select(
        example_digest().alias("content"), example.alias("example")
    )
    return (
        keyed_df.groupBy("content")
        .agg(F.min("example").alias("example"))
        .select("example.*")
    )


def shuffle_and_split(
    source: DataFrame, seed: int = DEFAULT_SEED, cap: int | None = None
) -> Splits:
    """Filter, deduplicate and shuffle a raw source, limit it to ``cap`` rows and split 80/10/10 with no empty split."""
    require(
        cap is None or cap >= MIN_EXAMPLES, f"The cap must be at least {MIN_EXAMPLES}."
    )
    if cap is None:
        numbered_df, count = with_global_row_number(
            deduplicate_examples(source, seed), "shuffle_key", "source_id"
        )
    else:
        numbered_df, count = _take_unique_examples(source, seed, cap)
    if count < MIN_EXAMPLES:
        raise DataError(
            f"The source has {count} valid, unique examples; at least {MIN_EXAMPLES} are needed."
        )
    return _assign_splits(
        numbered_df.drop("shuffle_key"),
        count,
        min(count - 2, count * 8 // 10),
        max(1, count // 10),
    )


def split_by_ratio(
    records: DataFrame, ratios: Sequence[float] = DEFAULT_RATIOS
) -> Splits:
    """Split records in ``example_id`` order; train and validation sizes round down, and test gets the remainder."""
    require(
        len(ratios) == 3 and min(ratios) >= 0,
        "Give three ratios, none of them negative.",
    )
    require(abs(sum(ratios) - 1) <= 1e-9, "The ratios must add up to 1.")
    numbered_df, count = with_global_row_number(records, "example_id")
    return _assign_splits(
        numbered_df, count, int(count * ratios[0]), int(count * ratios[1])
    )


def balanced_sample(
    questions: DataFrame,
    size: int = 30,
    seed: int = DEFAULT_SEED,
    databases: Sequence[str] | None = None,
) -> DataFrame:
    """Sample ``size`` questions round-robin across ``databases`` (default all); adds ``round_no`` and ``position``."""
    require(size >= 1, "The sample size must be at least 1.")
    eligible_df = questions.filter(
        F.col("db_id").isin(*databases) if databases else F.col("db_id").isNotNull()
    )
    keyed_df = eligible_df.withColumn("shuffle_key", shuffle_key("question_id", seed))
    ranked_df = top_per_group(
        keyed_df, size, ["db_id"], ["shuffle_key", "question_id"], "round_no"
    )
    sample_df = pinned(top_rows(ranked_df, size, "round_no", "db_id"))
    if sample_df.isEmpty():
        raise DataError("No question belongs to an allowed database.")
    return sample_df.drop("shuffle_key").withColumn(
        "round_no", F.col("round_no").cast("long")
    )


def _take_unique_examples(
    source: DataFrame, seed: int, cap: int
) -> tuple[DataFrame, int]:
    """Return the first ``cap`` unique examples in ``shuffle_key`` order, and their count.

    Whether a row is a duplicate depends only on earlier rows, so only a prefix of the key range is validated and
    shuffled. The prefix grows until it contains enough examples or covers the whole source. Keys are uniformly
    distributed, so the key cutoff follows from the fraction of rows needed.
    """
    sort_key = shuffle_key("source_id", seed)
    fraction = _PREFIX_GROWTH_FACTOR * cap / max(source.count(), 1)
    while True:
        prefix_df = (
            source
            if fraction >= 1
            else source.filter(sort_key < f"{int(fraction * 16**32):032x}")
        )
        numbered_df = pinned(
            top_rows(
                deduplicate_examples(prefix_df, seed), cap, "shuffle_key", "source_id"
            )
        )
        count = numbered_df.count()
        if count == cap or fraction >= 1:
            return numbered_df, count
        fraction *= _PREFIX_GROWTH_FACTOR * cap / max(count, 1)


def _assign_splits(
    numbered_df: DataFrame, total_count: int, train_size: int, validation_size: int
) -> Splits:
    position = F.col("position")
    split_name = (
        F.when(position <= train_size, "train")
        .when(position <= train_size + validation_size, "validation")
        .otherwise("test")
    )
    sizes = {
        "train": train_size,
        "validation": validation_size,
        "test": total_count - train_size - validation_size,
    }
    return Splits(numbered_df.withColumn("split_name", split_name), sizes)
