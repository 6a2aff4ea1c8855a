"""Encode prompts and targets as token arrays for causal language model training."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.text import token_count, tokens
from sqlassay.operators.ordering import with_global_row_number, with_row_number_by_id
from sqlassay.sources.workspace import materialize_to_parquet

# Reserved token ids, and the label ignored by the loss function.
PAD_ID = 0
START_ID = 98
END_ID = 99
FIRST_TOKEN_ID = 100
MASKED_LABEL = -100

DEFAULT_MAX_LENGTH = 1024
DEFAULT_BATCH_SIZE = 2

# The most frequent tokens are broadcast. These limits on key count and key size cap the broadcast at about 20 MB.
BROADCAST_TOKENS = 250_000
_MAX_KEY_BYTES = 65

# A task sorts one row per token to collect each example's ids. This many rows use about 70 MB.
TOKENS_PER_TASK = 500_000


class Vocabulary(NamedTuple):
    """A DataFrame of ``token``, ``token_id`` and ``occurrences``, with its row count."""

    entries: DataFrame
    size: int


def build_vocabulary(examples: DataFrame) -> Vocabulary:
    """Assign an id to each whitespace-delimited token in ``prompt`` and ``target``, by descending frequency."""
    occurrences = examples.select(
        F.explode(F.concat(tokens("prompt"), tokens("target"))).alias("token")
    )
    counts = occurrences.groupBy("token").agg(F.count("*").alias("occurrences"))
    ranked, size = with_global_row_number(counts, F.desc("occurrences"), "token")
    token_id = F.col("position") + (FIRST_TOKEN_ID - 1)
    return Vocabulary(
        ranked.select("token", token_id.alias("token_id"), "occurrences"), size
    )


def require_max_length(max_length: int) -> None:
    require(
        max_length >= 3,
        "The maximum length must be at least 3: a start id, an answer token and an end id.",
    )


def require_batch_size(batch_size: int) -> None:
    require(batch_size >= 1, "The batch size must be at least 1.")


def with_token_budget(
    examples: DataFrame, max_length: int = DEFAULT_MAX_LENGTH
) -> DataFrame:
    """Add the prompt and target token counts, before and after truncation by ``encode``."""
    require_max_length(max_length)
    counted = examples.withColumns(
        {"prompt_ids": token_count("prompt") + 1, "answer_ids": token_count("target")}
    )
    counted = counted.withColumn(
        "prompt_kept", F.least("prompt_ids", F.lit(max_length - 2))
    )
    return counted.withColumn(
        "answer_kept", F.least("answer_ids", max_length - 1 - F.col("prompt_kept"))
    )


def repartition_by_token_count(
    examples: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Repartition the examples that ``vocabulary`` was built from to about ``TOKENS_PER_TASK`` tokens per task.

    Call this before ``encode``. Spark sizes partitions by the bytes of text, but the exploded token rows use dozens of
    times more memory. ``encode`` groups by example, so it reuses this partitioning instead of shuffling again.
    """
    total_tokens = vocabulary.entries.agg(F.sum("occurrences")).first()[0] or 0
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartition(
        max(parallelism, math.ceil(total_tokens / TOKENS_PER_TASK)), "example_id"
    )


def encode(
    examples: DataFrame, vocabulary: Vocabulary, max_length: int = DEFAULT_MAX_LENGTH
) -> DataFrame:
    """Encode examples as ``input_ids``, ``attention_mask`` and ``labels``, with the prompt masked out of the labels.

    A long prompt is truncated to leave room for one answer token and the end id; the answer is truncated to the
    remaining length. The vocabulary must contain every token in the examples.
    """
    require_max_length(max_length)
    prompts = examples.withColumn(
        "prompt_tokens", F.slice(tokens("prompt"), 1, max_length - 3)
    )
    truncated_tokens = F.slice(
        F.concat("prompt_tokens", tokens("target")), 1, max_length - 2
    )
    group_columns = ["example_id", "split_name", "prompt_length"]
    with_length = prompts.withColumn("prompt_length", F.size("prompt_tokens") + 1)
    packed = _with_packed_token_ids(
        with_length.select(
            *group_columns, F.posexplode(truncated_tokens).alias("place", "token")
        ),
        group_columns,
        vocabulary,
    )
    token_ids = F.transform(
        F.sort_array("codes"), lambda code: code % (FIRST_TOKEN_ID + vocabulary.size)
    )
    input_ids = F.concat(_ids(START_ID), token_ids, _ids(END_ID))
    return with_answer_labels(
        packed.select(*group_columns, input_ids.alias("input_ids"))
    )


def with_answer_labels(encoded: DataFrame) -> DataFrame:
    """Add ``attention_mask`` and ``labels`` to rows with ``input_ids`` and ``prompt_length``."""
    prompt_length = F.col("prompt_length")
    length = F.size("input_ids")
    labels = F.concat(
        _ids(MASKED_LABEL, prompt_length),
        F.slice("input_ids", prompt_length + 1, length),
    )
    return encoded.withColumns(
        {"attention_mask": F.array_repeat(F.lit(1), length), "labels": labels}
    )


def pad_batches(
    encoded: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, pad_id: int = PAD_ID
) -> DataFrame:
    """Batch each split's examples by ascending id and right-pad them to the longest sequence in the batch."""
    require_batch_size(batch_size)
    examples = materialize_to_parquet(
        encoded.drop("attention_mask", "labels").withColumn(
            "length", F.size("input_ids")
        )
    )
    # Assign batches using only ids and lengths, so the token arrays are shuffled at most once.
    numbered = with_row_number_by_id(
        examples.select("example_id", "split_name", "length"),
        "example_id",
        ["split_name"],
    )
    layout = _with_batch_layout(numbered, F.col("position") - 1, batch_size)
    return _apply_padding(
        examples.join(layout.drop("split_name", "length"), "example_id"), pad_id
    )


def pad_indexed_batches(
    encoded: DataFrame, index: Column, batch_size: int, pad_id: int = PAD_ID
) -> DataFrame:
    """Like ``pad_batches``, for examples that already have a zero-based ``index`` within their split."""
    require_batch_size(batch_size)
    return _apply_padding(
        _with_batch_layout(
            encoded.withColumn("length", F.size("input_ids")), index, batch_size
        ),
        pad_id,
    )


def _with_batch_layout(
    examples: DataFrame, index: Column, batch_size: int
) -> DataFrame:
    batched = examples.withColumns(
        {
            "batch_no": F.floor(index / batch_size),
            "slot": (index % batch_size).cast("int"),
        }
    )
    # Putting split_name first leaves the rows in the sort order needed for a write partitioned by split.
    batch_max_length = F.max("length").over(
        Window.partitionBy("split_name", "batch_no")
    )
    return batched.withColumn("pad_count", batch_max_length - F.col("length"))


def _apply_padding(examples: DataFrame, pad_id: int) -> DataFrame:
    """Right-pad the token arrays. The mask and labels are recomputed from the input ids to avoid shuffling them."""
    pad_count = F.col("pad_count")
    return with_answer_labels(examples).select(
        "example_id",
        "split_name",
        "batch_no",
        "slot",
        "pad_count",
        F.concat("input_ids", _ids(pad_id, pad_count)).alias("input_ids"),
        F.concat("attention_mask", F.array_repeat(F.lit(0), pad_count)).alias(
            "attention_mask"
        ),
        F.concat("labels", _ids(MASKED_LABEL, pad_count)).alias("labels"),
    )


def _with_packed_token_ids(
    token_rows: DataFrame, group_columns: list[str], vocabulary: Vocabulary
) -> DataFrame:
    """Collect each example's ``codes``, which pack a token's position and id into one long.

    A long sorts several times faster than a struct. Frequent tokens are resolved with a broadcast join. Only rare
    tokens go through a shuffle join, so it has no hot keys.
    """
    codes = F.collect_list(
        F.col("place").cast("long") * (FIRST_TOKEN_ID + vocabulary.size)
        + F.col("token_id")
    )
    # Key long tokens by their hash. The space prefix prevents collisions, since tokens never contain spaces.
    is_short = F.octet_length("token") <= _MAX_KEY_BYTES
    join_key = F.when(is_short, F.col("token")).otherwise(
        F.concat(F.lit(" "), F.sha2("token", 256))
    )
    token_rows = token_rows.withColumn("token", join_key)
    entries = vocabulary.entries.select(join_key.alias("token"), "token_id")
    if vocabulary.size <= BROADCAST_TOKENS:
        return (
            token_rows.join(F.broadcast(entries), "token")
            .groupBy(*group_columns)
            .agg(codes.alias("codes"))
        )

    is_frequent = F.col("token_id") < FIRST_TOKEN_ID + BROADCAST_TOKENS
    joined = token_rows.join(F.broadcast(entries.filter(is_frequent)), "token", "left")
    rare_tokens = F.collect_list(
        F.when(F.isnull("token_id"), F.struct("place", "token"))
    )
    partial = materialize_to_parquet(
        joined.groupBy(*group_columns).agg(
            codes.alias("codes"), rare_tokens.alias("rare")
        )
    )
    rare_ids = partial.select("example_id", F.inline("rare")).join(
        entries.filter(~is_frequent).hint("merge"), "token"
    )
    is_fully_encoded = F.size("rare") == 0
    completed = partial.filter(~is_fully_encoded).join(
        rare_ids.groupBy("example_id").agg(codes.alias("more")), "example_id"
    )
    return (
        partial.filter(is_fully_encoded)
        .drop("rare")
        .union(completed.select(*group_columns, F.concat("codes", "more")))
    )


def _ids(value: int, count: Column | int = 1) -> Column:
    return F.array_repeat(F.lit(value).cast("long"), count)
