"""Encode examples with a pretrained model's tokenizer so that batches can be passed directly to its trainer."""

from __future__ import annotations

from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.operators.encoding import (
    DEFAULT_MAX_LENGTH,
    require_max_length,
    with_answer_labels,
)

if TYPE_CHECKING:
    from tokenizers import Tokenizer


def encode_with_tokenizer(
    examples: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Encode examples like ``encoding.encode``, using a Hugging Face tokenizer. Does not shuffle.

    The ``tokenizers`` package must be installed on the executors. Special tokens are added to prompts but not to
    targets. A target that produces no tokens fails the job.
    """
    require_max_length(max_length)

    def tokenize_batch(prompts: pa.Array, targets: pa.Array) -> pa.Array:
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode_texts(texts: pa.Array, add_special_tokens: bool) -> pa.Array:
            encodings = tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=add_special_tokens
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int64())
            )

        return pa.StructArray.from_arrays(
            [encode_texts(prompts, True), encode_texts(targets, False)],
            ["prompt", "target"],
        )

    token_ids = F.arrow_udf(
        tokenize_batch, "prompt array<bigint>, target array<bigint>"
    )("prompt", "target")
    prompt_ids = F.slice("ids.prompt", 1, max_length - 2)
    empty_target_error = F.raise_error(
        F.format_string("The target of example %d has no tokens.", "example_id")
    )
    target_ids = F.when(F.size("ids.target") > 0, F.col("ids.target")).otherwise(
        empty_target_error
    )
    input_ids = F.array_append(
        F.slice(F.concat(prompt_ids, target_ids), 1, max_length - 1),
        F.lit(eos_token_id).cast("long"),
    )
    encoded_df = examples.withColumn("ids", token_ids).select(
        "example_id",
        "split_name",
        F.size(prompt_ids).alias("prompt_length"),
        input_ids.alias("input_ids"),
    )
    return with_answer_labels(encoded_df)
