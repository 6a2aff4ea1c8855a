"""Jobs that validate, encode and batch training data."""

from __future__ import annotations

import dataclasses
from decimal import Decimal
from pathlib import PurePosixPath
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.config import TrainingConfig
from sqlassay.errors import DataError, require
from sqlassay.functions.expressions import value_where
from sqlassay.models import bigram
from sqlassay.operators import encoding, record_lines
from sqlassay.operators.records import (
    TRAINING_SPLITS,
    filter_by_splits,
    filter_invalid_records,
    require_clean_splits,
    filter_valid_records,
    with_prompts,
)
from sqlassay.operators.splitting import shuffle_and_split
from sqlassay.operators.subword_encoding import encode_with_tokenizer
from sqlassay.sources import json_files
from sqlassay.sources.json_files import SPLITS_FOLDER
from sqlassay.sources.outputs import Run, start_run
from sqlassay.sources.workspace import materialize_to_parquet

if TYPE_CHECKING:
    from tokenizers import Tokenizer


def plan_training(
    lines: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Dry-run training: check each dataset's train and validation files and compute the number of optimizer steps."""
    file_names = {
        "train": PurePosixPath(config.train_file).name,
        "validation": PurePosixPath(config.validation_file).name,
    }
    is_split_file = F.col("file_name").isin(*file_names.values())
    # Other files are only needed to detect that their dataset exists, so skip parsing their lines.
    validated_lines = record_lines.judge_lines(
        lines.withColumn("line_text", F.when(is_split_file, F.col("line_text")))
    )
    file_summary = F.struct("status", "records")
    files_by_dataset = record_lines.file_statuses(validated_lines).groupBy("dataset")
    datasets = files_by_dataset.agg(
        *(
            value_where(file_summary, file_name=name).alias(split)
            for split, name in file_names.items()
        )
    )

    statuses = {
        split: F.coalesce(f"{split}.status", F.lit("missing")) for split in file_names
    }
    is_ready = (statuses["train"] == "ok") & (statuses["validation"] == "ok")
    example_counts = {
        split: F.when(is_ready, F.col(f"{split}.records")) for split in file_names
    }
    steps = (
        F.ceil(
            example_counts["train"]
            / (config.batch_size * config.gradient_accumulation_steps)
        )
        * config.epochs
    )
    return datasets.select(
        "dataset",
        *(column.alias(f"{split}_status") for split, column in statuses.items()),
        is_ready.alias("ready"),
        *(
            column.alias(f"{split}_examples")
            for split, column in example_counts.items()
        ),
        steps.alias("optimizer_steps"),
        F.ceil(steps * F.lit(Decimal(str(config.warmup_ratio))))
        .cast("long")
        .alias("warmup_steps"),
    )


def encode_records(
    records: DataFrame,
    output_dir: str,
    max_length: int = encoding.DEFAULT_MAX_LENGTH,
    strict: bool = False,
) -> Run:
    """Write the encoded training and validation ``examples``, their ``vocabulary`` and the ``invalid`` records.

    The vocabulary covers all splits. In ``strict`` mode, invalid or duplicate records or an empty split raise an error.
    """
    encoding.require_max_length(max_length)
    if strict:
        require_clean_splits(records, TRAINING_SPLITS)
    vocabulary, encoded_df = encode_training_splits(records, max_length)
    run = start_run(records.sparkSession, output_dir)
    run.write_table("vocabulary", vocabulary.entries)
    run.write_table(
        "invalid", filter_invalid_records(filter_by_splits(records, *TRAINING_SPLITS))
    )
    examples = run.write_table("examples", encoded_df, "split_name")
    return run.publish(
        {"max_length": max_length, "vocabulary_size": vocabulary.size}, examples
    )


def encode_training_splits(
    records: DataFrame, max_length: int = encoding.DEFAULT_MAX_LENGTH
) -> tuple[encoding.Vocabulary, DataFrame]:
    """Return a vocabulary built from all valid records, and the training and validation records encoded with it."""
    vocabulary = encoding.build_vocabulary(with_prompts(filter_valid_records(records)))
    return vocabulary, encoding.encode(
        with_prompts(filter_valid_records(records, *TRAINING_SPLITS)),
        vocabulary,
        max_length,
    )


def batch_for_model(
    records: DataFrame,
    tokenizer: Tokenizer,
    end_token: str,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> Run:
    """Write training and validation ``batches`` encoded with a pretrained tokenizer and padded with the end token."""
    end_id = tokenizer.token_to_id(end_token)
    require(end_id is not None, f"The tokenizer has no token {end_token!r}.")
    examples = with_prompts(filter_valid_records(records, *TRAINING_SPLITS))
    encoded_df = encode_with_tokenizer(
        examples, tokenizer, end_id, config.max_seq_length
    )
    run = start_run(records.sparkSession, output_dir)
    run.write_table(
        "invalid", filter_invalid_records(filter_by_splits(records, *TRAINING_SPLITS))
    )
    batches = run.write_table(
        "batches",
        encoding.pad_batches(encoded_df, config.batch_size, end_id),
        "split_name",
    )
    return run.publish(
        {"config": dataclasses.asdict(config), "end_id": end_id}, batches
    )


def build_training_set(
    source: DataFrame,
    output_dir: str,
    config: TrainingConfig = TrainingConfig(),
    cap: int | None = None,
) -> Run:
    """Build JSON Lines ``splits``, padded ``batches`` and their ``vocabulary`` from a raw source in one run."""
    splits = shuffle_and_split(source, config.seed, cap)
    run = start_run(source.sparkSession, output_dir)
    json_files.write_splits(splits.records, run.path(SPLITS_FOLDER), "position")
    _verify_written_splits(run, splits.sizes)

    records = splits.records.withColumnRenamed("position", "example_id")
    vocabulary = encoding.build_vocabulary(with_prompts(records))
    run.write_table("vocabulary", vocabulary.entries)
    examples = with_prompts(
        encoding.repartition_by_token_count(
            filter_by_splits(records, *TRAINING_SPLITS), vocabulary
        )
    )
    encoded_df = encoding.encode(examples, vocabulary, config.max_seq_length)
    is_train = F.col("example_id") <= splits.sizes["train"]
    # Make the partition column non-nullable; otherwise Spark sorts the padded rows again on write.
    encoded_df = encoded_df.withColumn(
        "split_name", F.when(is_train, "train").otherwise("validation")
    )
    first_position = F.when(is_train, 1).otherwise(splits.sizes["train"] + 1)
    padded_df = encoding.pad_indexed_batches(
        encoded_df, F.col("example_id") - first_position, config.batch_size
    )
    batches = run.write_table("batches", padded_df, "split_name")

    label_token_count = F.size(F.array_remove("labels", encoding.MASKED_LABEL))
    totals = batches.groupBy("split_name").agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("slot") == 0).alias("batches"),
        F.sum(F.size("input_ids") - F.col("pad_count")).alias("input_tokens"),
        F.sum(label_token_count).alias("label_tokens"),
        F.sum("pad_count").alias("pad_tokens"),
    )
    report = {
        "config": dataclasses.asdict(config),
        "sizes": splits.sizes,
        "vocabulary_size": vocabulary.size,
    }
    return run.publish_summary(totals, "split_name", report)


def train_baseline(
    records: DataFrame, output_dir: str, max_length: int = encoding.DEFAULT_MAX_LENGTH
) -> Run:
    """Train the bigram baseline on the masked examples, save its ``model`` and ``vocabulary``, and report its loss."""
    vocabulary, encoded_df = encode_training_splits(records, max_length)
    bigram_counts = materialize_to_parquet(bigram.count_bigrams(encoded_df))
    num_labels = bigram.count_labels(bigram_counts)
    run = start_run(records.sparkSession, output_dir)
    run.write_table("vocabulary", vocabulary.entries)
    train_counts = bigram_counts.filter(F.col("train") > 0)
    run.write_table(
        "model",
        train_counts.select("previous", "label", F.col("train").alias("events")),
    )
    return run.publish_summary(
        bigram.cross_entropy_by_split(bigram_counts, num_labels),
        "split_name",
        {"labels": num_labels},
    )


def _verify_written_splits(run: Run, expected_sizes: dict[str, int]) -> None:
    """Read the training files back as a trainer would and check for invalid, duplicate or missing records."""
    split_folders = [json_files.SPLIT_FOLDERS[split] for split in TRAINING_SPLITS]
    lines = run.spark.read.text(run.path(SPLITS_FOLDER)).filter(
        F.col("split").isin(split_folders)
    )
    validated_lines = record_lines.judge_lines(
        lines.withColumnRenamed("value", "line_text")
    )
    counts_df = validated_lines.groupBy("split").agg(
        F.count("*").alias("lines"), F.count_distinct("content").alias("records")
    )
    counts = {row.split: (row.lines, row.records) for row in counts_df.collect()}
    for split, folder in zip(TRAINING_SPLITS, split_folders):
        lines_read, records_read = counts.get(folder, (0, 0))
        if not lines_read == records_read == expected_sizes[split]:
            raise DataError(
                f"The {split} split should hold {expected_sizes[split]} records, but reads back as "
                f"{lines_read} lines with {records_read} distinct valid records."
            )
