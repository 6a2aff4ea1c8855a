"""Validate source rows and instruction records, and find duplicates within and across splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import DataError
from sqlassay.functions.expressions import any_of
from sqlassay.functions.prompts import SOURCE_INSTRUCTION, build_prompt
from sqlassay.functions.sql_text import sql_form
from sqlassay.functions.text import casefold, digest, is_blank, strip
from sqlassay.operators.ordering import with_running_aggregates_by_id
from sqlassay.operators.partitioning import (
    salted_lookup_join,
    repartition_if_small,
    with_columns_evaluated_once,
)
from sqlassay.sources.json_files import RECORD_COLUMNS
from sqlassay.sources.workspace import pinned, materialize_to_parquet

FIELDS = tuple(RECORD_COLUMNS.values())
TRAINING_SPLITS = ("train", "validation")
HELD_OUT_SPLITS = ("validation", "test")

# Length limits in code points, measured before stripping whitespace.
MAX_SOURCE_LENGTHS = {"question": 2000, "context": 4000, "answer": 8000}
MAX_OUTPUT_LENGTH = 20000

_SOURCE_FIELDS = {
    "input_text": "question",
    "schema_text": "context",
    "output_text": "answer",
}


def validate_source_rows(source_df: DataFrame) -> DataFrame:
    """Convert raw question/context/answer rows to stripped records, flagging rejected rows with a ``reason``."""
    rejection_reason = (
        F.when(any_of(map(is_blank, MAX_SOURCE_LENGTHS)), "blank_field")
        .when(
            any_of(
                F.length(column) > limit for column, limit in MAX_SOURCE_LENGTHS.items()
            ),
            "too_long",
        )
        .when(~sql_form("answer")["single_query"], "not_query")
    )
    is_accepted = F.col("reason").isNull()
    return with_columns_evaluated_once(
        repartition_if_small(source_df, "source_id"), reason=rejection_reason
    ).select(
        "source_id",
        is_accepted.alias("accepted"),
        "reason",
        F.when(is_accepted, SOURCE_INSTRUCTION).alias("instruction"),
        *(
            F.when(is_accepted, strip(column)).alias(field)
            for field, column in _SOURCE_FIELDS.items()
        ),
    )


def record_rejection_reason() -> Column:
    """Return ``empty_field`` or ``output_too_long`` for an invalid record, or null for a valid one."""
    return F.when(any_of(map(is_blank, FIELDS)), "empty_field").when(
        F.length("output_text") > MAX_OUTPUT_LENGTH, "output_too_long"
    )


def filter_valid_records(records: DataFrame, *splits: str) -> DataFrame:
    """Return the valid records in the given splits, or in all splits if none are given."""
    return repartition_if_small(
        filter_by_splits(records, *splits).filter(record_rejection_reason().isNull()),
        "example_id",
    )


def filter_invalid_records(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", record_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def filter_by_splits(records: DataFrame, *splits: str) -> DataFrame:
    return records.filter(F.col("split_name").isin(*splits)) if splits else records


def with_prompts(records: DataFrame) -> DataFrame:
    """Add ``prompt`` (the model input) and ``target`` (the expected output)."""
    return records.withColumns(
        {"prompt": build_prompt(), "target": F.col("output_text")}
    )


def example_digest() -> Column:
    """Return a case-insensitive content hash of an already stripped record, excluding the instruction."""
    return digest(*(casefold(field) for field in _SOURCE_FIELDS))


def with_example_digest(records: DataFrame, output_col: str) -> DataFrame:
    """Add the ``example_digest`` of each record, ignoring leading and trailing whitespace."""
    stripped_cols = {f"_{field}": strip(field) for field in _SOURCE_FIELDS}
    return (
        records.withColumns(stripped_cols)
        .withColumn(output_col, digest(*map(casefold, stripped_cols)))
        .drop(*stripped_cols)
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier records in the same split, with the original's id and an occurrence number."""
    hashed_df = records.select(
        "example_id",
        "split_name",
        digest("split_name", *FIELDS).alias("content"),
        F.col("example_id").alias("first_example_id"),
        F.lit(1).alias("occurrence"),
    )
    occurrences_df = with_running_aggregates_by_id(
        pinned(hashed_df),
        {"first_example_id": F.min, "occurrence": F.sum},
        "example_id",
        ["content"],
    )
    return occurrences_df.filter(F.col("occurrence") > 1).drop("content")


def with_training_overlap(records: DataFrame) -> DataFrame:
    """Return valid held-out records with the count and first id of matching training records, to detect data leakage."""

    def hash_valid_records(*splits: str) -> DataFrame:
        return with_example_digest(filter_valid_records(records, *splits), "content")

    train_by_content = hash_valid_records("train").groupBy("content")
    matches_df = train_by_content.agg(
        F.count("*").alias("train_matches"), F.min("example_id").alias("first_train_id")
    )
    held_out_df = salted_lookup_join(
        materialize_to_parquet(hash_valid_records(*HELD_OUT_SPLITS)),
        matches_df,
        ["content"],
    ).drop("content")
    return held_out_df.fillna({"train_matches": 0}).withColumn(
        "kept", F.col("train_matches") == 0
    )


def require_clean_splits(records: DataFrame, splits: Sequence[str]) -> None:
    """Enforce strict mode: raise ``DataError`` on the first invalid or duplicate record in ``splits``, or an empty split."""
    records = filter_by_splits(records, *splits)
    first_invalid = (
        filter_invalid_records(records)
        .select("example_id", "reason")
        .orderBy("example_id")
        .first()
    )
    if first_invalid:
        raise DataError(
            f"Record {first_invalid.example_id} is invalid: {first_invalid.reason}."
        )
    present_splits = {
        row.split_name for row in records.select("split_name").distinct().collect()
    }
    for split in splits:
        if split not in present_splits:
            raise DataError(f"The {split} split has no records.")
    first_duplicate = find_duplicate_records(records).orderBy("example_id").first()
    if first_duplicate:
        raise DataError(
            f"Record {first_duplicate.example_id} repeats record {first_duplicate.first_example_id}."
        )
