"""Jobs that generate and score predictions for instruction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.functions.expressions import true_rate, value_where
from sqlassay.jobs.corpus import judge_files
from sqlassay.models import note_classifier
from sqlassay.operators import record_lines
from sqlassay.operators.generation import (
    GeneratorLoader,
    generate_variants,
    with_generated_text,
)
from sqlassay.operators.records import (
    FIELDS,
    filter_by_splits,
    filter_invalid_records,
    require_clean_splits,
    filter_valid_records,
)
from sqlassay.operators.scoring import METRICS, VARIANTS, score_records, summarise
from sqlassay.sources.buckets import write_bucketed
from sqlassay.sources.outputs import Run, start_run
from sqlassay.sources.tables import table_path

_RESULT_COLUMNS = (
    "example_id",
    "variant_name",
    "instruction",
    "expected",
    "actual",
    "missing",
    *METRICS,
)


def generate_predictions(
    records: DataFrame,
    load_generator: GeneratorLoader,
    variant_name: str,
    output_dir: str,
) -> Run:
    """Run a generator over every valid record and write its raw output to the ``predictions`` table."""
    generated_df = with_generated_text(filter_valid_records(records), load_generator)
    run = start_run(records.sparkSession, output_dir)
    predictions = generated_df.select(
        "example_id", F.lit(variant_name).alias("variant_name"), "actual"
    )
    return run.publish(
        {"variant_name": variant_name}, run.write_table("predictions", predictions)
    )


def bucket_for_scoring(
    records: DataFrame, predictions: DataFrame, data_dir: str, num_buckets: int
) -> None:
    """Write records and predictions bucketed by ``example_id``, so scoring queries can join them without a shuffle.

    Only the latest prediction per record and variant is kept, so frequent reruns can't skew a bucket.
    """
    latest_row = F.max_by(F.struct("*"), F.coalesce("prediction_id", F.lit(0))).alias(
        "row"
    )
    latest_predictions = (
        predictions.groupBy("example_id", "variant_name")
        .agg(latest_row)
        .select("row.*")
    )
    for name, df in (
        ("instruction_records", records),
        ("predictions", latest_predictions),
    ):
        write_bucketed(df, table_path(data_dir, name), "example_id", num_buckets)


def score_all(records: DataFrame, predictions: DataFrame, output_dir: str) -> Run:
    """Write both variants' predictions and metrics for valid records to ``results``, and other records to ``invalid``."""
    run = start_run(records.sparkSession, output_dir)
    run.write_table("invalid", filter_invalid_records(records))
    results = run.write_table(
        "results", score_records(records, predictions).select(*_RESULT_COLUMNS)
    )
    return run.publish({"variants": VARIANTS, "metrics": METRICS}, results)


def evaluate(
    records: DataFrame, predictions: DataFrame, output_dir: str, strict: bool = False
) -> Run:
    """Compare the base and adapter variants on the test split of a table of records.

    Writes ``results``, ``examples`` (the expected, base and adapter text per example) and the ``invalid`` records, and
    reports a summary per variant. In ``strict`` mode, invalid or duplicate records or an empty split raise an error.
    """
    return _compare_variants(
        *_select_test_split(records, strict), predictions, output_dir
    )


def evaluate_files(
    spark: SparkSession,
    path: str,
    predictions: DataFrame,
    output_dir: str,
    strict: bool = False,
) -> Run:
    """Run ``evaluate`` on JSON Lines test records, using the line number across all files as ``example_id``."""
    return _compare_variants(
        *_load_test_files(spark, path, strict), predictions, output_dir
    )


def evaluate_generators(
    spark: SparkSession,
    records: DataFrame | str,
    load_base: GeneratorLoader,
    load_adapter: GeneratorLoader,
    output_dir: str,
    strict: bool = False,
) -> Run:
    """Run two generators on a table's test split, or on the JSON Lines records at a path, and ``evaluate`` the output.

    In ``strict`` mode, records that fail validation fail the job before any model is loaded.
    """
    is_dataframe = isinstance(records, DataFrame)
    test_df, invalid_df = (
        _select_test_split(records, strict)
        if is_dataframe
        else _load_test_files(spark, records, strict)
    )
    predictions = generate_variants(
        filter_valid_records(test_df), "example_id", load_base, load_adapter
    )
    return _compare_variants(test_df, invalid_df, predictions, output_dir)


def train_note_classifier(notes: DataFrame, output_dir: str) -> Run:
    """Train a classifier on labelled failure notes; write the ``model`` and leave-one-out ``suggestions`` for all notes."""
    cleaned_notes = note_classifier.clean_notes(notes)
    run = start_run(notes.sparkSession, output_dir)
    model = run.write_table("model", note_classifier.train(cleaned_notes))
    suggestions = run.write_table(
        "suggestions",
        note_classifier.suggest_categories(cleaned_notes, model, trained_on=True),
    )
    metrics_df = suggestions.agg(
        F.count("known_category").alias("sorted_notes"),
        true_rate(F.col("suggested_category") == F.col("known_category")).alias(
            "held_out_accuracy"
        ),
    )
    return run.publish(metrics_df.first().asDict(), suggestions)


def _select_test_split(records: DataFrame, strict: bool) -> tuple[DataFrame, DataFrame]:
    """Return all test records, and the invalid subset with the reason each is invalid."""
    test_df = filter_by_splits(records, "test")
    if strict:
        require_clean_splits(test_df, ["test"])
    return test_df, filter_invalid_records(test_df)


def _load_test_files(
    spark: SparkSession, path: str, strict: bool
) -> tuple[DataFrame, DataFrame]:
    validated_lines = judge_files(spark, path)
    test_df = validated_lines.filter("accepted").select(
        "example_id", F.lit("test").alias("split_name"), *FIELDS
    )
    if strict:
        record_lines.require_sound_files(record_lines.file_verdicts(validated_lines))
        require_clean_splits(test_df, ["test"])
    return test_df, record_lines.rejected_lines(validated_lines)


def _compare_variants(
    test_df: DataFrame, invalid_df: DataFrame, predictions: DataFrame, output_dir: str
) -> Run:
    run = start_run(test_df.sparkSession, output_dir)
    run.write_table("invalid", invalid_df)
    results = run.write_table(
        "results", score_records(test_df, predictions).select(*_RESULT_COLUMNS)
    )
    variant_columns = (
        value_where("actual", variant_name=name).alias(name) for name in VARIANTS
    )
    examples = run.write_table(
        "examples", results.groupBy("example_id", "expected").agg(*variant_columns)
    )
    summary = summarise(results, F.count_if("missing").alias("missing_predictions"))
    return run.publish_summary(
        summary, "variant_name", {"test_examples": examples.count()}
    )
