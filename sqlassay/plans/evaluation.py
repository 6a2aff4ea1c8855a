"""Queries that score instruction record predictions. Each ``*_SQL`` constant is a DuckDB equivalent, used in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sqlassay.jobs import evaluation
from sqlassay.operators import score_reports, scoring
from sqlassay.operators.failure_notes import rank_notes_by_category
from sqlassay.operators.generation import (
    load_correcting_generator,
    load_template_generator,
)
from sqlassay.operators.quantiles import approximate_percentiles
from sqlassay.operators.records import HELD_OUT_SPLITS, filter_valid_records
from sqlassay.plans.training import VALID_EXAMPLES
from sqlassay.sources.tables import read_table
from sqlassay.sources.workspace import new_scratch_path


def generate_with_plugin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write a prediction for each valid record, using the template generator as the plugin."""
    output_dir = new_scratch_path(spark, "predictions")
    records = _read_records(spark, data_dir)
    return evaluation.generate_predictions(
        records, load_template_generator, "template", output_dir
    ).rows


GENERATE_IN_BATCHES_SQL = f"""
WITH {VALID_EXAMPLES}
SELECT example_id, 'correcting' AS variant_name,
       replace(input_text, 'FORM', 'FROM') || chr(10) || '### Instruction:' AS actual
FROM examples JOIN instruction_records USING (example_id)
"""


def generate_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write predictions using a stub generator that processes a batch of records per call."""
    records = _read_records(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    return evaluation.generate_predictions(
        records, load_correcting_generator, "correcting", output_dir
    ).rows


PAIR_BASE_AND_ADAPTER_SQL = """
WITH latest AS (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY example_id, variant_name ORDER BY prediction_id DESC) = 1
)
SELECT example_id, r.output_text AS expected, b.actual AS base_actual, a.actual AS adapter_actual,
       CASE WHEN r.example_id IS NULL THEN 'orphan'
            WHEN b.example_id IS NOT NULL AND a.example_id IS NOT NULL THEN 'paired'
            WHEN b.example_id IS NOT NULL THEN 'base_only'
            WHEN a.example_id IS NOT NULL THEN 'adapter_only'
            ELSE 'neither' END AS pairing
FROM instruction_records r
FULL JOIN (SELECT * FROM latest WHERE variant_name = 'base') b USING (example_id)
FULL JOIN (SELECT * FROM latest WHERE variant_name = 'adapter') a USING (example_id)
"""


def pair_base_and_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record's gold text to its latest base and adapter predictions, keeping and labeling unmatched rows."""
    return scoring.pair_texts(
        _read_records(spark, data_dir), _read_predictions(spark, data_dir)
    )


PAIR_BUCKETED_ANSWERS_SQL = PAIR_BASE_AND_ADAPTER_SQL


def pair_bucketed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records and predictions to a new data directory with identical bucketing, then join the bucketed tables."""
    bucketed_dir = new_scratch_path(spark, "bucketed")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    evaluation.bucket_for_scoring(
        _read_records(spark, data_dir),
        _read_predictions(spark, data_dir),
        bucketed_dir,
        num_buckets,
    )
    return pair_base_and_adapter(spark, bucketed_dir)


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both variants' four text metrics for each valid record, and write them with the scored texts."""
    output_dir = new_scratch_path(spark, "scores")
    run = evaluation.score_all(
        _read_records(spark, data_dir), _read_predictions(spark, data_dir), output_dir
    )
    return run.rows.select("example_id", "variant_name", *scoring.METRICS)


def evaluate_base_and_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both variants' metric rates on the test split, and write a report that includes each example's texts."""
    output_dir = new_scratch_path(spark, "evaluation")
    return evaluation.evaluate(
        _read_records(spark, data_dir), _read_predictions(spark, data_dir), output_dir
    ).rows


def evaluate_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two stub generators on the test split, write a report, and return their predictions and metrics."""
    generator_loaders = load_template_generator, load_correcting_generator
    run = evaluation.evaluate_generators(
        spark,
        _read_records(spark, data_dir),
        *generator_loaders,
        new_scratch_path(spark, "report"),
    )
    return run.table("results").select(
        "example_id", "variant_name", "actual", *scoring.METRICS
    )


def base_vs_adapter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both variants' rates per split and metric, including the adapter's improvements and regressions."""
    return score_reports.compare_variant_metrics(
        _compute_scores(spark, data_dir), "split_name"
    )


def adapter_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adapter's gain per metric on the test split, with a 95% paired bootstrap confidence interval."""
    metrics = ("exact_match", "sql_syntax_valid", "sql_safe")
    return score_reports.bootstrap_gain_intervals(
        _compute_scores(spark, data_dir, "test"), metrics
    )


def transfer_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in exact match rate from the train split to the test split, per source dataset."""
    return score_reports.compute_train_test_gap(
        _compute_scores(spark, data_dir, "train", "test"), "origin"
    )


def match_rate_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test exact match rate, grouped by whether the schema and gold answer appear in the training data."""
    training_records = filter_valid_records(_read_records(spark, data_dir), "train")
    return score_reports.exact_match_by_overlap(
        _compute_scores(spark, data_dir, "test"), training_records
    )


def match_rate_by_schema_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out exact match rate by shared-table hop count from the record's schema to a training schema."""
    scores = _compute_scores(spark, data_dir, *HELD_OUT_SPLITS)
    return score_reports.exact_match_by_distance(
        scores, filter_valid_records(_read_records(spark, data_dir))
    )


def top_hallucinated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently hallucinated identifiers per variant and identifier kind."""
    return score_reports.find_hallucinated_names(_compute_scores(spark, data_dir))


def approx_answer_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of gold answers and each variant's predictions, per source dataset."""
    return score_reports.estimate_answer_diversity(
        _compute_scores(spark, data_dir), "origin"
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail generation latency per variant, after deduplicating model calls."""
    distinct_calls = (
        _read_predictions(spark, data_dir)
        .select("prediction_id", "variant_name", "latency_ms")
        .distinct()
    )
    return approximate_percentiles(
        distinct_calls, "variant_name", "latency_ms", "measured"
    )


SUMMARIZE_FAILURES_SQL = """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY failure_id) AS position, failure_id, message,
       count(*) OVER (PARTITION BY category) AS category_size
FROM (
    SELECT failure_id, coalesce(category, 'unknown') AS category, coalesce(message, 'unknown failure') AS message
    FROM failure_notes
)
"""


def summarize_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the failure messages within each category in insertion order."""
    return rank_notes_by_category(read_table(spark, data_dir, "failure_notes"))


def classify_failure_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each note's category with a classifier trained on other notes, and save the model and its accuracy."""
    notes = read_table(spark, data_dir, "failure_notes")
    return evaluation.train_note_classifier(
        notes, new_scratch_path(spark, "note-classifier")
    ).rows


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruction_records")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _compute_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return scoring.score_records(
        _read_records(spark, data_dir), _read_predictions(spark, data_dir), *splits
    )
