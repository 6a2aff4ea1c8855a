"""Tests for text generation, evaluation reports and approximate statistics. All model output is synthetic."""

from __future__ import annotations

import math
import statistics

import pytest

from sqlassay.errors import DataError
from sqlassay.jobs import evaluation
from sqlassay.operators.generation import with_generated_text
from sqlassay.operators.scoring import pair_texts
from sqlassay.plans import evaluation as plans
from sqlassay.plans.training import token_length_quantiles
from sqlassay.sources.outputs import get_latest_published_run
from tests.brute_force import evaluation as slow
from tests.brute_force import text
from tests.brute_force.corpus import fields, group_by_key, prompt, load_valid_records
from tests.helpers import assert_same_rows, table
from tests.test_corpus_jobs import make_record_line


def create_gold_df(spark, *outputs):
    return table(
        spark,
        "instruction_records",
        [
            (record_id, None, "test", "Do.", "x", "t(a)", output)
            for record_id, output in enumerate(outputs, 1)
        ],
    )


def predictions(spark, *rows):
    return table(
        spark,
        "predictions",
        [(prediction_id, *row, None, None) for prediction_id, row in enumerate(rows)],
    )


def test_report_includes_variant_summaries_and_example_texts(spark, tmp_path):
    gold_df = create_gold_df(spark, "SELECT a FROM t;", "It counts rows.", None)
    predictions_df = predictions(
        spark,
        (1, "base", "DELETE FROM t"),
        (1, "adapter", "superseded"),
        (1, "adapter", "```sql\nselect  A from T\n```\n### Instruction: more"),
        (2, "base", "it counts ROWS."),
    )
    run = evaluation.evaluate(gold_df, predictions_df, tmp_path)
    assert run.rows.collect() == [
        ("adapter", 2, 0.5, 1, 1.0, 1.0, 1),
        ("base", 2, 0.5, 1, 1.0, 0.0, 0),
    ]
    report = get_latest_published_run(spark, tmp_path).report
    assert (
        report["test_examples"] == 2 and report["base"]["sql_safety_pass_rate"] == 0.0
    )
    assert run.table("examples").filter("example_id = 2").collect() == [
        (2, "It counts rows.", "it counts ROWS.", None)
    ]
    assert run.table("invalid").select("example_id", "reason").collect() == [
        (3, "empty_field")
    ]
    with pytest.raises(DataError, match="Record 3"):
        evaluation.evaluate(gold_df, predictions_df, tmp_path, strict=True)


def test_file_records_join_predictions_on_line_number(spark, tmp_path):
    (tmp_path / "test.jsonl").write_text(
        "\n".join([make_record_line(), "", "[]", make_record_line(output="SELECT 4")])
    )
    predictions_df = predictions(
        spark, (1, "base", "SELECT 1"), (4, "base", "SELECT 4")
    )
    run = evaluation.evaluate_files(
        spark, tmp_path / "test.jsonl", predictions_df, tmp_path / "report"
    )
    assert [run.report[variant]["exact_match_rate"] for variant in slow.VARIANTS] == [
        1.0,
        0.0,
    ]
    assert run.table("invalid").select("line_no", "reason").collect() == [
        (3, "not_object")
    ]
    with pytest.raises(DataError, match="line 3"):
        evaluation.evaluate_files(
            spark,
            tmp_path / "test.jsonl",
            predictions_df,
            tmp_path / "report",
            strict=True,
        )


def test_strict_pairing_rejects_unmatched_examples(spark):
    predictions_df = predictions(spark, (1, "base", None), (1, "adapter", "x"))
    assert pair_texts(
        create_gold_df(spark, "x"), predictions_df, strict=True
    ).collect() == [(1, "x", None, "x", "paired")]
    with pytest.raises(DataError, match="Example 2 is not paired: neither"):
        pair_texts(create_gold_df(spark, "x", "y"), predictions_df, strict=True)


def test_generator_is_loaded_once_across_batches(spark):
    def load_generator():
        calls = []
        return (
            lambda record: calls.append(1) or f"{len(calls)} {sorted(record.items())}"
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    generated_df = with_generated_text(
        create_gold_df(session, *"abcdefghij").coalesce(1), load_generator
    ).select("actual")
    expected_items = [("input", "x"), ("instruction", "Do."), ("schema", "t(a)")]
    assert_same_rows(
        generated_df, [(f"{call_no} {expected_items}",) for call_no in range(1, 11)]
    )


def assert_percentiles(result_df, values_by_group):
    rows = result_df.collect()
    assert {row[:2] for row in rows} == {
        (group, percentile) for group in values_by_group for percentile in (50, 90, 99)
    }
    for group, percentile, count, estimate in rows:
        values = values_by_group[group]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count
        )


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    timed_calls = [
        call
        for call in slow.load_distinct_predictions(data_dir)
        if call.latency_ms is not None
    ]
    calls_by_variant = group_by_key(timed_calls, lambda call: call.variant_name)
    latencies = {
        variant: [call.latency_ms for call in calls]
        for variant, calls in calls_by_variant.items()
    }
    assert_percentiles(plans.latency_percentiles(spark, data_dir), latencies)


def test_token_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    lengths = {
        "prompt": [
            len(prompt(*fields(record)[:3]).split())
            for record in load_valid_records(data_dir)
        ],
        "target": [
            len(record.output_text.split()) for record in load_valid_records(data_dir)
        ],
    }
    assert_percentiles(token_length_quantiles(spark, data_dir), lengths)


def test_answer_diversity_approximates_exact_distinct_counts(spark, data_dir):
    groups = group_by_key(
        slow.scores(data_dir), lambda score: (score.origin, score.variant)
    )
    rows = plans.approx_answer_diversity(spark, data_dir).collect()
    assert {row[:2]: row.examples for row in rows} == {
        key: len(scores) for key, scores in groups.items()
    }
    for row in rows:
        pairs = [
            (
                score.output_text,
                slow.get_comparison_text(score.output_text, score.actual),
            )
            for score in groups[row[:2]]
        ]
        for estimate, texts in zip(row[3:], zip(*pairs)):
            exact_count = len(set(map(text.normalised, texts)))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_gain_interval_matches_normal_approximation_and_is_deterministic(
    spark, data_dir
):
    rows = plans.adapter_gain_interval(spark, data_dir).collect()
    assert (
        len(rows) == 3
        and rows == plans.adapter_gain_interval(spark, data_dir).collect()
    )
    for metric, num_examples, gain, low, high in rows:
        values = [
            score.metrics[slow.METRICS.index(metric)]
            for score in slow.scores(data_dir, "test")
        ]
        differences = [
            adapter - base
            for base, adapter in zip(values[::2], values[1::2])
            if base is not None
        ]
        std_error = statistics.pstdev(differences) / math.sqrt(num_examples)
        assert num_examples == len(differences) and gain == pytest.approx(
            statistics.mean(differences)
        )
        assert (low, high) == pytest.approx(
            (gain - 1.96 * std_error, gain + 1.96 * std_error),
            abs=0.5 * std_error + 1 / num_examples,
        )
