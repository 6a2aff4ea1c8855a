"""Tests for model held-out quality, label leakage, reproducibility and reuse after saving. All notes are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlassay.jobs import benchmark, evaluation
from sqlassay.models import failure_guard, note_classifier
from sqlassay.operators import benchmark_reports, results
from sqlassay.plans.benchmark import learned_failure_guard
from sqlassay.plans.evaluation import classify_failure_notes
from sqlassay.sources import files
from sqlassay.sources.tables import read_table
from tests.brute_force import text
from tests.brute_force.benchmark import execution_match
from tests.brute_force.evaluation import rate
from tests.helpers import assert_same_rows, load, table


def tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, name) for name in names]


def test_failure_guard_scores_every_evaluated_prediction(spark, odd_dir):
    rows = learned_failure_guard(spark, odd_dir).collect()
    expected = [
        (*row[:2], not row[3])
        for row in execution_match(odd_dir)
        if row[2] != "gold_failed"
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.failure_score <= 1 for row in rows)


def test_failure_guard_ranks_failures_first_without_label_leakage(
    spark, medium_dir, tmp_path
):
    questions_df, predictions_df, db_columns_df = tables(
        spark, medium_dir, "bench_questions", "bench_predictions", "db_columns"
    )
    outcomes_df = results.compute_execution_outcomes(
        *tables(spark, medium_dir, "bench_questions", "query_runs", "result_rows")
    )
    evaluated_df = benchmark_reports.evaluate_predictions(
        questions_df, predictions_df, outcomes_df
    )
    run = benchmark.train_failure_guard(evaluated_df, db_columns_df, tmp_path)
    rows = run.rows.collect()
    assert sorted(rows) == sorted(learned_failure_guard(spark, medium_dir).collect())

    failed_scores, correct_scores = (
        [row.failure_score for row in rows if row.failed == label]
        for label in (True, False)
    )
    auc = rate(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_scores
        for neg in correct_scores
    )
    assert auc >= 0.75 and run.report["held_out_auc"] == pytest.approx(auc, abs=1e-3)

    is_target_question = F.col("question_id") == rows[0].question_id
    flipped_df = failure_guard.train(
        run.table("signals").withColumn("failed", F.col("failed") != is_target_question)
    ).held_out
    assert_same_rows(
        *(
            df.filter(is_target_question).select("failure_score").collect()
            for df in (flipped_df, run.rows)
        )
    )

    weights = files.read_json(spark, run.path(benchmark.MODEL_FILE))
    grounded_df = benchmark_reports.with_grounding(
        evaluated_df, db_columns_df, "question", "evidence"
    )
    mean_scores = dict(
        failure_guard.with_failure_score(grounded_df, weights)
        .groupBy("verdict")
        .avg("failure_score")
        .collect()
    )
    assert mean_scores["unknown_column"] > 0.8 > mean_scores["ok"]


def test_note_classifier_covers_every_non_blank_note(spark, odd_dir):
    def normalize_category(category):
        normalized = (category or "").strip().lower()
        return None if normalized in ("", "unknown") else normalized

    rows = classify_failure_notes(spark, odd_dir).collect()
    expected = {
        note.failure_id: normalize_category(note.category)
        for note in load(odd_dir, "failure_notes")
        if not text.blank(note.message)
    }
    assert_same_rows([row[:2] for row in rows], expected.items())
    assert {row.suggested_category for row in rows} <= set(expected.values()) - {None}


def test_note_classifier_is_accurate_and_deterministic(spark, medium_dir, tmp_path):
    run = evaluation.train_note_classifier(
        read_table(spark, medium_dir, "failure_notes").repartition(3), tmp_path
    )
    rows = run.rows.collect()
    accuracy = rate(
        row.known_category == row.suggested_category
        for row in rows
        if row.known_category
    )
    assert accuracy >= 0.75 and run.report["held_out_accuracy"] == pytest.approx(
        accuracy
    )
    assert_same_rows(classify_failure_notes(spark, medium_dir), rows)


def test_note_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    def train_and_predict(*notes):
        run = evaluation.train_note_classifier(
            table(spark, "failure_notes", notes), tmp_path
        )
        return run, [
            row.suggested_category for row in run.rows.orderBy("failure_id").collect()
        ]

    assert train_and_predict((1, "slow", "timed out"), (2, None, "timed out"))[1] == [
        None,
        "slow",
    ]
    run, suggested_categories = train_and_predict(
        (1, "slow", "timed out"), (2, "typo", "misspelt word")
    )
    assert suggested_categories == ["typo", "slow"]

    new_notes_df = note_classifier.clean_notes(
        table(spark, "failure_notes", [(3, None, "It timed OUT again")])
    )
    assert note_classifier.suggest_categories(
        new_notes_df, run.table("model")
    ).collect() == [(3, None, "slow")]
