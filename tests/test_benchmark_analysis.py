"""Tests that reports built from the shared table of assessed predictions match their reference implementations."""

from __future__ import annotations

from sqlassay.jobs.benchmark import analyse_saved_runs
from sqlassay.operators import benchmark_reports
from sqlassay.operators.results import compute_execution_outcomes
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import read_table
from tests.brute_force import benchmark as slow
from tests.helpers import assert_same_rows, table


def test_reports_match_reference_and_read_only_assessed_table(spark, odd_dir, tmp_path):
    table_names = (
        "bench_questions",
        "bench_predictions",
        "db_columns",
        "query_runs",
        "result_rows",
    )
    questions_df, predictions_df, catalog_df, *saved_dfs = (
        read_table(spark, odd_dir, name) for name in table_names
    )
    evaluated_df = benchmark_reports.evaluate_predictions(
        questions_df,
        predictions_df,
        compute_execution_outcomes(questions_df, *saved_dfs),
    )
    run = analyse_saved_runs(evaluated_df, catalog_df, tmp_path)

    reference_impls = {
        "guard_audit": slow.schema_guard_audit,
        "guarded_answers": slow.guarded_benchmark_accuracy,
        "categories": slow.error_taxonomy,
        "databases": slow.accuracy_by_database,
    }
    for name, reference_impl in reference_impls.items():
        assert_same_rows(
            run.table(name).drop("served_sql", "outcome"), reference_impl(odd_dir)
        )
    assessed_df = run.table("assessed")
    assert set(
        benchmark_reports.guard_audit(assessed_df, catalog_df).inputFiles()
    ) == set(assessed_df.inputFiles())


def test_each_outcome_joins_to_all_questions_with_matching_id(spark):
    questions_df = table(
        spark,
        "bench_questions",
        [(key, None, None, None, None) for key in (1, 2, 2, 3, None)],
    )
    # Synthetic predictions.
    predictions_df = table(
        spark,
        "bench_predictions",
        [(1, "base", "SELECT 1"), (2, "adapter", None), (3, "base", "")],
    )
    outcome_rows = [
        (1, "base", "a"),
        (1, "adapter", None),
        (1, None, "b"),
        (2, "adapter", "c"),
        (2, "adapter", "c"),
    ]
    schema = "question_id bigint, variant_name string, outcome string, db_id string"
    outcomes_df = create_small_df(
        spark,
        [
            (*row, None)
            for row in (*outcome_rows, (4, "base", "d"), (None, "base", "e"))
        ],
        schema,
    )
    evaluated_df = benchmark_reports.evaluate_predictions(
        questions_df, predictions_df, outcomes_df
    )
    assert_same_rows(
        evaluated_df.select("question_id", "variant_name", "candidate", "outcome"),
        [
            (1, "base", "SELECT 1", "a"),
            (1, "adapter", "", None),
            *[(2, "adapter", "", "c")] * 4,
        ],
    )
