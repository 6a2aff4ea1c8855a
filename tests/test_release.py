"""Tests for releasing a clean corpus and reporting guarded accuracy."""

from __future__ import annotations

from sqlassay.jobs import benchmark
from sqlassay.sources.json_files import SPLIT_FOLDERS, SPLITS_FOLDER
from sqlassay.sources.tables import read_table
from tests.brute_force import benchmark as slow_benchmark
from tests.helpers import assert_same_rows, load, table


def test_guarded_accuracy_accepts_custom_variant_names(spark, small_dir, tmp_path):
    table_names = (
        "bench_questions",
        "bench_predictions",
        "db_columns",
        "query_runs",
        "result_rows",
    )
    variant_mapping = {"base": "draft", "adapter": "mended"}
    input_dfs = [read_table(spark, small_dir, name) for name in table_names]
    input_dfs = [
        df.replace(
            variant_mapping, subset=list({"side", "variant_name"} & {*df.columns})
        )
        for df in input_dfs
    ]
    run = benchmark.report_guarded_accuracy(
        *input_dfs, tmp_path, first="draft", repair="mended"
    )
    expected = list(
        slow_benchmark.guarded_benchmark_accuracy(small_dir, *variant_mapping)
    )
    assert_same_rows(run.rows.drop("served_sql", "outcome"), expected)
    assert run.report["repairs_triggered"] == sum(
        row[1] is not None for row in expected
    )
    assert run.report["guarded_accuracy"] == sum(row[5] for row in expected) / len(
        expected
    )
    for row in run.table("answers").collect():
        assert (row.served_sql is None, row.outcome == "correct") == (
            row.served == "none",
            row.guarded_correct,
        )
