"""Tests for the jobs that split, read and validate corpora, and for their output. All records are synthetic."""

from __future__ import annotations

import json

import pytest

from sqlassay.errors import DataError
from sqlassay.operators.splitting import (
    balanced_sample,
    split_by_ratio,
    shuffle_and_split,
)
from sqlassay.plans.sql_checks import bad_schemas
from sqlassay.sources import json_files
from sqlassay.sources.tables import read_table
from tests.brute_force import names, text
from tests.helpers import assert_same_rows, load, table


def source(spark, count):
    return table(
        spark,
        "source_rows",
        [(i, f" Größe {i}? ", "t(a)", f"SELECT {i} FROM t") for i in range(count)],
    )


def records(spark, count):
    return table(
        spark,
        "instruction_records",
        [(i * 3, None, None, "Do.", f"{i}", None, "x") for i in range(count)],
    )


def make_record_line(**overrides):
    return json.dumps(
        {
            "instruction": "Write SQL.",
            "input": "Count.",
            "schema": "t(a)",
            "output": "SELECT 1",
            **overrides,
        }
    )


def test_cap_takes_prefix_and_seed_changes_order(spark):
    def get_shuffled_ids(**kwargs):
        return [
            row.source_id
            for row in shuffle_and_split(source(spark, 40), **kwargs).records.collect()
        ]

    assert (
        get_shuffled_ids(cap=10)
        == get_shuffled_ids()[:10]
        != get_shuffled_ids(seed=7, cap=10)
    )


@pytest.mark.parametrize("cap", [5, 50])
def test_cap_keeps_rare_examples_among_many_duplicates(spark, cap):
    duplicates_df = table(
        spark,
        "source_rows",
        [(i, "Same?", "t(a)", "SELECT a FROM t") for i in range(100, 3000)],
    )
    capped_df, full_df = (
        shuffle_and_split(source(spark, 30).union(duplicates_df), cap=size).records
        for size in (cap, None)
    )
    assert (
        capped_df.select("source_id", "position").collect()
        == full_df.select("source_id", "position").collect()[:cap]
    )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(0, [0, 0, 0]), (1, [0, 0, 1]), (28, [19, 4, 5]), (90, [62, 13, 15])],
)
def test_ratio_split_sizes(spark, count, sizes):
    assert list(split_by_ratio(records(spark, count)).sizes.values()) == sizes


@pytest.mark.parametrize(
    "ratios", [(0.7, 0.2, 0.2), (1.2, -0.1, -0.1), (0.5, 0.5), (float("nan"), 0.5, 0.5)]
)
def test_rejects_invalid_ratios(spark, ratios):
    with pytest.raises(ValueError, match="ratios"):
        split_by_ratio(records(spark, 5), ratios)


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    dataset_dir = tmp_path / "set a+b é"
    dataset_dir.mkdir()
    lines = [
        "" if i % 7 == 0 else make_record_line(input=f"Größe {i}") for i in range(300)
    ]
    (dataset_dir / "train.jsonl").write_bytes("\r\n".join(lines).encode())
    (dataset_dir / "val.jsonl").touch()
    (dataset_dir / "notes.txt").write_text("not data")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    expected = [
        (str(dataset_dir), "train.jsonl", line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        json_files.read_lines(session, tmp_path),
        [*expected, (str(dataset_dir), "val.jsonl", None, None)],
    )


def test_balanced_sample_is_round_robin_and_skips_exhausted_databases(spark):
    databases = ["a"] * 20 + ["b"] * 20 + ["c"] + [None] * 5
    questions_df = table(
        spark,
        "bench_questions",
        [(i, db_id, None, None, None) for i, db_id in enumerate(databases)],
    )
    assert [row.db_id for row in balanced_sample(questions_df, 8).collect()] == list(
        "abcababa"
    )
    assert [
        row.db_id
        for row in balanced_sample(questions_df, 3, databases=["c", "b"]).collect()
    ] == list("bcb")
    with pytest.raises(DataError):
        balanced_sample(questions_df, databases=["z"])
    with pytest.raises(ValueError, match="size"):
        balanced_sample(questions_df, 0)
