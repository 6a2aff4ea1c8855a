"""Tests for batch generators and their lifecycle on workers. All records and model outputs are synthetic."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sqlassay.jobs.serving import serve_with_generator
from sqlassay.operators.generation import (
    BatchGenerator,
    CachedGeneratorLoader,
    with_generated_text,
)
from tests.helpers import assert_same_rows, table


def records(spark, num_records, tasks=1):
    """Return records with input lengths from 1 to ``num_records``, not sorted by length."""
    input_col = F.repeat(
        F.lit("x"), (F.col("id") * 37 % num_records + 1).cast("int")
    ).alias("input_text")
    constant_cols = F.lit("Do.").alias("instruction"), F.lit(None).cast("string").alias(
        "schema_text"
    )
    return spark.range(num_records, numPartitions=tasks).select(
        "id", input_col, *constant_cols
    )


def create_task_log(log_dir):
    """Return two functions: one to log a value from a Spark task and one to read all logged values."""

    def write_log(value):
        (log_dir / uuid.uuid4().hex).write_text(str(value))

    return write_log, lambda: [path.read_text() for path in log_dir.iterdir()]


def test_records_are_batched_by_input_length(spark, tmp_path):
    write_log, read_log = create_task_log(tmp_path)

    def generate(batch):
        write_log([len(record["input"]) for record in batch])
        return [record["input"].upper() for record in batch]

    rows = with_generated_text(
        records(spark, 100), lambda: BatchGenerator(generate, 32)
    ).collect()
    assert [(row.id, row.actual) for row in rows] == [
        (i, "X" * (i * 37 % 100 + 1)) for i in range(100)
    ]
    assert sorted(read_log()) == [
        str([*range(start, min(start + 32, 101))]) for start in (1, 33, 65, 97)
    ]


def test_bad_record_does_not_fail_rest_of_batch(spark, tmp_path):
    write_log, read_log = create_task_log(tmp_path)

    def generate(batch):
        write_log(len(batch))
        lengths = [len(record["input"]) for record in batch]
        if 7 in lengths:
            raise RuntimeError("The model crashed.")
        return [
            length if length == 40 else "fine" for length in lengths if length != 70
        ]

    rows = with_generated_text(
        records(spark, 100), lambda: BatchGenerator(generate), survive_crashes=True
    ).collect()
    assert sorted(len(row.input_text) for row in rows if row.actual != "fine") == [
        7,
        40,
        70,
    ]
    assert len(read_log()) == 4 + 2 * 10


def test_batch_with_too_few_outputs_raises(spark):
    with pytest.raises(PythonException, match="1 texts for 5 records"):
        with_generated_text(
            records(spark, 5), lambda: BatchGenerator(lambda batch: ["one"])
        ).collect()
    with pytest.raises(ValueError):
        BatchGenerator(list, 0)


def test_generator_is_loaded_lazily_once_per_worker(spark, tmp_path):
    write_log, read_log = create_task_log(tmp_path)

    def load_generator():
        write_log(os.getpid())
        return lambda record: "fine"

    cached_loader = CachedGeneratorLoader(load_generator)
    partitioned_df = records(spark, 200, tasks=100)
    assert {
        row.actual
        for row in with_generated_text(
            partitioned_df, cached_loader, wanted=F.col("id") < 0
        ).collect()
    } == {None}
    assert not read_log()
    for _ in range(2):
        assert {
            row.actual
            for row in with_generated_text(partitioned_df, cached_loader).collect()
        } == {"fine"}
    assert set(Counter(read_log()).values()) == {1} and len(read_log()) < 100
    assert {
        row.actual
        for row in with_generated_text(
            partitioned_df, lambda: lambda record: "new"
        ).collect()
    } == {"new"}


def test_requests_and_repair_attempts_are_served_in_batches(spark, tmp_path):
    def generate(batch):
        if any(record["input"] == "crash" for record in batch):
            raise RuntimeError("The model crashed.")
        return [
            f"SELECT {'id' if 'failed' in record['input'] else record['input']} FROM ships"
            for record in batch
        ]

    prompts = ["id", "keel", "crash"] * 20
    requests_df = table(
        spark,
        "sql_requests",
        [(i, None, prompt, " ships(id) ", None) for i, prompt in enumerate(prompts)],
    )
    responses_df = serve_with_generator(
        requests_df, lambda: BatchGenerator(generate), tmp_path
    ).rows
    expected_by_prompt = {"id": (200, 1), "keel": (200, 2), "crash": (500, 1)}
    expected = [(i, *expected_by_prompt[prompt]) for i, prompt in enumerate(prompts)]
    assert_same_rows(
        responses_df.select("request_id", "status", "attempts_used"), expected
    )
