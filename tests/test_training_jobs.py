"""Tests for training configuration, encoding and batching. All records are synthetic."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import ByteLevelBPETokenizer, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from tokenizers.processors import TemplateProcessing

from sqlassay.config import TrainingConfig, read_training_config
from sqlassay.errors import DataError
from sqlassay.jobs import training
from sqlassay.operators import encoding
from sqlassay.operators.splitting import shuffle_and_split
from sqlassay.sources import json_files
from sqlassay.sources.outputs import Run, get_latest_published_run
from sqlassay.sources.tables import read_table
from tests.brute_force import corpus as slow
from tests.helpers import assert_same_rows, table
from tests.test_corpus_jobs import make_record_line, source


def records(spark, *rows):
    full_rows = [
        (i, None, split, "Do.", request, "t(a)", "SELECT a")
        for i, (split, request) in enumerate(rows)
    ]
    return table(spark, "instruction_records", full_rows)


def build_subword_tokenizer():
    merges = [("S", "E"), ("L", "E"), ("SE", "LE"), ("C", "T"), ("t", "h"), ("th", "e")]
    tokens = ["<s>", "</s>", *sorted(ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = ByteLevelBPETokenizer(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    tokenizer.post_processor = TemplateProcessing("<s> $A", special_tokens=[("<s>", 0)])
    return Tokenizer.from_str(tokenizer.to_str())


@pytest.mark.parametrize(
    "setting",
    [
        {"batch_size": 0},
        {"gradient_accumulation_steps": 0},
        {"epochs": 0},
        {"warmup_ratio": 1.1},
        {"max_seq_length": 2},
    ],
)
def test_training_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        TrainingConfig(**setting)


def test_dry_run_uses_config_file(spark, tmp_path):
    config_yaml = "train_file: data/a.jsonl\nbatch_size: 1\ngradient_accumulation_steps: 2\nepochs: 20\n"
    (tmp_path / "run.yaml").write_text(
        config_yaml + "warmup_ratio: 0.07\nprecision: bf16\n"
    )
    lines = [("d", "a.jsonl", i, make_record_line(input=i)) for i in range(9)] + [
        ("d", "val.jsonl", 1, make_record_line())
    ]
    plan_df = training.plan_training(
        table(spark, "record_lines", lines), read_training_config(tmp_path / "run.yaml")
    )
    assert plan_df.collect() == [("d", "ok", "ok", True, 9, 1, 100, 7)]


@pytest.mark.parametrize(("max_length", "batch_size"), [(3, 1), (40, 5)])
def test_batches_match_reference_for_custom_max_length_and_batch_size(
    spark, small_dir, max_length, batch_size
):
    _, encoded_df = training.encode_training_splits(
        read_table(spark, small_dir, "instruction_records"), max_length
    )
    expected = slow.pad_examples(
        slow.encode(slow.load_valid_records(small_dir), max_length), batch_size
    )
    assert_same_rows(encoding.pad_batches(encoded_df, batch_size), expected)


def test_batches_use_pretrained_tokenizer_ids(spark, odd_dir, tmp_path):
    tokenizer = build_subword_tokenizer()
    config = TrainingConfig(max_seq_length=220, batch_size=3)
    run = training.batch_for_model(
        read_table(spark, odd_dir, "instruction_records"),
        tokenizer,
        "</s>",
        tmp_path,
        config,
    )
    rows_by_id = {row.example_id: row for row in run.rows.collect()}
    expected = slow.load_valid_records(odd_dir, "train", "validation")
    assert len(rows_by_id) == len(expected)
    for record in expected:
        row = rows_by_id[record.example_id]
        prompt_ids = tokenizer.encode(slow.prompt(*slow.fields(record)[:3])).ids[:218]
        answer_ids = [
            *tokenizer.encode(record.output_text).ids[1 : 220 - len(prompt_ids)],
            1,
        ]
        assert row.input_ids == prompt_ids + answer_ids + [1] * row.pad_count
        assert (
            row.labels == [-100] * len(prompt_ids) + answer_ids + [-100] * row.pad_count
        )


def test_saved_examples_decode_with_saved_vocabulary(spark, tmp_path):
    long_token = "é" * 200
    run = training.encode_records(
        records(spark, ("train", f"a\xa0{long_token}"), ("train", " "), ("test", "b")),
        tmp_path,
    )
    tokens_by_id = {
        row.token_id: row.token for row in run.table("vocabulary").collect()
    }
    (example,) = run.table("examples").collect()
    expected = (slow.prompt("Do.", f"a {long_token}", "t(a)") + "SELECT a").split()
    assert [tokens_by_id[token_id] for token_id in example.input_ids[1:-1]] == expected
    assert run.table("invalid").select("example_id", "reason").collect() == [
        (1, "empty_field")
    ]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("train", "a"), ("validation", None)], "Record 1 is invalid: empty_field"),
        (
            [("train", "a"), ("validation", "a"), ("train", "a")],
            "Record 2 repeats record 0",
        ),
        ([("train", "a"), ("test", "b")], "validation split has no records"),
    ],
)
def test_strict_encoding_fails_before_writing(spark, tmp_path, rows, complaint):
    with pytest.raises(DataError, match=complaint):
        training.encode_records(records(spark, *rows), tmp_path, strict=True)
    assert list(tmp_path.iterdir()) == []


def test_invalid_max_length_and_batch_size_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="maximum length"):
        training.encode_records(records(spark), tmp_path, max_length=2)
    with pytest.raises(ValueError, match="batch size"):
        encoding.pad_batches(records(spark), 0)


def test_training_set_is_deterministic_across_partition_counts(spark, tmp_path):
    first_run, second_run = (
        training.build_training_set(
            source(spark, 25).repartition(num_partitions), tmp_path
        )
        for num_partitions in (1, 5)
    )
    assert (
        first_run.report
        == second_run.report
        == get_latest_published_run(spark, tmp_path).report
    )
    assert_same_rows(second_run.table("batches"), first_run.table("batches").collect())
    written_token_count = sum(
        len(row.input_ids)
        for row in second_run.table("batches").filter("split_name = 'train'").collect()
    )
    assert (
        written_token_count
        == second_run.report["train"]["input_tokens"]
        + second_run.report["train"]["pad_tokens"]
    )


def test_encoding_task_count_scales_with_token_count(spark, tmp_path, monkeypatch):
    original_encode = encoding.encode
    task_counts = []
    token_counts = []

    def spy_encode(examples, vocabulary, max_length):
        encoded_df = original_encode(examples, vocabulary, max_length)
        task_counts.append(encoded_df.rdd.getNumPartitions())
        token_counts.append(
            sum(entry.occurrences for entry in vocabulary.entries.collect())
        )
        return encoded_df

    monkeypatch.setattr(encoding, "encode", spy_encode)
    monkeypatch.setattr(encoding, "TOKENS_PER_TASK", 40, raising=False)
    for num_rows in (25, 50):
        training.build_training_set(source(spark, num_rows), tmp_path)
    assert task_counts == [
        max(spark.sparkContext.defaultParallelism, math.ceil(count / 40))
        for count in token_counts
    ]


@pytest.mark.parametrize("broadcast_tokens", [encoding.BROADCAST_TOKENS, 20])
def test_writing_batches_partitioned_by_split_needs_no_extra_sort(
    spark, tmp_path, monkeypatch, capsys, broadcast_tokens
):
    original_write_table = Run.write_table
    sort_counts = []

    def spy_write_table(run, name, df, *partition_by):
        if name == "batches":
            assert not df.schema["split_name"].nullable
            for variant_df in (df, df.sortWithinPartitions("split_name")):
                variant_df.explain()
                sort_counts.append(
                    len(re.findall(r"\bSort \[", capsys.readouterr().out))
                )
        return original_write_table(run, name, df, *partition_by)

    monkeypatch.setattr(Run, "write_table", spy_write_table)
    monkeypatch.setattr(encoding, "BROADCAST_TOKENS", broadcast_tokens)
    training.build_training_set(source(spark, 25), tmp_path)
    assert sort_counts[0] == sort_counts[1] > 0


@pytest.mark.parametrize("broadcast_tokens", [encoding.BROADCAST_TOKENS, 20])
def test_training_set_matches_stepwise_pipeline_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(encoding, "BROADCAST_TOKENS", broadcast_tokens)
    source_df = source(spark, 25)
    reworded_df = source_df.withColumn(
        "question", F.concat("question", F.lit(" again"))
    )
    dirty_df = source_df.union(source_df).union(
        source_df.withColumn("answer", F.lit(None).cast("string"))
    )
    dirty_df = dirty_df.union(
        reworded_df.orderBy("source_id")
        .limit(1)
        .withColumn("source_id", F.lit(None).cast("long"))
    )
    config = TrainingConfig()
    splits_df = shuffle_and_split(dirty_df, config.seed).records.withColumnRenamed(
        "position", "example_id"
    )
    _, encoded_df = training.encode_training_splits(splits_df, config.max_seq_length)
    expected_df = encoding.pad_batches(encoded_df, config.batch_size)
    batches_df = training.build_training_set(dirty_df, tmp_path, config).table(
        "batches"
    )
    assert_same_rows(batches_df.select(expected_df.columns), expected_df.collect())


def test_splits_failing_post_write_validation_are_not_published(
    spark, tmp_path, monkeypatch
):
    original_write_splits = json_files.write_splits
    monkeypatch.setattr(
        json_files,
        "write_splits",
        lambda df, *args: original_write_splits(df.filter("position > 1"), *args),
    )
    with pytest.raises(DataError, match="train split should hold 8"):
        training.build_training_set(source(spark, 10), tmp_path)
    assert get_latest_published_run(spark, tmp_path) is None
