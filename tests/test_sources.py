"""Tests for parallel reads of large CSV and JSON files, and for bucketed tables. All file contents are synthetic."""

from __future__ import annotations

import csv
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from sqlassay.errors import DataError
from sqlassay.operators import scoring
from sqlassay.plans import evaluation
from sqlassay.sources import quoted_files
from sqlassay.sources.buckets import read_bucketed, write_bucketed
from sqlassay.sources.json_files import read_questions
from sqlassay.sources.tables import (
    SCHEMAS,
    read_files,
    read_table,
    stream_files,
    table_path,
)
from tests.helpers import assert_same_rows

SPECIAL_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    '"\n',
    '\n1,"',
    "\\",
    '\\"',
    "{",
    "}",
    '"},{"',
    "[",
    "]",
    "道😀",
    " ",
    "SELECT",
]


def generate_edge_case_rows(num_rows, extra_fragments=()):
    """Return rows of an ID and three text fields. One field spans several chunks and has lines resembling records."""
    rng = random.Random(8)
    texts = [
        "".join(rng.choices([*SPECIAL_FRAGMENTS, *extra_fragments], k=rng.randrange(9)))
        or None
        for _ in range(3 * num_rows)
    ]
    texts[40] = '7,"a",b,c}\n' * 2000
    return [(i, *texts[3 * i : 3 * i + 3]) for i in range(num_rows)]


def write_csv(path, header, rows, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


@pytest.fixture
def scan_tasks(spark, monkeypatch):
    """Force small file splits (a few kB) and Arrow batches, and record the number of scan tasks for each input."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "7001",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    task_counts = []
    original_pinned = quoted_files.pinned
    monkeypatch.setattr(
        quoted_files,
        "pinned",
        lambda df: task_counts.append(df.rdd.getNumPartitions()) or original_pinned(df),
    )
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield task_counts
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_csv_file_is_read_in_parallel(spark, tmp_path, scan_tasks, line_end):
    rows = generate_edge_case_rows(2000, [line_end])
    path = tmp_path / "source.csv"
    write_csv(path, ["source_id", "question", "context", "answer"], rows, line_end)
    assert_same_rows(read_files(spark, path, "source_rows", "csv"), rows)
    assert scan_tasks[0] > 10


def test_nonstandard_csv_matches_builtin_spark_reader(spark, tmp_path):
    path = tmp_path / "source.csv"
    lines = (
        '1,a 5" nail,"x\ny",z',
        "",
        'no number,,"",',
        "3,short",
        '4,a,b,"no line end"',
    )
    path.write_text("\n".join(["source_id,question,context,answer", *lines]))
    expected_df = spark.read.csv(
        str(path), SCHEMAS["source_rows"], header=True, multiLine=True, escape='"'
    )
    assert_same_rows(
        read_files(spark, path, "source_rows", "csv"), expected_df.collect()
    )


def test_csv_columns_are_resolved_by_header_in_every_file(spark, tmp_path):
    for part in "ab":
        write_csv(
            tmp_path / f"{part}.csv",
            ["Answer", "more", "question"],
            [(part, "?", "Why?")],
        )
    (tmp_path / "empty.csv").touch()
    assert_same_rows(
        read_files(spark, tmp_path, "source_rows", "csv"),
        [(None, "Why?", None, part) for part in "ab"],
    )
    assert (
        read_files(spark, tmp_path / "empty.csv", "source_rows", "csv").collect() == []
    )


@pytest.mark.parametrize(
    "contents",
    [['question\n"cut off\n'], ["question\na\n", "answer\nb\n"], ["1,no header\n"]],
)
def test_malformed_csv_files_are_rejected(spark, tmp_path, contents):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_text(content)
    with pytest.raises(DataError):
        read_files(spark, tmp_path, "source_rows", "csv")


@pytest.mark.parametrize("indent", [None, 2], ids=["one line", "many lines"])
def test_single_json_array_is_read_in_parallel(spark, tmp_path, scan_tasks, indent):
    rows = [
        (question_id, "db", *texts)
        for question_id, *texts in generate_edge_case_rows(700)
    ]
    keys = "question_id", "db_id", "question", "evidence", "SQL"
    objects = [
        {"more": {"deep": [{"}": "{"}, {}]}, **dict(zip(keys, row))} for row in rows
    ]
    content = json.dumps(objects, indent=indent, ensure_ascii=False)
    (tmp_path / "questions.json").write_text(content + "\n" * bool(indent))
    assert_same_rows(read_questions(spark, tmp_path / "questions.json"), rows)
    assert scan_tasks[0] > 10


@pytest.mark.parametrize(
    "content",
    ['[{"SQL": "a"}', '[{"SQL": "a"}, {"SQL": "b', '[{"SQL": "a"},', '[{"SQL" 1}]'],
)
def test_malformed_json_arrays_are_rejected(spark, tmp_path, content):
    (tmp_path / "questions.json").write_text(content)
    with pytest.raises((DataError, Py4JJavaError)):
        read_questions(spark, tmp_path / "questions.json").collect()


def test_empty_json_array_returns_no_rows(spark, tmp_path):
    (tmp_path / "questions.json").write_text(" [ ]\n")
    assert read_questions(spark, tmp_path / "questions.json").collect() == []


@pytest.mark.parametrize(
    ("buckets", "shuffles"),
    [(8, [2, 1, 0]), (5, [2, 2, 0])],
    ids=["as partitions", "fewer"],
)
def test_scoring_avoids_shuffling_bucketed_gold_records(
    spark, small_dir, tmp_path, capsys, buckets, shuffles
):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    table_names = ("instruction_records", "predictions")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name in table_names:
        run = write_bucketed(
            read_table(spark, small_dir, name),
            table_path(tmp_path, name),
            "example_id",
            buckets,
        )
        spark.sql(f"DROP TABLE {run.report['buckets']['table']}")
    records_df, predictions_df = (
        read_table(session, small_dir, name) for name in table_names
    )
    bucketed_records_df, bucketed_predictions_df = (
        read_table(session, tmp_path, name) for name in table_names
    )

    for join_fn in (scoring.score_records, scoring.pair_texts):
        unbucketed_df, one_bucketed_df, both_bucketed_df = (
            join_fn(records_df, predictions_df),
            join_fn(bucketed_records_df, predictions_df),
            join_fn(bucketed_records_df, bucketed_predictions_df),
        )
        plans = [
            get_physical_plan(df)
            for df in (unbucketed_df, one_bucketed_df, both_bucketed_df)
        ]
        assert [plan.count("Exchange ") for plan in plans] == shuffles
        # Spark disables a bucketed scan when it is followed by a shuffle.
        assert [plan.count("Bucketed: true") for plan in plans] == [0, 1, 2]
        assert_same_rows(
            one_bucketed_df.collect() + both_bucketed_df.collect(),
            unbucketed_df.collect() * 2,
        )
    assert_same_rows(
        *(
            evaluation.score_predictions(spark, input_dir).collect()
            for input_dir in (tmp_path, small_dir)
        )
    )


def test_write_bucketed_overwrites_existing_table(spark, tmp_path):
    assert read_bucketed(spark, tmp_path) is None
    for num_rows in (9, 4):
        write_bucketed(
            spark.range(num_rows).withColumn("a b", F.lit("text")),
            tmp_path / "it's",
            "id",
            3,
        )
        assert_same_rows(
            read_bucketed(spark, tmp_path / "it's"),
            [(i, "text") for i in range(num_rows)],
        )
    with pytest.raises(ValueError):
        write_bucketed(spark.range(1), tmp_path, "key", 3)


def test_streamed_csv_without_multiline_fields_is_read_in_parallel(
    spark, tmp_path, scan_tasks
):
    rows = [(i, f'a "b", {i}', None, "道") for i in range(3000)]
    with open(tmp_path / "source.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("source_id", "question", "context", "answer"), *rows]
        )
    stream_df = stream_files(
        spark,
        tmp_path / "source.csv",
        "source_rows",
        "csv",
        line_breaks_in_fields=False,
    )
    writer = stream_df.withColumn("task", F.spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/rows", "parquet", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    output_df = spark.read.parquet(f"{tmp_path}/rows")
    assert_same_rows(output_df.drop("task"), rows)
    assert output_df.select("task").distinct().count() > 5
