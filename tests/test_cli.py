"""Tests that each subcommand calls its job with the right arguments. All rows written here are synthetic."""

from __future__ import annotations

import json

import pytest

from sqlassay.cli import main
from sqlassay.sources.json_files import SPLIT_FOLDERS
from sqlassay.sources.tables import read_table
from tests.test_corpus_jobs import make_record_line
from tests.test_training_jobs import build_subword_tokenizer

TEMPLATE_GENERATOR_SPEC = "sqlassay.operators.generation:load_template_generator"


@pytest.fixture
def command(spark, small_dir, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    @name expands to a table path, TABLES to the tables directory and OUT to an output directory.
    """

    def run(command_line):
        placeholders = {"TABLES": small_dir, "OUT": str(tmp_path / "out")}
        argv = [
            (
                f"{small_dir}/{arg[1:]}.parquet"
                if arg[0] == "@"
                else placeholders.get(arg, arg)
            )
            for arg in command_line.split()
        ]
        assert main(argv) == 0
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize(
    ("words", "key", "value"),
    [
        (
            "prepare @source_rows OUT --cap 10 --seed 3",
            "sizes",
            {"train": 8, "validation": 1, "test": 1},
        ),
        ("split @instruction_records OUT --ratios 0.5 0.5 0", "ratios", [0.5, 0.5, 0]),
        (
            "seed @db_columns OUT",
            "tasks",
            "basic intermediate advanced explanation correction optimization".split(),
        ),
        ("encode @instruction_records OUT", "max_length", 1024),
        (
            "training-set @source_rows OUT --cap 4",
            "sizes",
            {"train": 2, "validation": 1, "test": 1},
        ),
        (
            f"generate @instruction_records {TEMPLATE_GENERATOR_SPEC} trial OUT",
            "variant_name",
            "trial",
        ),
        (
            f"answer @bench_questions @db_columns {TEMPLATE_GENERATOR_SPEC} base OUT --size 5",
            "variant_name",
            "base",
        ),
        ("serve @sql_requests OUT", "answered_by", "template"),
        (
            "serve @sql_requests OUT --attempts @model_attempts",
            "answered_by",
            "attempts",
        ),
        (
            f"serve @sql_requests OUT --generator {TEMPLATE_GENERATOR_SPEC}",
            "answered_by",
            "generator",
        ),
        (
            "run-sql @{table} OUT SELECT*FROM[region] DROP --seconds 60",
            "statuses",
            {"ok": 1, "refused": 1},
        ),
        ("query shapes.top_orders_by_price TABLES OUT", "rows", 5),
    ],
)
def test_jobs_print_their_report(command, words, key, value):
    assert json.loads(command(words))[key] == value


@pytest.mark.parametrize(
    "words",
    [
        "evaluate @instruction_records @predictions OUT",
        "saved-runs @bench_questions @bench_predictions @query_runs @result_rows OUT",
        "analyse @bench_questions @bench_predictions @db_columns @query_runs @result_rows OUT",
        "benchmark @bench_questions @bench_predictions @{table} OUT --size 2 --databases shared_trade",
        f"benchmark-generators @bench_questions {TEMPLATE_GENERATOR_SPEC} {TEMPLATE_GENERATOR_SPEC} @{{table}} OUT --catalog @db_columns --size 2",
        f"compare @instruction_records {TEMPLATE_GENERATOR_SPEC} {TEMPLATE_GENERATOR_SPEC} OUT",
    ],
)
def test_evaluations_report_both_variants(command, words):
    report = json.loads(command(words))
    assert report["base"]["examples"] == report["adapter"]["examples"] > 0


def test_end_to_end_from_download_to_report(command, tmp_path):
    rows = [
        {"question": f"Row {i}?", "context": "t(a)", "answer": f"SELECT {i} FROM t"}
        for i in range(30)
    ]
    (tmp_path / "download.jsonl").write_text("\n".join(map(json.dumps, rows)))
    for cap in (10, 30):
        command(f"prepare {tmp_path}/download.jsonl {tmp_path}/splits --cap {cap}")
    command(
        f"generate {tmp_path}/splits {TEMPLATE_GENERATOR_SPEC} adapter {tmp_path}/predictions"
    )
    adapter_metrics = json.loads(
        command(f"evaluate {tmp_path}/splits {tmp_path}/predictions OUT")
    )["adapter"]
    assert (adapter_metrics["examples"], adapter_metrics["missing_predictions"]) == (
        3,
        0,
    )


def test_serve_reads_requests_from_jsonl(spark, command, tmp_path):
    (tmp_path / "requests.jsonl").write_text(
        json.dumps({"request_id": 7, "prompt": "it's"})
    )
    output_dir = json.loads(command(f"serve {tmp_path}/requests.jsonl OUT"))["folder"]
    expected_sql = "SELECT * FROM example_table WHERE description LIKE '%it''s%';"
    assert spark.read.parquet(f"{output_dir}/responses").collect() == [
        (7, 200, None, expected_sql)
    ]


def test_batch_accepts_tokenizer_file(command, tmp_path):
    build_subword_tokenizer().save(f"{tmp_path}/tokenizer.json")
    assert (
        json.loads(
            command(f"batch @instruction_records {tmp_path}/tokenizer.json </s> OUT")
        )["end_id"]
        == 1
    )


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_prepare_reads_non_parquet_formats(
    spark, small_dir, command, tmp_path, file_format
):
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    read_table(spark, small_dir, "source_rows").write.save(
        f"{tmp_path}/source.{file_format}", file_format, **options
    )
    sizes = [
        json.loads(command(f"prepare {path} OUT"))["sizes"]
        for path in (f"{tmp_path}/source.{file_format}", "@source_rows")
    ]
    assert sizes[0] == sizes[1]


def test_commands_accept_jsonl_directory(command, tmp_path):
    (tmp_path / "set").mkdir()
    for name in ("train.jsonl", "val.jsonl"):
        (tmp_path / "set" / name).write_text(make_record_line())
    assert [
        json.loads(line)["status"]
        for line in command(f"validate {tmp_path}/set").splitlines()
    ] == ["ok", "ok"]
    assert json.loads(command(f"dry-run {tmp_path}/set"))["optimizer_steps"] == 1
    assert json.loads(command(f"ingest {tmp_path}/set OUT"))["accepted"] == 2


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        ("serve", "responses"),
        ("repair", "responses"),
        ("score", "scores"),
        ("hourly-rates", "hourly_rates"),
        ("ingest", "file_counts"),
    ],
)
def test_streams_process_available_data_and_exit(command, tmp_path, job, kept):
    command(f"stream {job} TABLES OUT")
    assert any((tmp_path / "out" / kept).rglob("*.parquet"))


def test_invalid_argument_prints_one_line_error_and_exits_nonzero(
    spark, small_dir, tmp_path, capsys
):
    assert (
        main(
            ["prepare", f"{small_dir}/source_rows.parquet", str(tmp_path), "--cap", "2"]
        )
        == 1
    )
    assert capsys.readouterr().err == "sqlassay: The cap must be at least 4.\n"


def test_saved_runs_are_evaluated_with_and_without_guard(command, tmp_path):
    input_args = "@bench_questions @bench_predictions"
    saved_dir = tmp_path / "saved"
    execution_args = (
        f"@{{table}} {saved_dir} --size 2 --databases shared_trade --seconds 120"
    )
    assert (
        sum(
            json.loads(command(f"save-runs {input_args} {execution_args}"))[
                "statuses"
            ].values()
        )
        == 6
    )
    variant_args = "--first base --repair adapter"
    report = json.loads(
        command(
            f"guarded-accuracy {input_args} @db_columns {saved_dir} {saved_dir} OUT {variant_args}"
        )
    )
    assert (report["first"], report["questions"]) == ("base", 2)


def test_released_or_bucketed_corpus_is_valid_input_to_other_commands(
    command, tmp_path
):
    release_report = json.loads(
        command(f"release @instruction_records {tmp_path}/clean")
    )
    results = map(json.loads, command(f"validate {tmp_path}/clean").splitlines())
    assert sum(result["records"] for result in results) == sum(
        release_report[name]["kept"] for name in SPLIT_FOLDERS
    )
    command(f"bucket instruction_records @instruction_records 4 {tmp_path}/gold")
    reports = (
        command(f"evaluate {gold} @predictions OUT")
        for gold in ("@instruction_records", f"{tmp_path}/gold")
    )
    unbucketed, bucketed = (json.loads(report)["adapter"] for report in reports)
    assert unbucketed == bucketed
