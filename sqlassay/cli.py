"""The ``sqlassay`` CLI, with one subcommand per job. Jobs that publish output print their output folder and report."""

from __future__ import annotations

import argparse
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from sqlassay.config import TrainingConfig, read_training_config
from sqlassay.jobs import benchmark, corpus, databases, evaluation, serving, training
from sqlassay.operators import benchmark_reports, record_lines, results
from sqlassay.operators.execution import Limits
from sqlassay.operators.ordering import with_global_row_number
from sqlassay.operators.splitting import DEFAULT_RATIOS, DEFAULT_SEED
from sqlassay.session import build_session
from sqlassay.sources import files, json_files, tables
from sqlassay.sources.buckets import read_bucketed, write_bucketed
from sqlassay.sources.outputs import Run, resolve_input, start_run
from sqlassay.streaming import ingest, predictions, requests

Handler = Callable[[SparkSession, argparse.Namespace], Run | DataFrame | None]

_FORMATS = {".json": "json", ".jsonl": "json", ".csv": "csv", ".orc": "orc"}
_BUCKET_COLUMNS = {
    **dict.fromkeys(["instruction_records", "predictions"], "example_id"),
    **dict.fromkeys(["bench_questions", "bench_predictions"], "question_id"),
}
_ARGUMENTS = {
    "source": {"help": "table of question, context, answer and, optionally, source_id"},
    "records": {
        "help": "table of instruction records, or a JSON Lines file or folder of splits"
    },
    "predictions": {"help": "table of model answers"},
    "questions": {
        "help": "table of benchmark questions, or one .json file with an array of them"
    },
    "catalog": {"help": "table of the databases' columns"},
    "requests": {"help": "table of generation requests"},
    "runs": {"help": "table of saved query runs"},
    "rows": {"help": "table of the rows that those runs fetched"},
    "files": {"help": "JSON Lines file, or folder of them"},
    "pattern": {
        "help": "SQLite files, such as 'dbs/*/*.sqlite'; each is named after its database"
    },
    "layout": {
        "help": "Parquet path or catalog:NAME of a database's table, with the fields {db_id} and {table}"
    },
    "name": {
        "help": "module and function under sqlassay.plans, such as evaluation.transfer_by_origin"
    },
    "job": {"choices": ["serve", "repair", "score", "hourly-rates", "ingest"]},
    "tables": {"help": "folder that holds each table as <name>.parquet"},
    "generator": {
        "type": pkgutil.resolve_name,
        "help": "package.module:function that loads a text generator",
    },
    "base": {
        "type": pkgutil.resolve_name,
        "help": "package.module:function that loads the base model's generator",
    },
    "adapter": {
        "type": pkgutil.resolve_name,
        "help": "package.module:function that loads the adapter's generator",
    },
    "sql": {"nargs": "+", "help": "queries in the benchmark's dialect"},
    "variant": {"help": "variant name to store with the predictions"},
    "tokenizer": {"help": "the model's tokenizer.json"},
    "end_token": {"help": "the token that ends an answer"},
    "table": {"choices": list(_BUCKET_COLUMNS)},
    "path": {"help": "where that table is"},
    "buckets": {
        "type": int,
        "help": "number of buckets; give gold and predictions the same",
    },
    "output": {"help": "output folder"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--cap": {"type": int, "help": "keep only this many examples"},
    "--ratios": {"type": float, "nargs": 3, "default": DEFAULT_RATIOS},
    "--config": {
        "type": read_training_config,
        "default": TrainingConfig(),
        "help": "YAML training configuration",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid or repeated record or an empty split",
    },
    "--explain": {
        "action": "store_true",
        "help": "tell in each response why its request was rejected",
    },
    "--catalog": {
        "help": "table of the databases' columns; by default they are read from the databases"
    },
    "--db-id": {"default": "", "help": "the database's id in the layout"},
    "--attempts": {"help": "table of logged model attempts"},
    "--generator": {
        "type": pkgutil.resolve_name,
        "help": "package.module:function that loads a text generator",
    },
    "--size": {
        "type": int,
        "default": benchmark.Sampling.size,
        "help": "number of questions to run",
    },
    "--databases": {
        "nargs": "+",
        "default": (),
        "help": "sample only from these databases",
    },
    "--seconds": {
        "type": float,
        "default": Limits.seconds,
        "help": "time limit per query",
    },
    "--max-rows": {"type": int, "default": Limits.rows, "help": "row limit per query"},
    "--first": {"default": "adapter", "help": "variant of the first answers"},
    "--repair": {
        "default": "base",
        "help": "variant of the answers that replace rejected ones",
    },
    "--interval": {
        "help": "keep running with this trigger interval, such as '1 minute'"
    },
}
_LIVE_RUN_ARGS = (
    "layout",
    "output",
    "--catalog",
    "--size",
    "--seed",
    "--databases",
    "--seconds",
    "--max-rows",
)
_COMMANDS: dict[Handler, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="sqlassay",
        description="Tables are Parquet unless their path ends in .json, .jsonl, .csv or .orc.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            handler.__name__.strip("_").replace("_", "-"), help=handler.__doc__
        )
        subcommand.set_defaults(handler=handler)
        for name in arg_names:
            subcommand.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    try:
        _print_result(
            args.handler(SparkSession.getActiveSession() or build_session(), args)
        )
    except ValueError as error:
        print(f"sqlassay: {error}", file=sys.stderr)
        return 1
    return 0


def _command(*arg_names: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_command("source", "output", "--seed", "--cap")
def _prepare(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Filter, deduplicate, shuffle and split a raw source."""
    return corpus.prepare_splits(
        _read_source(spark, args.source), args.output, args.seed, args.cap
    )


@_command("records", "output", "--ratios")
def _split(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Split a corpus by ratio, preserving record order."""
    return corpus.split_in_order(
        _read_records(spark, args.records), args.output, args.ratios
    )


@_command("records", "output")
def _release(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Drop invalid, duplicate and leaked records, flag faulty SQL, and write splits that pass validation."""
    return corpus.release_corpus(
        _read_table(spark, args.records, "instruction_records"), args.output
    )


@_command("table", "path", "buckets", "output")
def _bucket(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Write gold records or predictions bucketed by id to avoid a shuffle during scoring."""
    return write_bucketed(
        _read_table(spark, args.path, args.table),
        args.output,
        _BUCKET_COLUMNS[args.table],
        args.buckets,
    )


@_command("catalog", "output")
def _seed(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Write a synthetic corpus for the tables in a catalog."""
    return corpus.write_seed_corpus(
        _read_table(spark, args.catalog, "db_columns"), args.output
    )


@_command("files", "output")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Load JSON Lines into a record table and quarantine rejected lines."""
    return corpus.ingest_lines(json_files.read_lines(spark, args.files), args.output)


@_command("files")
def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the strict validation result for each JSON Lines file."""
    return record_lines.file_verdicts(
        record_lines.judge_lines(json_files.read_lines(spark, args.files))
    )


@_command("files", "--config")
def _dry_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print whether each dataset folder is ready for training, along with its step count."""
    return training.plan_training(json_files.read_lines(spark, args.files), args.config)


@_command("records", "output", "--config", "--strict")
def _encode(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Encode records as masked token arrays."""
    records = _read_records(spark, args.records)
    return training.encode_records(
        records, args.output, args.config.max_seq_length, args.strict
    )


@_command("source", "output", "--config", "--cap")
def _training_set(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Build padded training batches from a raw source."""
    return training.build_training_set(
        _read_source(spark, args.source), args.output, args.config, args.cap
    )


@_command("records", "tokenizer", "end_token", "output", "--config")
def _batch(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Encode records with a pretrained model's tokenizer and write padded batches."""
    from tokenizers import Tokenizer

    records = _read_records(spark, args.records)
    tokenizer = Tokenizer.from_file(args.tokenizer)
    return training.batch_for_model(
        records, tokenizer, args.end_token, args.output, args.config
    )


@_command("records", "generator", "variant", "output")
def _generate(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Run a text generator over records."""
    records = _read_records(spark, args.records)
    return evaluation.generate_predictions(
        records, args.generator, args.variant, args.output
    )


@_command("records", "predictions", "output", "--strict")
def _evaluate(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Compare base and adapter predictions on a table's test split or on a .jsonl test file."""
    predictions_df = _read_table(spark, args.predictions, "predictions")
    if args.records.endswith(".jsonl"):
        return evaluation.evaluate_files(
            spark, args.records, predictions_df, args.output, args.strict
        )
    return evaluation.evaluate(
        _read_records(spark, args.records), predictions_df, args.output, args.strict
    )


@_command("records", "base", "adapter", "output", "--strict")
def _compare(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Run two generators on a table's test split or on a .jsonl test file, and compare them."""
    records = (
        args.records
        if args.records.endswith(".jsonl")
        else _read_records(spark, args.records)
    )
    return evaluation.evaluate_generators(
        spark, records, args.base, args.adapter, args.output, args.strict
    )


@_command(
    "questions",
    "catalog",
    "generator",
    "variant",
    "output",
    "--size",
    "--seed",
    "--databases",
)
def _answer(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Run a text generator over a sample of benchmark questions."""
    sample = _build_sampling_config(args).draw(_read_questions(spark, args.questions))
    catalog = _read_table(spark, args.catalog, "db_columns")
    return benchmark.answer_questions(
        sample, catalog, args.generator, args.variant, args.output
    )


@_command("pattern", "output")
def _import_databases(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Convert SQLite files to Parquet tables and a catalog for running benchmarks."""
    return databases.import_databases(spark, args.pattern, args.output)


@_command("questions", "predictions", *_LIVE_RUN_ARGS)
def _benchmark(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Measure execution accuracy by running a sample of gold and predicted queries."""
    predictions_df = _read_table(spark, args.predictions, "bench_predictions")
    return benchmark.run_benchmark(
        _read_questions(spark, args.questions),
        predictions_df,
        *_build_live_run_args(spark, args),
    )


@_command("questions", "base", "adapter", *_LIVE_RUN_ARGS)
def _benchmark_generators(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Measure the execution accuracy of two generators on a sample of questions."""
    questions = _read_questions(spark, args.questions)
    return benchmark.benchmark_generators(
        questions, args.base, args.adapter, *_build_live_run_args(spark, args)
    )


@_command("layout", "output", "sql", "--db-id", "--seconds", "--max-rows")
def _run_sql(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Run read-only queries against one database and write the result rows."""
    limits = Limits(args.seconds, args.max_rows)
    return benchmark.run_texts(
        spark, args.sql, args.layout, args.output, args.db_id, limits=limits
    )


@_command(
    "questions",
    "predictions",
    *(name for name in _LIVE_RUN_ARGS if name != "--catalog"),
)
def _save_runs(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Run a sample's gold and predicted queries, and append the runs and result rows to the output."""
    sample = _build_sampling_config(args).draw(_read_questions(spark, args.questions))
    queries = benchmark.build_queries_to_run(
        sample, _read_table(spark, args.predictions, "bench_predictions")
    )
    return benchmark.save_runs(
        queries, args.layout, args.output, Limits(args.seconds, args.max_rows)
    )


@_command(
    "questions",
    "predictions",
    "catalog",
    "runs",
    "rows",
    "output",
    "--first",
    "--repair",
)
def _guarded_accuracy(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Compare execution accuracy with and without the guard and one repair attempt, using saved results."""
    paths = {
        "bench_predictions": args.predictions,
        "db_columns": args.catalog,
        "query_runs": args.runs,
    }
    input_dfs = (
        _read_table(spark, path, table)
        for table, path in {**paths, "result_rows": args.rows}.items()
    )
    questions = _read_questions(spark, args.questions)
    return benchmark.report_guarded_accuracy(
        questions, *input_dfs, args.output, args.first, args.repair
    )


@_command("questions", "predictions", "runs", "rows", "output", "--max-rows")
def _saved_runs(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Measure execution accuracy from previously saved results."""
    return benchmark.report_saved_runs(
        _load_judged_predictions(spark, args), args.output
    )


@_command("questions", "predictions", "catalog", "runs", "rows", "output", "--max-rows")
def _analyse(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Evaluate saved results once, and write accuracy, guard audit, failure categories and per-database scorecards."""
    return benchmark.analyse_saved_runs(
        _load_judged_predictions(spark, args),
        _read_table(spark, args.catalog, "db_columns"),
        args.output,
    )


@_command("requests", "output", "--attempts", "--generator", "--explain")
def _serve(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Serve requests from logged attempts if given, otherwise from a generator, defaulting to the template."""
    requests_df = _read_table(spark, args.requests, "sql_requests")
    if args.attempts:
        attempts = _read_table(spark, args.attempts, "model_attempts")
        return serving.serve_from_attempts(
            requests_df, attempts, args.output, args.explain
        )
    if args.generator:
        return serving.serve_with_generator(
            requests_df, args.generator, args.output, args.explain
        )
    return serving.serve_without_model(requests_df, args.output, args.explain)


@_command("job", "tables", "output", "--interval", "--generator", "--explain")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that processes new files in its input table folders."""

    def read_stream(name: str) -> DataFrame:
        return tables.stream_table(spark, args.tables, name)

    sink_args = args.output, args.interval
    if args.job == "serve" and args.generator:
        requests.serve_with_generator(
            read_stream("sql_requests"), args.generator, *sink_args, args.explain
        )
    elif args.job == "serve":
        requests.serve(read_stream("sql_requests"), *sink_args, args.explain)
    elif args.job == "repair":
        requests.serve_with_repair(
            read_stream("sql_requests"),
            read_stream("model_attempts"),
            *sink_args,
            args.explain,
        )
    elif args.job == "score":
        predictions.score(
            read_stream("predictions"),
            tables.read_table(spark, args.tables, "instruction_records"),
            *sink_args,
        )
    elif args.job == "hourly-rates":
        predictions.track_hourly_rates(read_stream("predictions"), *sink_args)
    else:
        ingest.ingest(read_stream("record_lines"), *sink_args)
    if args.interval:
        spark.streams.awaitAnyTermination()


@_command("name", "tables", "output")
def _query(spark: SparkSession, args: argparse.Namespace) -> Run:
    """Run a named query and write its rows as the table 'result'."""
    result_df = pkgutil.resolve_name(f"sqlassay.plans.{args.name}")(spark, args.tables)
    run = start_run(spark, args.output)
    return run.publish(
        {"query": args.name, "rows": run.write_table("result", result_df).count()}
    )


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    if (bucketed := read_bucketed(spark, path)) is not None:
        return bucketed
    path = resolve_input(
        spark, path, table.removeprefix("bench_"), f"{table}.parquet", "result"
    )
    return tables.read_files(
        spark, path, table, _FORMATS.get(PurePosixPath(path).suffix, "parquet")
    )


def _read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read source rows, numbering them in read order if any ``source_id`` is null, as in a fresh download."""
    source = _read_table(spark, path, "source_rows")
    return (
        source
        if source.filter("source_id IS NULL").isEmpty()
        else with_global_row_number(source, name="source_id")[0]
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    if (bucketed := read_bucketed(spark, path)) is not None:
        return bucketed
    path = resolve_input(
        spark, path, json_files.SPLITS_FOLDER, json_files.CORPUS_FOLDER, "result"
    )
    is_json_lines = path.endswith(".jsonl") or files.find(
        spark, files.join_path(path, "{*.jsonl,*.json,split=*}")
    )
    return (
        corpus.load_records(spark, path)
        if is_json_lines
        else _read_table(spark, path, "instruction_records")
    )


def _read_questions(spark: SparkSession, path: str) -> DataFrame:
    return (
        json_files.read_questions(spark, path)
        if path.endswith(".json")
        else _read_table(spark, path, "bench_questions")
    )


def _load_judged_predictions(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    questions = _read_questions(spark, args.questions)
    runs_and_rows = _read_table(spark, args.runs, "query_runs"), _read_table(
        spark, args.rows, "result_rows"
    )
    outcomes = results.compute_execution_outcomes(
        questions, *runs_and_rows, args.max_rows
    )
    return benchmark_reports.evaluate_predictions(
        questions, _read_table(spark, args.predictions, "bench_predictions"), outcomes
    )


def _build_sampling_config(args: argparse.Namespace) -> benchmark.Sampling:
    return benchmark.Sampling(args.size, args.seed, tuple(args.databases))


def _build_live_run_args(spark: SparkSession, args: argparse.Namespace) -> tuple:
    catalog = _read_table(spark, args.catalog, "db_columns") if args.catalog else None
    return (
        catalog,
        args.layout,
        args.output,
        _build_sampling_config(args),
        Limits(args.seconds, args.max_rows),
    )


def _print_result(result: Run | DataFrame | None) -> None:
    if isinstance(result, Run):
        print(json.dumps({"folder": result.folder, **result.report}, indent=2))
    elif result is not None:
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict()))
