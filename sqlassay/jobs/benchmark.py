"""Jobs that measure execution accuracy on a benchmark and analyse the failures."""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.errors import require
from sqlassay.functions.expressions import map_lookup, true_rate, value_where
from sqlassay.models import failure_guard
from sqlassay.operators import benchmark_reports as reports
from sqlassay.operators.benchmark_reports import PREDICTION_KEY
from sqlassay.operators.catalogs import is_user_table, with_benchmark_prompts
from sqlassay.operators.execution import (
    MAX_QUERIES,
    Limits,
    QueryRun,
    fetch_queries,
    run_queries,
    results_match,
)
from sqlassay.operators.generation import (
    GeneratorLoader,
    generate_variants,
    with_generated_text,
)
from sqlassay.operators.partitioning import repartition_if_small
from sqlassay.operators.results import (
    RUN_KEY_COLUMNS,
    RESULT_SIDES,
    compute_execution_outcomes,
    with_gold_order,
)
from sqlassay.operators.scoring import (
    METRICS,
    VARIANTS,
    get_latest_answers,
    explode_variants,
    summarise,
    with_text_metrics,
)
from sqlassay.operators.splitting import DEFAULT_SEED, balanced_sample
from sqlassay.sources import files
from sqlassay.sources.databases import (
    Databases,
    find_tables,
    resolve_table_location,
    read_catalog,
)
from sqlassay.sources.outputs import Run, get_latest_published_run, start_run
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import SCHEMAS, read_table, table_path
from sqlassay.sources.workspace import pinned

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Sampling:
    """Settings for sampling the questions to execute. An empty ``databases`` selects all databases."""

    size: int = 30
    seed: int = DEFAULT_SEED
    databases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        max_size = MAX_QUERIES // len(RESULT_SIDES)
        require(
            self.size <= max_size,
            f"At most {max_size} questions can be run live; compare saved results for more.",
        )

    def draw(self, questions: DataFrame) -> DataFrame:
        return balanced_sample(questions, self.size, self.seed, self.databases)


def answer_questions(
    questions: DataFrame,
    db_columns: DataFrame,
    load_generator: GeneratorLoader,
    variant_name: str,
    output_dir: str,
) -> Run:
    """Run a generator over every question that has a prompt, and write its raw answers as ``predictions``."""
    answers = with_generated_text(_with_prompts(questions, db_columns), load_generator)
    run = start_run(questions.sparkSession, output_dir)
    predictions = answers.select(
        "question_id", F.lit(variant_name).alias("variant_name"), "actual"
    )
    return run.publish(
        {"variant_name": variant_name}, run.write_table("predictions", predictions)
    )


def preflight_gold(
    questions: DataFrame,
    db_columns: DataFrame | None,
    table_layout: str,
    sampling: Sampling = Sampling(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the sampled gold queries under the execution guard to verify that they work before evaluating any model.

    ``table_layout`` is a template for a table's Parquet path or catalog name, with ``{db_id}`` and ``{table}``
    placeholders. If ``db_columns`` is None, tables and columns are discovered from that location.
    """
    sample = sampling.draw(questions)
    catalog = _filter_catalog_to_sample(db_columns, sample, table_layout)
    return run_queries(
        sample, "gold_sql", _locate_tables(catalog, table_layout), limits
    )


def run_texts(
    spark: SparkSession,
    queries: Sequence[str],
    table_layout: str,
    output_dir: str,
    db_id: str = "",
    db_columns: DataFrame | None = None,
    limits: Limits = Limits(),
) -> Run:
    """Run queries on one database under the execution guard; write their statuses to ``runs`` and results to ``rows``.

    Queries are numbered from 1 in ``query_no``. If ``db_columns`` is None, tables are discovered from ``table_layout``.
    """
    if db_columns is None:
        databases = {db_id: find_tables(spark, table_layout, db_id)}
    else:
        databases = _locate_tables(
            db_columns.filter(F.col("db_id") == db_id), table_layout
        )
    numbered_queries = create_small_df(
        spark, enumerate(queries, 1), "query_no int, text string"
    ).withColumn("db_id", F.lit(db_id))
    query_runs, result_rows = fetch_queries(numbered_queries, "text", databases, limits)
    run = start_run(spark, output_dir)
    status_counts = run.write_table("runs", query_runs).groupBy("status").count()
    return run.publish(
        {"statuses": dict(status_counts.collect())},
        run.write_table("rows", result_rows.drop("text", "db_id")),
    )


def save_runs(
    queries: DataFrame, table_layout: str, output_dir: str, limits: Limits = Limits()
) -> Run:
    """Run queries under the execution guard and upsert them into the ``query_runs`` and ``result_rows`` tables.

    Each row has the SQL ``text``, a ``question_id``, a ``side`` and the ``db_id`` of its database in ``table_layout``.
    Rejected or failed queries are saved with their error. The run's directory can be used as the data directory for
    reports on saved runs. It also includes all rows from the previous published run, except those whose
    ``(question_id, side)`` was rerun.
    """
    spark, queries = queries.sparkSession, pinned(
        queries.select(F.col("question_id").cast("long"), "side", "db_id", "text")
    )
    row_count, distinct_key_count = queries.agg(
        F.count("*"), F.count_distinct(*RUN_KEY_COLUMNS)
    ).first()
    require(
        row_count == distinct_key_count,
        "Each text needs a question id and a side, which no other may share.",
    )
    require(
        row_count <= MAX_QUERIES,
        f"At most {MAX_QUERIES} texts can be run in one call; save more in further calls.",
    )
    db_ids = [
        db_id for (db_id,) in queries.select("db_id").dropna().distinct().collect()
    ]
    new_tables = fetch_queries(
        queries,
        "text",
        {db_id: find_tables(spark, table_layout, db_id) for db_id in db_ids},
        limits,
    )

    previous_run = get_latest_published_run(spark, output_dir)
    run = start_run(spark, output_dir)
    for table_name, df in zip(("query_runs", "result_rows"), new_tables):
        df = df.select(*StructType.fromDDL(SCHEMAS[table_name]).names)
        if previous_run:
            df = df.union(
                read_table(spark, previous_run.folder, table_name).join(
                    F.broadcast(queries), list(RUN_KEY_COLUMNS), "anti"
                )
            )
        df.write.parquet(table_path(run.folder, table_name))
    status_counts = dict(new_tables[0].groupBy("status").count().collect())
    return run.publish(
        {"statuses": status_counts}, read_table(spark, run.folder, "result_rows")
    )


def build_queries_to_run(questions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union each question's gold query with every variant's prediction, in the format that ``save_runs`` expects."""
    gold_queries = questions.select(
        "question_id",
        F.lit("gold").alias("side"),
        "db_id",
        F.col("gold_sql").alias("text"),
    )
    return gold_queries.union(
        predictions.join(questions, "question_id").select(
            *PREDICTION_KEY, "db_id", "actual"
        )
    )


def run_benchmark(
    questions: DataFrame,
    predictions: DataFrame,
    db_columns: DataFrame | None,
    table_layout: str,
    output_dir: str,
    sampling: Sampling = Sampling(),
    limits: Limits = Limits(),
) -> Run:
    """Run gold and predicted SQL for a balanced sample; write JSON ``results`` and a summary for each variant."""
    sample = sampling.draw(questions)
    catalog = _filter_catalog_to_sample(db_columns, sample, table_layout)
    return _report_live_runs(
        sample, predictions, catalog, table_layout, output_dir, sampling, limits
    )


def benchmark_generators(
    questions: DataFrame,
    load_base: GeneratorLoader,
    load_adapter: GeneratorLoader,
    db_columns: DataFrame | None,
    table_layout: str,
    output_dir: str,
    sampling: Sampling = Sampling(),
    limits: Limits = Limits(),
) -> Run:
    """Generate base and adapter predictions for the sampled questions, then evaluate them as in ``run_benchmark``."""
    sample = sampling.draw(questions)
    catalog = _filter_catalog_to_sample(db_columns, sample, table_layout)
    predictions = generate_variants(
        _with_prompts(sample, catalog), "question_id", load_base, load_adapter
    )
    return _report_live_runs(
        sample, predictions, catalog, table_layout, output_dir, sampling, limits
    )


def report_saved_runs(evaluated_predictions: DataFrame, output_dir: str) -> Run:
    """Write the output of ``benchmark_reports.evaluate_predictions`` as ``results``; report text metrics and execution accuracy."""
    run = start_run(evaluated_predictions.sparkSession, output_dir)
    columns = (
        *PREDICTION_KEY,
        "db_id",
        "expected",
        "actual",
        *METRICS,
        "outcome",
        "execution_correct",
    )
    return run.publish_summary(
        _summarise_accuracy(
            run.write_table("results", evaluated_predictions.select(*columns))
        ),
        "variant_name",
    )


def analyse_saved_runs(
    evaluated_predictions: DataFrame, db_columns: DataFrame, output_dir: str
) -> Run:
    """Write all reports on evaluated predictions, computing result comparisons, text metrics and grounding only once.

    These are materialised in the ``assessed`` table, with one row per prediction. It is the source for ``guard_audit``,
    ``guarded_answers`` (the adapter's, falling back to the base model's), ``categories``, ``databases`` and the main
    result, ``scorecard``.
    """
    run = start_run(evaluated_predictions.sparkSession, output_dir)
    assessed = run.write_table(
        "assessed", reports.assess_predictions(evaluated_predictions, db_columns)
    )
    run.write_table("guard_audit", reports.guard_audit(assessed, db_columns))
    run.write_table(
        "guarded_answers",
        reports.guarded_answers(assessed, db_columns, "adapter", "base"),
    )
    run.write_table("categories", reports.category_shares(assessed))
    run.write_table("databases", reports.database_accuracy(assessed))
    scorecard = run.write_table("scorecard", reports.database_scorecard(assessed))
    return dataclasses.replace(
        run.publish_summary(_summarise_accuracy(assessed), "variant_name"),
        rows=scorecard,
    )


def report_guarded_accuracy(
    questions: DataFrame,
    predictions: DataFrame,
    db_columns: DataFrame,
    query_runs: DataFrame,
    result_rows: DataFrame,
    output_dir: str,
    first: str = "adapter",
    repair: str = "base",
) -> Run:
    """Compare execution accuracy with and without the schema guard, using saved answers and runs of any two variants.

    Falls back to the ``repair`` variant's answer when the ``first`` variant's is rejected. Writes each question's served
    SQL and its outcome as ``answers``.
    """
    require(
        len({first, repair, "gold"}) == 3,
        "The first and the repair answers must be of two different variants.",
    )

    def remap_variants(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            column,
            map_lookup(
                {"gold": "gold", **dict(zip((first, repair), VARIANTS))}, column
            ),
        )

    outcomes = compute_execution_outcomes(
        questions,
        remap_variants(query_runs, "side"),
        remap_variants(result_rows, "side").dropna(subset="side"),
    )
    evaluated_predictions = reports.evaluate_predictions(
        questions, remap_variants(predictions, "variant_name"), outcomes
    )
    run = start_run(questions.sparkSession, output_dir)
    answers = run.write_table(
        "answers", reports.guarded_answers(evaluated_predictions, db_columns, *VARIANTS)
    )
    metrics = answers.agg(
        F.count("*").alias("questions"),
        true_rate("unguarded_correct").alias("unguarded_accuracy"),
        true_rate("guarded_correct").alias("guarded_accuracy"),
        F.count("first_error").alias("repairs_triggered"),
        F.count("repair_error").alias("unanswered"),
    )
    return run.publish(
        {"first": first, "repair": repair, **metrics.first().asDict()}, answers
    )


def categorise_failures(
    evaluated_predictions: DataFrame, db_columns: DataFrame, output_dir: str
) -> Run:
    """Write the failure category of each evaluated prediction as ``categories``, and count predictions per category."""
    run = start_run(evaluated_predictions.sparkSession, output_dir)
    categories = run.write_table(
        "categories", reports.failure_categories(evaluated_predictions, db_columns)
    )
    return run.publish({"variants": VARIANTS}, reports.category_shares(categories))


def train_failure_guard(
    evaluated_predictions: DataFrame,
    db_columns: DataFrame,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train a failure classifier on evaluated predictions, save its weights and report the held-out AUC."""
    labelled = evaluated_predictions.filter(
        F.col("outcome") != "gold_failed"
    ).withColumn("failed", ~F.col("execution_correct"))
    features = failure_guard.with_signals(
        reports.with_grounding(labelled, db_columns, "question", "evidence", "failed")
    )
    run = start_run(evaluated_predictions.sparkSession, output_dir)
    model = failure_guard.train(
        run.write_table(
            "signals", features.select(*PREDICTION_KEY, "signals", "failed")
        ),
        seed,
    )
    files.write_json(run.spark, run.path(MODEL_FILE), model.weights)
    return run.publish(
        {"seed": seed, "held_out_auc": model.held_out_auc},
        model.held_out.drop("signals"),
    )


def _with_prompts(questions: DataFrame, db_columns: DataFrame) -> DataFrame:
    return repartition_if_small(
        with_benchmark_prompts(questions, db_columns).filter(F.isnull("error")),
        "question_id",
    )


def _report_live_runs(
    sample: DataFrame,
    predictions: DataFrame,
    catalog: DataFrame,
    table_layout: str,
    output_dir: str,
    sampling: Sampling,
    limits: Limits,
) -> Run:
    answers = get_latest_answers(
        predictions.join(sample, "question_id", "semi"), "question_id"
    )
    questions_with_answers = with_gold_order(
        with_benchmark_prompts(sample, catalog)
    ).join(answers, "question_id", "left")
    executed = _execute_queries(
        questions_with_answers, _locate_tables(catalog, table_layout), limits
    )
    results = pinned(with_text_metrics(executed).select(*executed.columns, *METRICS))

    run = start_run(sample.sparkSession, output_dir)
    results.write.partitionBy("variant_name").json(
        run.path("results"), ignoreNullFields=False
    )
    arguments = {
        "sampling": dataclasses.asdict(sampling),
        "limits": dataclasses.asdict(limits),
    }
    return dataclasses.replace(
        run.publish_summary(_summarise_accuracy(results), "variant_name", arguments),
        rows=results,
    )


def _execute_queries(
    questions_with_answers: DataFrame, databases: Databases, limits: Limits
) -> DataFrame:
    """Run each question's gold query and both answers; return a row per question and variant with statuses and correctness."""
    sql_by_side = {
        "gold": F.col("gold_sql"),
        **{variant: F.col(variant)["actual"] for variant in VARIANTS},
    }
    questions_with_answers = pinned(questions_with_answers.withColumns(sql_by_side))
    query_runs = run_queries(
        questions_with_answers.unpivot(
            ["question_id", "db_id"], list(RESULT_SIDES), "side", "text"
        ),
        "text",
        databases,
        limits,
    )
    pivot_columns = (
        value_where(F.struct(*QueryRun._fields), side=side).alias(f"{side}_run")
        for side in RESULT_SIDES
    )

    def evaluate_variant(variant: str) -> list[Column]:
        return [
            F.col(variant).alias("actual"),
            F.col("gold_run.status").alias("gold_status"),
            F.col(f"{variant}_run.status").alias("status"),
            results_match(
                F.col("gold_run"), F.col(f"{variant}_run"), F.col("ordered")
            ).alias("execution_correct"),
        ]

    questions_with_runs = questions_with_answers.join(
        query_runs.groupBy("question_id").agg(*pivot_columns), "question_id"
    )
    return questions_with_runs.select(
        "question_id", "db_id", "prompt", "expected", explode_variants(evaluate_variant)
    )


def _filter_catalog_to_sample(
    db_columns: DataFrame | None, sample: DataFrame, table_layout: str
) -> DataFrame:
    db_ids = sorted({row.db_id for row in sample.select("db_id").collect()})
    if db_columns is None:
        return read_catalog(sample.sparkSession, table_layout, db_ids)
    return db_columns.filter(F.col("db_id").isin(db_ids))


def _locate_tables(catalog: DataFrame, table_layout: str) -> Databases:
    databases = defaultdict(dict)
    for db_id, table in (
        catalog.filter(is_user_table())
        .select("db_id", "table_name")
        .distinct()
        .collect()
    ):
        databases[db_id][table] = resolve_table_location(table_layout, db_id, table)
    return databases


def _summarise_accuracy(results: DataFrame) -> DataFrame:
    return summarise(
        results, true_rate("execution_correct").alias("execution_accuracy")
    )
