"""Queries on the execution benchmark. Each ``*_SQL`` constant is the equivalent DuckDB query, used in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.jobs import benchmark
from sqlassay.operators import benchmark_reports as reports
from sqlassay.operators import catalogs, results, schema_linking, shape_reports
from sqlassay.operators.execution import Limits
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.operators.scoring import METRICS
from sqlassay.operators.splitting import balanced_sample
from sqlassay.plans.shapes import recent_orders, segment_customer_keys
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import read_table, table_path
from sqlassay.sources.workspace import new_scratch_path

# Databases whose tables are stored directly in the data directory. Tables can be any size, hence the one-hour timeout.
RUNNABLE_SAMPLE = benchmark.Sampling(
    databases=("shared_freight", "shared_supply", "shared_trade")
)
CLUSTER_LIMITS = Limits(seconds=3600)

# Four queries that return a label and an amount, written in the SQLite style typical of benchmark queries.
DIALECT_REPORTS = (
    """SELECT strftime('%Y-%m', o."o_orderdate"), COUNT(*) FROM "orders" o GROUP BY 1;""",
    """SELECT IIF("c_acctbal"<0, 'debt', 'other'), COUNT(*) FROM customer WHERE c_mktsegment="BUILDING" GROUP BY 1;""",
    "SELECT CAST(p_size/10 AS TEXT), COUNT(*) FROM part WHERE p_type LIKE 'promo%' GROUP BY 1;",
    r"SELECT r_name||'\', LENGTH(group_concat(n_name)) FROM nation JOIN region ON n_regionkey=r_regionkey GROUP BY 1;",
)
# Three queries that rely on SQLite semantics for booleans, ungrouped columns, dates and pagination.
SAVED_REPORTS = (
    "SELECT SUM(p_type='PROMO'), SUM(IIF(p_size%2,1,0)), MAX(p_size*100000000), AVG(p_size>25) FROM part;",
    "SELECT [c_name], MAX(c_custkey) FROM customer GROUP BY c_mktsegment ORDER BY 2;",
    "SELECT strftime('%w',o_orderdate,'+1 day'), COUNT(*) FROM orders "
    "WHERE o_orderstatus IS NOT 'F' AND o_orderpriority GLOB '[12]*' GROUP BY 1 ORDER BY 1 LIMIT 2,4;",
)
REPORT_LIMITS = Limits(seconds=3600, rows=1_000_000)

RENDER_DB_SCHEMAS_SQL = r"""
WITH statements AS (
    SELECT db_id, table_name, NOT starts_with(lower(table_name), 'sqlite_') AS shown,
           'CREATE TABLE "' || replace(table_name, '"', '""') || '" (' || string_agg(
               regexp_replace('"' || replace(column_name, '"', '""') || '" ' || coalesce(data_type, ''),
                              '[\t-\r\x1c-\x1f\x85\pZ]+$', ''),
               ', ' ORDER BY ordinal) || ')' AS statement
    FROM db_columns
    GROUP BY db_id, table_name
)
SELECT db_id, count(*) FILTER (shown) AS table_count,
       string_agg(statement, '; ' ORDER BY table_name) FILTER (shown) AS schema_text
FROM statements
GROUP BY db_id
"""


def render_db_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each database's catalog as the ``CREATE TABLE`` statements used in prompts."""
    return catalogs.render_schemas(read_table(spark, data_dir, "db_columns"))


def benchmark_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's prompt from its text, evidence and database schema."""
    prompts = catalogs.with_benchmark_prompts(
        *_tables(spark, data_dir, "bench_questions", "db_columns")
    )
    return prompts.select(
        "question_id", "db_id", "error", "input_text", "prompt", "expected"
    )


BALANCED_BENCHMARK_SAMPLE_SQL = """
WITH turns AS (
    SELECT question_id, db_id,
           row_number() OVER (PARTITION BY db_id ORDER BY md5('42:' || question_id), question_id) AS round_no
    FROM bench_questions
    WHERE db_id IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY round_no, db_id) AS position FROM turns QUALIFY position <= 30
"""


def balanced_benchmark_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 30 questions, drawn round-robin across databases."""
    return balanced_sample(
        read_table(spark, data_dir, "bench_questions").select("question_id", "db_id")
    )


def gold_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag gold queries that sort their final result, which determines whether comparison is order-sensitive."""
    return results.with_gold_order(
        read_table(spark, data_dir, "bench_questions")
    ).select("question_id", "ordered")


def benchmark_gold_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 30 sampled gold queries under the execution guard and return each one's status and result size."""
    questions, db_columns = _tables(spark, data_dir, "bench_questions", "db_columns")
    runs = benchmark.preflight_gold(
        questions,
        db_columns,
        _get_table_layout(data_dir),
        RUNNABLE_SAMPLE,
        CLUSTER_LIMITS,
    )
    return runs.select("question_id", "db_id", "status", "row_count", "column_count")


def benchmark_execution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both variants' queries for the same 30 questions and write a report of text metrics and execution match."""
    tables = _tables(
        spark, data_dir, "bench_questions", "bench_predictions", "db_columns"
    )
    output_dir = new_scratch_path(spark, "benchmark")
    run = benchmark.run_benchmark(
        *tables,
        _get_table_layout(data_dir),
        output_dir,
        RUNNABLE_SAMPLE,
        CLUSTER_LIMITS,
    )
    return run.rows.select(
        "question_id", "variant_name", "db_id", *METRICS, "execution_correct"
    )


def run_dialect_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``DIALECT_REPORTS`` on the data directory's tables under the execution guard and return the result rows."""
    output_dir = new_scratch_path(spark, "results")
    run = benchmark.run_texts(
        spark,
        DIALECT_REPORTS,
        _get_table_layout(data_dir),
        output_dir,
        limits=REPORT_LIMITS,
    )
    label = F.col("cells")[0]["text_value"]
    amount = F.col("cells")[1]["int_value"]
    return run.rows.select("query_no", label.alias("label"), amount.alias("amount"))


RUN_DIALECT_QUERIES_SQL = r"""
SELECT 1 AS query_no, strftime(o_orderdate, '%Y-%m') AS label, count(*) AS amount FROM orders GROUP BY 2
UNION ALL
SELECT 2, if(c_acctbal < 0, 'debt', 'other'), count(*) FROM customer WHERE c_mktsegment = 'BUILDING' GROUP BY 2
UNION ALL
SELECT 3, trunc(p_size / 10)::BIGINT::TEXT, count(*) FROM part WHERE p_type ILIKE 'promo%' GROUP BY 2
UNION ALL
SELECT 4, r_name || '\', length(string_agg(n_name, ',')) FROM nation JOIN region ON n_regionkey = r_regionkey GROUP BY 2
"""


def save_query_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``SAVED_REPORTS``, save the runs and result rows, and return one row per typed result cell."""
    queries = [
        (query_no, "gold", "", sql) for query_no, sql in enumerate(SAVED_REPORTS, 1)
    ]
    queries = create_small_df(
        spark, queries, "question_id bigint, side string, db_id string, text string"
    )
    run = benchmark.save_runs(
        queries,
        _get_table_layout(data_dir),
        new_scratch_path(spark, "runs"),
        REPORT_LIMITS,
    )
    cells = run.rows.select(
        F.col("question_id").cast("int").alias("query_no"),
        "row_no",
        F.posexplode("cells"),
    )
    index_cols = (F.col("row_no") + 1).alias("row_no"), (F.col("pos") + 1).alias(
        "position"
    )
    return cells.select(
        "query_no", *index_cols, "col.int_value", "col.real_value", "col.text_value"
    )


SAVE_QUERY_RUNS_SQL = """
WITH parts AS (
    SELECT sum((p_type = 'PROMO')::INT)::BIGINT AS promoted, sum(if(p_size % 2 <> 0, 1, 0))::BIGINT AS odd,
           max(p_size::BIGINT * 100000000) AS largest, avg((p_size > 25)::INT) AS large
    FROM part
), newest AS (
    SELECT row_number() OVER (ORDER BY max(c_custkey)) AS row_no, arg_max_null(c_name, c_custkey) AS name,
           max(c_custkey) AS id
    FROM customer GROUP BY c_mktsegment
), weekdays AS (
    SELECT dayofweek(o_orderdate + INTERVAL 1 DAY)::TEXT AS day, count(*) AS orders,
           row_number() OVER (ORDER BY day NULLS FIRST) - 2 AS row_no
    FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F' AND o_orderpriority[1] IN ('1', '2')
    GROUP BY day QUALIFY row_no BETWEEN 1 AND 4
)
SELECT 1 AS query_no, 1::BIGINT AS row_no, unnest([1, 2, 3, 4]) AS position,
       unnest([promoted, odd, largest, NULL]) AS int_value, unnest([NULL, NULL, NULL, large]) AS real_value,
       NULL::TEXT AS text_value
FROM parts
UNION ALL SELECT 2, row_no, unnest([1, 2]), unnest([NULL, id]), NULL, unnest([name, NULL]) FROM newest
UNION ALL SELECT 3, row_no, unnest([1, 2]), unnest([NULL, orders]), NULL, unnest([day, NULL]) FROM weekdays
"""


def result_bag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of each saved result with their occurrence counts."""
    return results.build_bag_profile(read_table(spark, data_dir, "result_rows"))


def compare_result_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved predicted result with the gold result as a multiset, reporting missing and extra rows."""
    return results.compare_saved_bags(
        *_tables(spark, data_dir, "query_runs", "result_rows")
    )


def diagnose_wrong_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each saved predicted result differs from the gold result and which columns have mismatched values."""
    return results.diagnose_saved_bags(
        *_tables(spark, data_dir, "query_runs", "result_rows")
    )


def compare_result_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved predicted result with the gold result by row position, reporting mismatches."""
    return results.compare_saved_lists(
        *_tables(spark, data_dir, "query_runs", "result_rows")
    )


def execution_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved run matches the gold result; row order matters only if the gold query sorts."""
    return _load_execution_outcomes(spark, data_dir).drop("db_id")


def accuracy_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both variants' execution accuracy per database."""
    return reports.database_accuracy(_load_execution_outcomes(spark, data_dir))


def benchmark_saved_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of both variants' text metric rates and execution accuracy over all saved runs."""
    return benchmark.report_saved_runs(
        _load_judged_predictions(spark, data_dir), new_scratch_path(spark, "saved-runs")
    ).rows


def schema_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incorrect and correct predictions that the schema guard would have rejected."""
    return reports.guard_audit(
        _load_judged_predictions(spark, data_dir),
        read_table(spark, data_dir, "db_columns"),
    )


def benchmark_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and top failure category per variant and database, and write all other saved-run reports."""
    evaluated_df = _load_judged_predictions(spark, data_dir)
    db_columns = read_table(spark, data_dir, "db_columns")
    return benchmark.analyse_saved_runs(
        evaluated_df, db_columns, new_scratch_path(spark, "analysis")
    ).rows


def guarded_benchmark_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each adapter prediction's correctness with and without fallback to the base model on rejection."""
    table_names = (
        "bench_questions",
        "bench_predictions",
        "db_columns",
        "query_runs",
        "result_rows",
    )
    run = benchmark.report_guarded_accuracy(
        *_tables(spark, data_dir, *table_names), new_scratch_path(spark, "guarded")
    )
    return run.rows.drop("served_sql", "outcome")


def clause_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clause types that are missing, extra or different in each prediction relative to its gold query."""
    return shape_reports.find_mismatched_clauses(
        *_tables(spark, data_dir, "bench_questions", "bench_predictions")
    )


def query_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training records, benchmark questions and each variant's correct predictions per query pattern."""
    records, questions = _tables(
        spark, data_dir, "instruction_records", "bench_questions"
    )
    return shape_reports.compute_pattern_coverage(
        records, questions, _load_execution_outcomes(spark, data_dir)
    )


def schema_linking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the gold queries that reference it and how often each variant omits or adds it."""
    return schema_linking.compute_column_usage(
        *_tables(spark, data_dir, "bench_questions", "bench_predictions", "db_columns")
    )


def error_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each failure category per variant, and write each prediction's category."""
    evaluated_df = _load_judged_predictions(spark, data_dir)
    db_columns = read_table(spark, data_dir, "db_columns")
    return benchmark.categorise_failures(
        evaluated_df, db_columns, new_scratch_path(spark, "categories")
    ).rows


def learned_failure_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each prediction's failure probability with its question held out of training, and save the model."""
    evaluated_df = _load_judged_predictions(spark, data_dir)
    db_columns = read_table(spark, data_dir, "db_columns")
    return benchmark.train_failure_guard(
        evaluated_df, db_columns, new_scratch_path(spark, "failure-guard")
    ).rows


REWRITE_EQUIVALENCE_CHECK_SQL = """
WITH recent AS (SELECT * FROM orders WHERE o_orderdate >= TIMESTAMP '1998-01-01'), matches AS (
    SELECT 'by_customer' AS rewrite, count(DISTINCT o_orderkey) AS original_rows, count(*) AS rewritten_rows
    FROM recent JOIN customer ON c_custkey = o_custkey AND c_mktsegment = 'BUILDING'
    UNION ALL
    SELECT 'by_line', count(DISTINCT o_orderkey), count(*)
    FROM recent JOIN lineitem ON l_orderkey = o_orderkey AND l_returnflag = 'R'
)
SELECT *, 0::BIGINT AS missing_rows, rewritten_rows - original_rows AS extra_rows,
       rewritten_rows = original_rows AS bags_equal
FROM matches
"""


def rewrite_equivalence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether rewriting an IN subquery as an inner join preserves results, for unique and duplicate join keys."""
    orders = recent_orders(spark, data_dir).select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    customers = segment_customer_keys(spark, data_dir)
    returned_items = read_table(spark, data_dir, "lineitem").filter(
        F.col("l_returnflag") == "R"
    )
    returned_order_keys = returned_items.select(F.col("l_orderkey").alias("o_orderkey"))

    def compare_rewrite(
        rewrite_name: str, original_df: DataFrame, rewritten_df: DataFrame
    ) -> DataFrame:
        comparison_df = results.compare_bags(
            *(
                df.select("o_orderkey", "o_totalprice")
                for df in (original_df, rewritten_df)
            )
        )
        column_renames = {"gold_rows": "original_rows", "actual_rows": "rewritten_rows"}
        return comparison_df.select(
            F.lit(rewrite_name).alias("rewrite"), "*"
        ).withColumnsRenamed(column_renames)

    customer_joins = (
        salted_lookup_join(orders, customers, ["o_custkey"], how)
        for how in ("left_semi", "inner")
    )
    lineitem_joins = (
        orders.join(returned_order_keys.distinct(), "o_orderkey", "left_semi"),
        salted_lookup_join(returned_order_keys, orders, ["o_orderkey"], "inner"),
    )
    return compare_rewrite("by_customer", *customer_joins).union(
        compare_rewrite("by_line", *lineitem_joins)
    )


def _tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def _get_table_layout(data_dir: str) -> str:
    return table_path(data_dir, "{table}")


def _load_execution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.compute_execution_outcomes(
        *_tables(spark, data_dir, "bench_questions", "query_runs", "result_rows")
    )


def _load_judged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir, "bench_questions", "bench_predictions")
    return reports.evaluate_predictions(
        *tables, _load_execution_outcomes(spark, data_dir)
    )
