"""Tests for sandboxed query execution and result comparison. All malicious queries are synthetic."""

from __future__ import annotations

import json
import math
import random
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sqlassay.errors import DataError
from sqlassay.jobs import benchmark
from sqlassay.operators import results
from sqlassay.operators.confinement import SandboxedDatabase
from sqlassay.operators.execution import Limits, fetch_queries, run_queries
from sqlassay.operators.generation import load_template_generator
from sqlassay.operators.seed_corpus import build_seed_corpus
from sqlassay.sources.databases import find_tables, resolve_table_location, read_catalog
from sqlassay.sources.json_files import read_questions
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import read_table
from tests.brute_force.benchmark import diagnose_mismatch
from tests.helpers import assert_same_rows, read_json_lines, table

LONG_TIMEOUT_LIMITS = Limits(seconds=120, rows=3)


@pytest.fixture(scope="module")
def harbour(spark, tmp_path_factory):
    """Write the ``harbour`` database (a three-row ships table and a large crates table) and return its parent path."""
    root = tmp_path_factory.mktemp("databases")
    ships_df = create_small_df(
        spark,
        [(1, "Tern", "Oss"), (2, "Auk", "Oss"), (3, "Skua", None)],
        "id int, name string, port string",
    )
    ships_df.write.parquet(f"{root}/harbour/ships")
    spark.range(5_000_000, numPartitions=1).write.parquet(f"{root}/harbour/crates")
    return root


@pytest.fixture(scope="module", params=["files", "catalog"])
def layout(request, spark, harbour):
    """Return the file or catalog location template for ``harbour``, and create tables outside that database."""
    for name in ("outside", "bystander"):
        spark.range(1).write.saveAsTable(name, mode="ignore")
    spark.range(1).createOrReplaceGlobalTempView("shared")
    if request.param == "files":
        return f"{harbour}/{{db_id}}/{{table}}"
    spark.sql("CREATE DATABASE IF NOT EXISTS bench_harbour")
    for name in ("ships", "crates"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS bench_harbour.{name} USING parquet LOCATION '{harbour}/harbour/{name}'"
        )
    return "catalog:bench_{db_id}.{table}"


def get_query_statuses(spark, layout, queries, limits=LONG_TIMEOUT_LIMITS):
    databases = {
        "harbour": {
            name: resolve_table_location(layout, "harbour", name)
            for name in ("ships", "crates", "lost")
        }
    }
    queries_df = create_small_df(
        spark, [("harbour", sql) for sql in queries], "db_id string, sql string"
    )
    return {
        row.sql: row.status
        for row in run_queries(queries_df, "sql", databases, limits).collect()
    }


def test_sandbox_restricts_queries_to_reading_their_own_database(
    spark, harbour, layout
):
    cases = {
        "```sql\nSELECT id, id FROM ships; ;\n```": "ok",
        "WITH s AS (SELECT id FROM ships) SELECT id / 0 FROM s WHERE id > 9 -- none": "ok",
        "SELECT 1 UNION ALL SELECT * FROM (VALUES (2))": "ok",
        "SELECT id FROM crates": "too_many_rows",
        "DROP\nTABLE outside": "refused",
        "WITH s AS (SELECT 1) INSERT\nINTO outside SELECT * FROM s": "refused",
        "SELECT 1; SELECT 2": "refused",
        "SELECT java_method('java.lang.System', 'nanoTime')": "refused",
        None: "refused",
        "SELECT keel FROM ships": "failed",
        "SELECT * FROM lost": "failed",
        "SELECT raise_error('stop') FROM ships": "failed",
        "SELECT * FROM outside": "failed",
        "SELECT (SELECT max(id) FROM default.outside) FROM ships": "failed",
        "WITH o AS (SELECT * FROM IDENTIFIER('out' || 'side')) SELECT * FROM o": "failed",
        "SELECT * FROM range(2)": "failed",
        "SELECT id FROM ships WHERE id IN global_temp.shared": "failed",
        "SELECT id FROM ships s WHERE EXISTS (SELECT 1 FROM ships WHERE id IN (SELECT id FROM outside))": "failed",
        f"SELECT * FROM parquet.`{harbour}/harbour/ships`": "failed",
    }
    assert get_query_statuses(spark, layout, cases) == cases
    assert spark.table("outside").count() == 1


def test_parser_differences_between_spark_and_safety_checks_are_not_exploitable(
    spark, layout
):
    obfuscated_queries = [
        r"WITH s AS (SELECT 'a\'' x) INSERT/**/INTO bystander SELECT 5 --')",
        "WITH s AS (SELECT 1 /* /* */ ' */) INSERT\nINTO bystander SELECT 6 --')",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'nanoTime')",
        "SELECT * FROM (VALUES (IDENTIFIER('reflect')('java.lang.System', 'setProperty', 'guard.test', 'reached')))",
        "SELECT TRANSFORM(id) USING 'cat' FROM ships",
        "SELECT 1 WHERE EXISTS (SELECT TRANSFORM(id) USING 'cat' FROM ships)",
    ]
    assert set(get_query_statuses(spark, layout, obfuscated_queries).values()) <= {
        "failed",
        "refused",
    }
    # The benchmark dialect parses these payloads as a comment and a string literal, so they must run as such.
    harmless_cases = {
        "WITH s AS (SELECT 1) --\rINSERT\tINTO bystander\nSELECT 7": (
            7,
            None,
            None,
            None,
        ),
        r"SELECT 'a\'', java_method(0) --'": (
            None,
            None,
            r"a\', java_method(0) --",
            None,
        ),
    }
    queries_df = create_small_df(
        spark, [("harbour", sql) for sql in harmless_cases], "db_id string, sql string"
    )
    assert {
        row.sql: row.cells[0]
        for row in fetch_queries(queries_df, "sql", {}, LONG_TIMEOUT_LIMITS)[
            1
        ].collect()
    } == harmless_cases
    assert spark.table("bystander").count() == 1
    assert spark._jvm.System.getProperty("guard.test") is None


def test_sandbox_blocks_java_calls_and_scripts_independently_of_dialect_checks(spark):
    database = SandboxedDatabase(spark, {})
    for query in (
        "SELECT IDENTIFIER('reflect')('java.lang.System', 'nanoTime')",
        "SELECT TRANSFORM(1) USING 'cat'",
    ):
        with pytest.raises((PySparkException, PermissionError)):
            database.plan(query).collect()


def test_query_is_cancelled_on_timeout(spark, layout):
    slow_query = "SELECT max(length(upper(printf('%20000d', id)))) FROM crates"
    queries_df = create_small_df(
        spark,
        [("harbour", slow_query), ("harbour", "SELECT 1")],
        "db_id string, sql string",
    )
    databases = {
        "harbour": {"crates": resolve_table_location(layout, "harbour", "crates")}
    }
    start_time = time.monotonic()
    runs_df = run_queries(
        queries_df, "sql", databases, Limits(seconds=3, concurrent_queries=1)
    )
    actual = {run.sql: (run.status, run.error_text) for run in runs_df.collect()}
    assert actual == {
        slow_query: ("failed", "The query took more than 3 seconds."),
        "SELECT 1": ("ok", None),
    }
    assert time.monotonic() - start_time < 60


def test_catalog_view_does_not_expose_its_base_table(spark):
    spark.range(5).write.saveAsTable("payroll")
    spark.sql("CREATE DATABASE bench_office")
    spark.sql(
        "CREATE VIEW bench_office.staff AS SELECT id FROM default.payroll WHERE id < 2"
    )
    cases = {
        "SELECT * FROM staff": 2,
        "SELECT * FROM staff, default.payroll LIMIT 1": None,
    }
    queries_df = create_small_df(
        spark, [("office", sql) for sql in cases], "db_id string, sql string"
    )
    databases = {
        "office": find_tables(
            spark, "catalog:spark_catalog.bench_{db_id}.{table}", "office"
        )
    }
    assert (
        dict(
            run_queries(queries_df, "sql", databases, LONG_TIMEOUT_LIMITS)
            .select("sql", "row_count")
            .collect()
        )
        == cases
    )


@pytest.fixture(scope="module")
def buoys(spark, tmp_path_factory):
    """Write small Parquet tables with a unique ``id`` and a constant ``kind``, and return their paths by name."""
    root = tmp_path_factory.mktemp("buoys")
    row_counts = {"many": 100_000, "few": 1000}
    for name, row_count in row_counts.items():
        spark.range(row_count, numPartitions=1).selectExpr(
            "int(id)", "7 AS kind"
        ).write.parquet(f"{root}/{name}")
    return {name: f"{root}/{name}" for name in row_counts}


def build_self_join_query(table_name, join_key, num_joins):
    joins = (
        f"JOIN {table_name} t{i} " + (f"USING ({join_key})" if join_key else "")
        for i in range(num_joins)
    )
    return f"SELECT count(*) FROM {table_name} {' '.join(joins)}"


def test_only_low_fanout_joins_are_broadcast(spark, buoys, capsys):
    database = SandboxedDatabase(spark, buoys)
    cases = {
        build_self_join_query("many", "id", 3): True,
        build_self_join_query("few", "kind", 1): True,
        build_self_join_query("many", "kind", 1): False,
        build_self_join_query("few", "kind", 2): False,
        f"SELECT ({build_self_join_query('many', 'kind', 1)})": False,
        "SELECT count(*) FROM many a JOIN many b ON a.id % 2 = b.id % 2": False,
    }
    for query, is_broadcast in cases.items():
        database.plan(query).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast, query


@pytest.mark.parametrize(
    "join", [("many", None, 2), ("many", "kind", 2), ("few", "kind", 5)], ids=str
)
def test_cancelling_exploding_join_leaves_no_running_tasks(spark, buoys, join):
    queries_df = create_small_df(
        spark, [("", build_self_join_query(*join))], "db_id string, q string"
    )
    run = run_queries(queries_df, "q", {"": buoys}, Limits(seconds=6)).first()
    assert (run.status, run.error_text) == (
        "failed",
        "The query took more than 6 seconds.",
    )

    def count_running_tasks():
        executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
        return sum(executor.numRunningTasks() for executor in executors)

    deadline = time.monotonic() + 10
    while count_running_tasks() and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not count_running_tasks()


def test_queries_run_in_benchmark_dialect(spark, harbour, tmp_path):
    cases = {
        'SELECT name FROM ships WHERE "id" = 1': [["Tern"]],
        'SELECT "name", s."port", [id] FROM "ships" s WHERE name IN ("Auk", "Puffin")': [
            ["Auk", "Oss", 2]
        ],
        'SELECT id AS "my ""id""" FROM ships WHERE port = "Oss" ORDER BY "my ""id""" DESC': [
            [2],
            [1],
        ],
        r"SELECT 'it''s \n', count(*) FROM ships WHERE name <> 'a\'": [[r"it's \n", 3]],
        "SELECT 7/2, -7/2, 7.0/2, 7/2/2.0, 9/(5/2), 1/0, 1e1/4": [
            [3, -3, 3.5, 1.5, 4, None, 2.5]
        ],
        "SELECT CAST(sum(id) AS REAL) / 4, sum(id) / 4, avg(id) / 4, CAST(7 AS TEXT) FROM ships": [
            [1.5, 1, 0.5, "7"]
        ],
        "SELECT id/2, count(*) FROM ships GROUP BY id/2 ORDER BY avg(id)/2 DESC": [
            [1, 2],
            [0, 1],
        ],
        r"SELECT name, 'É' LIKE 'é', 'a\b' LIKE 'A\_' FROM ships WHERE name LIKE 't%' || 'N'": [
            ["Tern", 0, 1]
        ],
        "SELECT '5%' LIKE '5!%' ESCAPE '!', 'a.c' NOT LIKE 'A.C', x'0a'": [
            [1, 0, b"\n"]
        ],
        "SELECT IIF(port = 'Oss', 'home', 'away'), max(id, 2) FROM ships WHERE id > 2": [
            ["away", 3]
        ],
        "SELECT group_concat(port), group_concat(port, ' '), group_concat(DISTINCT port) FROM ships": [
            ["Oss,Oss", "Oss Oss", "Oss"]
        ],
        "SELECT strftime('%Y-%mT%H', '2025-03-09 02:30:00'), julianday('2000-01-02')": [
            ["2025-03T02", 2451545.5]
        ],
        "SELECT total(id) FROM ships WHERE id > 9": [[0.0]],
    }
    error_cases = {
        'SELECT s."x" FROM ships s': "failed",
        "DROP ships": "refused",
        "SELECT 1 FROM crates": "too_many_rows",
    }
    layout = f"{harbour}/{{db_id}}/{{table}}"
    run = benchmark.run_texts(
        spark,
        [*error_cases, *cases],
        layout,
        tmp_path,
        "harbour",
        None,
        LONG_TIMEOUT_LIMITS,
    )
    assert {
        row.text: row.status for row in run.table("runs").collect()
    } == error_cases | dict.fromkeys(cases, "ok")
    actual = {}
    for row in run.rows.join(run.table("runs"), "query_no").orderBy("row_no").collect():
        values = [
            next((value for value in cell if value is not None), None)
            for cell in row.cells
        ]
        actual.setdefault(row.text, []).append(values)
    assert actual == cases


def test_saved_runs_produce_outcomes_and_reruns_upsert_by_key(spark, layout, tmp_path):
    gold_queries = [
        "SELECT name, id / 2.0 FROM ships ORDER BY id DESC",
        "SELECT port FROM ships WHERE id > 9",
    ]
    questions_df = table(
        spark,
        "bench_questions",
        [(i, "harbour", None, None, sql) for i, sql in enumerate(gold_queries)],
    )
    predictions = [
        (0, "base", "SELECT name, id * 0.5 FROM ships ORDER BY id"),
        (0, "adapter", "SELECT keel FROM ships"),
        (1, "base", "DROP TABLE ships"),
        (1, "adapter", "SELECT id FROM crates"),
    ]

    def save_and_reload(queries_df):
        output_dir = benchmark.save_runs(
            queries_df, layout, tmp_path, LONG_TIMEOUT_LIMITS
        ).folder
        runs_df, rows_df = (
            read_table(spark, output_dir, name)
            for name in ("query_runs", "result_rows")
        )
        outcomes_df = results.compute_execution_outcomes(
            questions_df, runs_df, rows_df
        ).orderBy("question_id", F.desc("variant_name"))
        runs_by_key = {run[:2]: run for run in runs_df.collect()}
        return (
            runs_by_key,
            sorted(rows_df.collect()),
            [row.outcome for row in outcomes_df.collect()],
        )

    queries_df = benchmark.build_queries_to_run(
        questions_df, table(spark, "bench_predictions", predictions)
    )
    runs, rows, outcomes = save_and_reload(queries_df)
    assert outcomes == ["wrong_order", "run_failed", "run_failed", "run_failed"]
    assert rows[3] == (
        0,
        "gold",
        0,
        [(None, None, "Skua", None), (None, 1.5, None, None)],
    )
    assert (
        all(run.started_at and run.elapsed_ms >= 0 for run in runs.values())
        and len(runs) == 6
    )
    for key, expected_error in {
        (0, "adapter"): "`keel`",
        (1, "base"): "refused",
        (1, "adapter"): "than 3 rows",
    }.items():
        assert expected_error in runs[key].error_text

    rerun_queries = [
        (0, "base", "harbour", "SELECT 1"),
        (1, "base", "harbour", "SELECT 1 WHERE 0"),
    ]
    updated_runs, updated_rows, outcomes = save_and_reload(
        create_small_df(spark, rerun_queries, queries_df.schema)
    )
    assert outcomes == ["wrong_rows", "run_failed", "correct", "run_failed"]
    assert (
        updated_rows[1:] == rows[3:]
        and updated_runs[0, "gold"] == runs[0, "gold"]
        and len(updated_runs) == 6
    )
    with pytest.raises(ValueError, match="share"):
        save_and_reload(queries_df.union(queries_df))


def test_seed_corpus_queries_run_against_their_source_tables(spark, layout):
    catalog_df = read_catalog(
        spark, layout, ["harbour", "*", "../harbour", "harbour`.`ships"]
    )
    assert catalog_df.count() == 4
    outputs = [
        row.output_text
        for row in build_seed_corpus(
            catalog_df.filter("table_name = 'ships'")
        ).collect()
    ]
    queries = [output for output in outputs if output.startswith(("SELECT", "WITH"))]
    assert len(queries) >= 4 and set(
        get_query_statuses(spark, layout, queries).values()
    ) == {"ok"}


def test_benchmarks_two_generators_without_a_catalog(spark, harbour, tmp_path):
    def generate_count_query(record):
        return (
            'SELECT count("port") FROM "ships"'
            if '"port" STRING' in record["schema"]
            else None
        )

    questions_df = table(
        spark,
        "bench_questions",
        [(1, "harbour", "How many have a port?", None, "SELECT 2")],
    )
    generator_loaders = load_template_generator, lambda: generate_count_query
    layout = f"{harbour}/{{db_id}}/{{table}}"
    run = benchmark.benchmark_generators(
        questions_df,
        *generator_loaders,
        None,
        layout,
        tmp_path,
        limits=LONG_TIMEOUT_LIMITS,
    )
    assert [
        run.report[variant]["execution_accuracy"] for variant in ("base", "adapter")
    ] == [0.0, 1.0]
    with pytest.raises(ValueError, match="live"):
        benchmark.Sampling(size=10**6)


@pytest.mark.parametrize(
    "limit", [{"seconds": 0}, {"rows": 0}, {"concurrent_queries": 0}]
)
def test_limits_must_be_positive(limit):
    with pytest.raises(ValueError):
        Limits(**limit)


def test_benchmark_from_json_checks_row_order_only_when_gold_has_order_by(
    spark, harbour, tmp_path
):
    gold_queries = [
        "SELECT name FROM ships ORDER BY id",
        "SELECT port FROM ships",
        "SELECT count(*) FROM ships",
    ]
    prediction_pairs = [
        (
            "SELECT name FROM ships ORDER BY id DESC",
            "SELECT name AS n FROM ships ORDER BY -id DESC",
        ),
        ("SELECT DISTINCT port FROM ships", "SELECT port FROM ships ORDER BY name"),
        ("SELECT '3'", "SELECT 3.000000001"),
    ]
    questions = [
        dict(db_id="harbour", question_id=i, question=" Q? ", evidence="Hint", SQL=sql)
        for i, sql in enumerate(gold_queries)
    ]
    (tmp_path / "questions.json").write_text(json.dumps(questions, indent=2))
    predictions = [
        (i, variant, sql)
        for i, pair in enumerate(prediction_pairs)
        for variant, sql in zip(("base", "adapter"), pair)
    ]
    inputs = (
        read_questions(spark, tmp_path / "questions.json"),
        table(spark, "bench_predictions", predictions),
        table(spark, "db_columns", [("harbour", "ships", 0, "id", "INT")]),
        f"{harbour}/{{db_id}}/{{table}}",
        tmp_path / "report",
    )
    run = benchmark.run_benchmark(*inputs, limits=LONG_TIMEOUT_LIMITS)
    assert [
        run.report[variant]["execution_accuracy"] for variant in ("base", "adapter")
    ] == [0.0, 1.0]
    adapter_results = read_json_lines(run.path("results", "variant_name=adapter"))
    assert len(adapter_results) == 3
    assert (
        'Q?\nEvidence: Hint\n\n### Schema:\nCREATE TABLE "ships" ("id" INT)'
        in adapter_results[0]["prompt"]
    )
    with pytest.raises(DataError):
        benchmark.run_benchmark(*inputs, benchmark.Sampling(databases=("elsewhere",)))


@pytest.mark.parametrize(
    ("gold", "actual", "equal"),
    [
        ("1 AS a, 'x' AS b", "1.0D AS b, 'x' AS a", True),
        ("0.1D + 0.2D, -0.0D, 0.999999999D, true", "0.3, 0, 1, 1", True),
        ("x'0AFF', double('NaN')", "'0aff', NULL", True),
        ("9007199254740993", "9007199254740993.0", True),
        ("9007199254740993", "9007199254740992D", False),
        ("1", "'1'", False),
        ("1, 2", "2, 1", False),
        ("1", "1, NULL", False),
        ("'a,1:b'", "'a', 'b'", False),
        ("NULL", "''", False),
        ("1.00000001D", "1", False),
        ("double('inf')", "1e308", False),
    ],
)
def test_compare_bags_matches_columns_by_position_and_value(spark, gold, actual, equal):
    comparison_df = results.compare_bags(
        spark.sql(f"SELECT {gold}"), spark.sql(f"SELECT {actual}")
    )
    assert comparison_df.collect() == [(1, 1, int(not equal), int(not equal), equal)]


def test_compare_lists_matches_sorted_rows_by_position(spark):
    gold_df = spark.range(5000, numPartitions=5).orderBy(F.desc("id"))
    actual_df = (
        spark.range(2, 5000)
        .select(F.col("id").cast("double"))
        .replace(4990.0, 4990.5)
        .orderBy(F.desc("id"))
    )
    assert results.compare_lists(gold_df, gold_df).collect() == [(0, None, True)]
    assert results.compare_lists(gold_df, actual_df).collect() == [(3, 10, False)]


def test_bag_profile_groups_rows_by_normalized_value(spark):
    groups = [
        [None, []],
        [[None], [(None,) * 4], [(None, math.nan, "ignored", None)]],
        [
            [(1, 2.0, "3", None)],
            [(None, 1.0, None, None)],
            [(None, 0.999999999, None, None)],
        ],
        [[(None, None, "ff", b"\0")], [(None, None, None, b"\xff")]],
        [[(0, None, None, None)], [(None, -1e-20, None, None)]],
        [[(-(2**63), None, None, None)], [(None, -(2.0**63), None, None)]],
        [[(2**63 - 1, None, None, None)]],
        [[(None, 2.0**63, None, None)]],
    ]
    rows = [
        (1, "gold", 10 * group_idx + i, cells)
        for group_idx, members in enumerate(groups)
        for i, cells in enumerate(members)
    ]
    expected = [
        (10 * group_idx, len(members), len(members[0] or []))
        for group_idx, members in enumerate(groups)
    ]
    assert_same_rows(
        results.build_bag_profile(table(spark, "result_rows", rows)).drop(
            *results.RUN_KEY_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_runs", [0, 10])
def test_execution_outcomes_at_and_over_row_limit(spark, monkeypatch, broadcast_runs):
    monkeypatch.setattr(results, "MAX_BROADCAST_RUNS", broadcast_runs)
    values_by_question = {
        1: ([1, 2, 3], [1, 2, 3], [1, 2, 3, 3]),
        2: ([1, 2, 3, 4], [1, 2, 3, 4], []),
        3: ([1, 2], [2, 1], [1, 1]),
        4: ([], [], [None]),
        5: ([None], [None], [None, None]),
    }
    runs = [
        (question_id, side, values)
        for question_id, sides in values_by_question.items()
        for side, values in zip(results.RESULT_SIDES, sides)
    ]
    rows = [
        (*run_key, row_no, value and [(value, None, None, None)])
        for *run_key, values in runs
        for row_no, value in enumerate(values)
    ]
    outcomes_df = results.compute_execution_outcomes(
        table(
            spark,
            "bench_questions",
            [
                (question_id, None, None, None, "SELECT 1 ORDER BY 1")
                for question_id in range(7)
            ],
        ),
        table(
            spark, "query_runs", [(*run_key, None, None, None) for *run_key, _ in runs]
        ),
        table(spark, "result_rows", rows),
        max_rows=3,
    )
    assert [
        row.outcome
        for row in outcomes_df.orderBy("question_id", F.desc("variant_name")).collect()
    ] == [
        *(
            "correct",
            "too_many_rows",
            "gold_failed",
            "gold_failed",
            "wrong_order",
            "wrong_rows",
        ),
        *("correct", "wrong_rows", "correct", "wrong_rows"),
    ]


def test_saved_rows_are_ordered_by_arbitrary_row_numbers(spark):
    rows_by_question = {
        1: ([(1, 7), (2, 8)], [(90, 8), (-4, 7)], [(2, 7), (1, 8)]),
        2: ([(1, 7), (2, 8)], [(5, 8), (None, 7)], [(5, 7), (None, 8)]),
        3: ([(1, 7), (1, 7)], [(1, 7), (2, 7)], [(1, 7)]),
        None: ([(1, 7)], [(1, 7)], [(1, 7)]),
    }
    runs = [
        (question_id, side, rows)
        for question_id, sides in rows_by_question.items()
        for side, rows in zip(results.RESULT_SIDES, sides)
    ]
    runs += [(1, None, [(1, 9)]), (4, "other", [(1, 9)])]
    rows = [
        (*run_key, row_no, [(value, None, None, None)])
        for *run_key, run_rows in runs
        for row_no, value in run_rows
    ]
    questions = [
        (question_id, None, None, None, "SELECT 1 ORDER BY 1")
        for question_id in (*rows_by_question, 4, 5)
    ]
    outcomes_df = results.compute_execution_outcomes(
        table(spark, "bench_questions", questions),
        table(
            spark,
            "query_runs",
            [(*run_key, None, None, None) for *run_key, _ in runs * 2],
        ),
        table(spark, "result_rows", rows).repartition(3),
    )
    assert [
        row.outcome
        for row in outcomes_df.orderBy("question_id", F.desc("variant_name")).collect()
    ] == [
        *(
            "correct",
            "wrong_order",
            "correct",
            "wrong_order",
            "correct",
            "wrong_rows",
            "gold_failed",
            "gold_failed",
        )
    ]


def test_diagnosis_distinguishes_all_mismatch_causes(spark):
    rng = random.Random(2)

    def generate_random_result():
        widths = rng.choices([2] * 9 + [0, 3], k=rng.randrange(4))
        return [tuple(rng.choices([1, 2, None], k=width)) for width in widths]

    rows_by_run = {
        (question_id, side): generate_random_result()
        for question_id in range(400)
        for side in results.RESULT_SIDES
    }
    rows = [
        (*run_key, row_no, [(value, None, None, None) for value in row])
        for run_key in rows_by_run
        for row_no, row in enumerate(rows_by_run[run_key])
    ]
    expected = [
        (
            question_id,
            side,
            *diagnose_mismatch(rows_by_run[question_id, "gold"], actual),
        )
        for (question_id, side), actual in rows_by_run.items()
        if sorted(map(repr, actual))
        != sorted(map(repr, rows_by_run[question_id, "gold"]))
    ]
    runs_df = table(
        spark, "query_runs", [(*run_key, None, None, None) for run_key in rows_by_run]
    )
    assert len({cause for _, _, cause, _ in expected}) == 8
    assert_same_rows(
        results.diagnose_saved_bags(runs_df, table(spark, "result_rows", rows)),
        expected,
    )
