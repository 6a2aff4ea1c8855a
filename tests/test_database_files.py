"""Tests for importing SQLite files, using SQLite's own results as the reference. All databases are synthetic."""

from __future__ import annotations

import json
import random
import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sqlassay.cli import main
from sqlassay.errors import DataError
from sqlassay.jobs.benchmark import run_texts
from sqlassay.jobs.databases import import_databases
from sqlassay.operators.execution import Limits
from sqlassay.sources.database_files import list_tables, read_ranges, compute_row_ranges
from sqlassay.sources.outputs import get_latest_published_run
from sqlassay.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.test_dialect import RANDOM_QUERIES

HARBOUR_DB_SCRIPT = """
    CREATE TABLE ships (id INTEGER PRIMARY KEY AUTOINCREMENT, "name (short)" CHAR(9), built INT, tons REAL, flag BLOB);
    INSERT INTO ships VALUES (1, 'Tern', 1998, 12.5, x'00ff'), (2, 'Skúa', '', 3, NULL), (7, NULL, 2005, NULL, x''),
        (8, '12', 'n/a', -0.25, NULL), (9, '', NULL, 1, NULL), (10, 'Auk', 1998, 2, NULL);
    CREATE TABLE "port fees" (port TEXT PRIMARY KEY, fee DECIMAL(6, 2), twice AS (length(port) * 2)) WITHOUT ROWID;
    INSERT INTO "port fees" VALUES ('Oss', 7), ('Urk', 2.5), ('Ede', 7.0), ('Goes', 1998);
    CREATE TABLE wrecks (ship INT, place TEXT, depth DOUBLE);
    CREATE TABLE marks (RowId TEXT);
    INSERT INTO marks VALUES ('b'), ('b'), (NULL), ('a'), ('b');
    CREATE VIEW old AS SELECT * FROM ships;
"""
QUERIES = [
    "SELECT * FROM ships ORDER BY id",
    'SELECT * FROM "port fees" ORDER BY port',
    "SELECT count(*), max(place) FROM wrecks",
    "SELECT rowid, count(*) FROM marks GROUP BY 1 ORDER BY 1",
    "SELECT built, typeof(built), count(*) FROM ships GROUP BY built ORDER BY built",
    "SELECT built > 2000, built = '1998', built IN ('2005', ''), built LIKE '19%' FROM ships ORDER BY id",
    "SELECT built / 10, built || '!', length(built), CAST(built AS REAL) FROM ships ORDER BY id",
    "SELECT min(built), max(built), avg(built), count(DISTINCT built) FROM ships",
    "SELECT sum(fee), sum(fee / 2), count(DISTINCT fee) FROM [port fees] WHERE fee BETWEEN 2 AND 7",
    "SELECT [name (short)], port FROM ships JOIN [port fees] ON fee = built OR fee = id ORDER BY 1, 2",
    "SELECT id = '7' FROM (SELECT coalesce(id, 'none') AS id FROM ships) ORDER BY 1",
]


def database(path, script, rows=()):
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript(script)
        for row in rows:
            connection.execute("INSERT INTO t VALUES (?, ?)", row)
    return path


@pytest.fixture(scope="module")
def harbour(tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    database(
        root / "inland" / "inland.sqlite",
        "CREATE TABLE ships (name); INSERT INTO ships VALUES ('Barge')",
    )
    return database(root / "harbour" / "harbour.sqlite", HARBOUR_DB_SCRIPT)


@pytest.fixture(scope="module")
def imported(spark, harbour, tmp_path_factory):
    original_bytes = harbour.read_bytes()
    run = import_databases(
        spark,
        f"{harbour.parents[1]}/*/*.sqlite",
        tmp_path_factory.mktemp("imported"),
        2,
    )
    assert harbour.read_bytes() == original_bytes and list(
        harbour.parent.iterdir()
    ) == [harbour]
    return run


def run_on_spark_and_sqlite(import_run, db_path, queries, output_dir):
    """Run each query on the imported tables and on the source file, returning (query, Spark rows, SQLite rows)."""
    layout = import_run.report["table_layout"]
    run = run_texts(
        import_run.spark,
        queries,
        layout,
        output_dir,
        db_path.stem,
        limits=Limits(seconds=600),
    )
    assert [
        (row.text, row.error_text)
        for row in run.table("runs").collect()
        if row.error_text
    ] == []
    spark_results = [[] for _ in queries]
    for row in run.rows.orderBy("row_no").collect():
        values = (
            next((value for value in cell if value is not None), None)
            for cell in row.cells
        )
        spark_results[row.query_no - 1].append(tuple(values))
    with closing(sqlite3.connect(db_path)) as connection:
        return [
            (query, rows, connection.execute(query).fetchall())
            for query, rows in zip(queries, spark_results)
        ]


def test_query_rows_and_types_match_sqlite(harbour, imported, tmp_path):
    for query, rows, expected in run_on_spark_and_sqlite(
        imported, harbour, QUERIES, tmp_path
    ):
        assert repr(rows) == repr(expected), query


def test_random_expressions_on_mixed_type_columns_match_sqlite(spark, tmp_path):
    script = """
        CREATE TABLE ships (id INT, name TEXT, port TEXT, tons REAL, code NUMERIC, crew INT);
        INSERT INTO ships VALUES (1, 'Tern', 'Oss', 12.5, 7, 300), (2, '4', 'Oss', '', '12abc', 0),
            (3, 'Skúa', NULL, NULL, 2.5, ''), (4, '2.5', 'Urk', -0.25, NULL, NULL), (5, '', 'Urk', 3e-5, 'Oss', 'n/a')
    """
    db_path = database(tmp_path / "fleet.db", script)
    queries = [
        *RANDOM_QUERIES,
        "SELECT CAST(tons AS INTEGER), tons % 2, tons * 1e5 FROM ships ORDER BY id",
    ]
    for query, rows, expected in run_on_spark_and_sqlite(
        import_databases(spark, db_path, tmp_path / "db"), db_path, queries, tmp_path
    ):
        assert rows == [*map(pytest.approx, expected)], query


def test_infers_column_types_from_values_and_catalogs_declared_types(spark, imported):
    assert (imported.report["tables"], imported.report["rows"]) == (5, 16)
    columns_df = imported.rows.filter(
        F.col("column_name").isin("built", "flag", "fee", "twice", "depth", "name")
    )
    assert_same_rows(
        columns_df.select(
            "db_id",
            "column_name",
            "integers",
            "reals",
            "texts",
            "blobs",
            "nulls",
            "stored_as",
        ),
        [
            ("harbour", "built", 3, 0, 2, 0, 1, "mixed"),
            ("harbour", "flag", 0, 0, 0, 2, 4, "binary"),
            ("harbour", "fee", 3, 1, 0, 0, 0, "mixed"),
            ("harbour", "twice", 4, 0, 0, 0, 0, "bigint"),
            ("harbour", "depth", 0, 0, 0, 0, 0, "double"),
            ("inland", "name", 0, 0, 1, 0, 0, "string"),
        ],
    )
    fee_columns_df = read_table(spark, imported.folder, "db_columns").filter(
        "table_name = 'port fees'"
    )
    assert_same_rows(
        fee_columns_df.select("ordinal", "data_type"),
        enumerate(["TEXT", "DECIMAL(6, 2)", ""]),
    )


def test_skewed_row_ids_are_read_exactly_once_in_bounded_ranges(spark, tmp_path):
    rng = random.Random(1)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(900),
        *range(10**15, 10**15 + 900, 3),
        *rng.choices(range(2**62), k=5),
    }
    rows = [(row_id, "x" * (3_000_000 if row_id in (5, 6, 7) else 1)) for row_id in ids]
    path = database(
        tmp_path / "wide.db", "CREATE TABLE t (id INTEGER PRIMARY KEY, note TEXT)", rows
    )
    ranges_df = compute_row_ranges(spark, list_tables(spark, path), 200)
    sizes = [
        sum(id_range.low <= row_id <= id_range.high for row_id in ids)
        for id_range in ranges_df.collect()
    ]
    assert max(sizes) <= 200 and sum(sizes) == len(ids)
    actual_df = read_ranges(ranges_df).selectExpr(
        "cells[0].int_value", "length(cells[1].text_value)"
    )
    assert_same_rows(actual_df, [(row_id, len(note)) for row_id, note in rows])


def test_cli_imports_invalid_utf8_and_mixed_blob_text_columns(spark, tmp_path, capsys):
    # The first text value is deliberately invalid UTF-8.
    script = "CREATE TABLE t (a, b); INSERT INTO t VALUES (CAST(x'61ff' AS TEXT), x'AB'), ('b', 'c')"
    assert (
        main(
            [
                "import-databases",
                str(database(tmp_path / "odd.db", script)),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    df = spark.read.parquet(
        json.loads(capsys.readouterr().out)["table_layout"].format(
            db_id="odd", table="t"
        )
    )
    assert_same_rows(df.select("a", "b.text"), [("a�", "ab"), ("b", "c")])


def test_database_without_tables_produces_empty_catalog(spark, tmp_path):
    run = import_databases(
        spark,
        database(tmp_path / "bare.db", "PRAGMA user_version = 1"),
        tmp_path / "out",
    )
    assert run.report["rows"] == 0 and run.rows.collect() == []


def test_rejects_invalid_sources_without_publishing(spark, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(DataError, match="at least one file"):
        import_databases(spark, tmp_path / "*.db", output_dir)
    with pytest.raises(DataError, match="folder"):
        import_databases(
            spark,
            database(tmp_path / "sly.db", 'CREATE TABLE "../../up" (a)'),
            output_dir,
        )
    with closing(sqlite3.connect(tmp_path / "busy.db")) as writer, pytest.raises(
        DataError, match="holds changes"
    ):
        writer.executescript("PRAGMA journal_mode = WAL; CREATE TABLE t (a)")
        import_databases(spark, tmp_path / "busy.db", output_dir)
    (tmp_path / "prose.db").write_text("This is no database. " * 99)
    with pytest.raises(PythonException, match="prose.db can't be read"):
        import_databases(spark, tmp_path / "prose.db", output_dir)
    assert get_latest_published_run(spark, output_dir) is None
