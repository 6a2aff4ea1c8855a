"""Tests for SQL identifier extraction, checked against a reference parser, and the resulting grounding verdicts."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from sqlassay.functions.grounding import ground, rejection
from sqlassay.functions.offences import first_offence
from sqlassay.functions.query_names import query_names
from sqlassay.functions.token_line import token_line
from sqlassay.operators.catalog_grounding import with_catalog_verdict
from sqlassay.operators.catalogs import render_schemas
from sqlassay.sources.small_tables import create_small_df
from tests.brute_force import names as slow
from tests.helpers import apply, assert_same_rows, table
from tests.random_queries import generate_random_queries

QUERIES = """
SELECT a, b c, d AS e, f + 1 g, 'x' h, count(*) n FROM t
SELECT t.*, u.a FROM t, u, main.v w WHERE w.b = main.v.c
SELECT a FROM (SELECT a FROM t, u) s, v WHERE b IN (SELECT b FROM w x, y)
SELECT a FROM t JOIN u ON f(t.a, u.b) = 1 AND c, v LEFT OUTER JOIN w AS z USING (k, m)
SELECT a FROM (t JOIN u ON t.k = u.k) CROSS JOIN v NATURAL FULL JOIN w
SELECT a FROM t, ((u p JOIN v q ON p.k = q.k) INNER JOIN w ON w.k = p.k)
WITH RECURSIVE r (n, m) AS (SELECT 1, 2 UNION ALL SELECT n + 1, m FROM r WHERE n < 5) SELECT x.n FROM r x
WITH p AS MATERIALIZED (SELECT a FROM t), q AS NOT MATERIALIZED (SELECT a FROM p) SELECT a FROM q
SELECT EXTRACT(YEAR FROM born), SUBSTRING(name FROM 2 FOR size), TRIM(BOTH 'x' FROM code) FROM t
SELECT CAST(a AS DECIMAL(10, 2)), CAST(b AS DOUBLE PRECISION) c, d::INTEGER, e::VARCHAR(3) f FROM t
SELECT CAST(a AS TIMESTAMP WITH TIME ZONE), b AT TIME ZONE 'UTC' FROM t
SELECT a FROM t WHERE a IS NOT DISTINCT FROM b AND c IS DISTINCT FROM d
SELECT a IS DISTINCT FROM b FROM t
SELECT sum(a) OVER (PARTITION BY b ORDER BY c DESC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) s FROM t
SELECT sum(a) OVER (ORDER BY c RANGE UNBOUNDED PRECEDING EXCLUDE NO OTHERS) FROM t
SELECT sum(a) OVER w, max(a) OVER v m FROM t WINDOW w AS (PARTITION BY b), v AS (w ORDER BY c)
SELECT count(*) FILTER (WHERE a > 1) n, percentile_cont(0.5) WITHIN GROUP (ORDER BY b) FROM t
SELECT date, year, first, rows, range, key, value, count, rank, match, time FROM t WHERE range BETWEEN 1 AND 5
SELECT a FROM t WHERE d > DATE '2020-01-01' - INTERVAL '3' DAY AND e < TIMESTAMP '2020-01-01' + INTERVAL 2 HOUR
SELECT CASE a WHEN 1 THEN b ELSE date END c, CASE WHEN d THEN NULL END AS e FROM t
SELECT "A b", "x""y" AS "Out", `T`.`c d`, "select" FROM "My.Table" AS "T" WHERE e = "Some value"
SELECT a /* FROM hidden */ FROM t -- JOIN other
SELECT 'FROM x', 1.5e3, .5, 10. FROM t WHERE a NOT LIKE 'b%' ESCAPE '!' AND b NOT BETWEEN c AND d
SELECT DISTINCT a FROM t GROUP BY a, b HAVING max(c) > 1 ORDER BY d ASC, e LIMIT 3 OFFSET 2
SELECT a FROM t OFFSET 2 ROWS FETCH FIRST 3 ROWS ONLY
SELECT DISTINCT ON (a) b, c FROM t
SELECT a FROM t UNION SELECT b FROM u INTERSECT (SELECT c FROM v) EXCEPT SELECT d FROM w ORDER BY 1
SELECT (SELECT max(b) FROM u WHERE u.k = t.k) m, a FROM t WHERE NOT EXISTS (SELECT 1 FROM v) AND a > ALL (SELECT 1)
SELECT v.x FROM (VALUES (1, 2)) AS v (x, y), t, LATERAL (SELECT t.a) l
SELECT t . a, left(b, 1), right(c, 2), replace(d, 'a', 'b'), a * e FROM t
SELECT a FROM t GROUP BY ROLLUP (a, b), GROUPING SETS ((c), ())
SELECT Größe, ΟΔΟΣ FROM Straße AS 道 WHERE 道.名 IS NULL AND t.end > t.order
SELECT a FROM t QUALIFY row_number() OVER (ORDER BY b) = 1
SELECT a COLLATE NOCASE FROM t ORDER BY b COLLATE NOCASE DESC;
""".strip().splitlines()

SCHEMA = "ships(id, name, port_id); ports(id, town)"


@pytest.mark.parametrize(
    "queries", [QUERIES, generate_random_queries(1500)], ids=["written", "generated"]
)
def test_query_names_match_reference_parser(spark, queries):
    differences = []
    for sql, extracted_names in zip(queries, apply(spark, query_names, queries)):
        for actual, expected in zip(extracted_names, slow.names(sql), strict=True):
            if len(actual) != len(expected) or set(actual) != expected:
                differences.append((sql, set(actual) ^ expected))
    assert sorted(differences, key=lambda difference: len(difference[0]))[:1] == []


def test_query_names_handles_uncommon_syntax(spark):
    """Expected tables and columns are sorted alphabetically; ``*`` marks a reference to an output alias."""
    cases = {
        "SELECT a AS 'total', b AS desc FROM t WHERE was = 'x' ORDER BY total": (
            "t",
            "a b total* was",
        ),
        "SELECT a FROM t, (ghost)": ("ghost t", "a"),
        "SELECT a FROM ((t))": ("t", "a"),
        "SELECT a FROM (t, (SELECT c FROM u) s)": ("t u", "a c"),
        "SELECT (a), f(b, (c)) FROM t JOIN (((u), (v))) ON (d), ((w)) WHERE e IN (1, (h))": (
            "t u v w",
            "a b c d e h",
        ),
        "SELECT substring(a FROM (b)) FROM ((SELECT c FROM t) UNION (SELECT d FROM u)) s": (
            "t u",
            "a b c d",
        ),
        "SELECT sum(a) OVER (w ROWS 1 PRECEDING), max(a) OVER (w) FROM t WINDOW w AS (ORDER BY b)": (
            "t",
            "a b",
        ),
        "SELECT sum(a) OVER (ORDER BY b DESC ROWS BETWEEN 1+1 PRECEDING AND CURRENT ROW) FROM t": (
            "t",
            "a b",
        ),
        "SELECT a, desc FROM t ORDER BY asc DESC": ("t", "a asc desc"),
        "SELECT CASE WHEN a THEN end END FROM t WHERE end = 2 AND b NOT LIKE 'x'": (
            "t",
            "a b end",
        ),
        "SELECT TIMESTAMPDIFF(YEAR, a, b), datediff(day, b) FROM t": ("t", "a b day"),
        "SELECT [a], [t].[it's (--;] FROM [t] WHERE '[' < b AND [c[[d] /* [ */ > [delete]": (
            "t",
            "a b c[[d delete it's (--;",
        ),
        "SELECT x.a 'n', count(*) 'm' FROM t 'x', \"u\" 'y' WHERE b > DATE '2020' ORDER BY n, m": (
            "t u",
            "a b m* n*",
        ),
        "SELECT a FROM t WHERE a IN u AND b NOT IN main.[v] AND position('x' IN c) > 0": (
            "t u v",
            "a b c",
        ),
        "SELECT a FROM t WHERE NOT end AND b NOT LIKE c AND NOT desc": (
            "t",
            "a b c desc end",
        ),
    }
    extracted_names = [
        (
            sorted(ref.table_name for ref in table_refs),
            sorted(name + "*" * is_alias for _, name, _, is_alias in column_refs),
        )
        for table_refs, column_refs, _ in apply(spark, query_names, list(cases))
    ]
    assert {
        sql: tuple(map(" ".join, names)) for sql, names in zip(cases, extracted_names)
    } == cases


def test_bracket_quoting_is_equivalent_to_double_quoting(spark):
    def convert_to_bracket_quoting(sql):
        return re.sub(
            r"""'[^']*'|((?:"[^"]*")+)""",
            lambda match: bracket_identifier(match[1]) if match[1] else match[0],
            sql,
        )

    def bracket_identifier(name):
        return "[" + name[1:-1].replace('""', '"') + "]"

    queries = [sql for sql in [*QUERIES, *generate_random_queries(1500)] if '"' in sql]
    assert apply(
        spark, query_names, list(map(convert_to_bracket_quoting, queries))
    ) == apply(spark, query_names, queries)

    sql = """SELECT "o;(".id, "o;("."a,b", "o;("."it's" FROM "o;(" """
    schemas = [
        'CREATE TABLE "o;(" (id INT, "a,b" DECIMAL(3, 1), "it\'s" TEXT)',
        '"o;("(id, "a,b", "--")',
    ]
    for requote in (str, convert_to_bracket_quoting):
        actual = apply(
            spark,
            ground,
            [requote(sql)] * 3,
            [*map(requote, schemas), "t(" + "[" * 100_000 + ")"],
        )
        assert actual == [
            ("ok", []),
            ("unknown_column", [("qualified_column", "it's")]),
            ("bad_schema", []),
        ]


def test_first_offence_returns_leftmost_violation_with_original_case(spark):
    cases = {
        "SELECT Keel FROM (SELECT 1 FROM Main . BOATS) x, rafts": (
            "table",
            "BOATS",
            "boats",
        ),
        "SELECT keel(id), max(KEEL), Mast, keel FROM ships": (
            "bare_column",
            "KEEL",
            None,
        ),
        "SELECT EXTRACT(YEAR FROM Year) FROM ships": ("bare_column", "Year", None),
        'SELECT p.town, S."Town" FROM ships s, ports p': (
            "qualified_column",
            "Town",
            "ships",
        ),
        "SELECT X.Größe FROM ships x, Ports x": ("qualified_column", "Größe", "ports"),
        "SELECT 'z.id', `Z`.id FROM ships": ("qualifier", "Z", None),
        "SELECT [id], S.[No Such] FROM [Ships] s": (
            "qualified_column",
            "No Such",
            "ships",
        ),
        "SELECT id FROM ships": None,
    }
    assert apply(spark, first_offence, list(cases), [SCHEMA] * len(cases)) == list(
        cases.values()
    )


def test_token_line_normalizes_query(spark):
    sql = "Select T.a From t Left Join u Using (k) Where d > Date '2020-01-01' Order By 1, 2"
    assert apply(spark, token_line, [sql]) == [
        " SELECT t.a FROM t JOIN u USING ( k ) WHERE d > ? BY ? "
    ]


def test_ground_returns_verdicts_and_violations(spark):
    cases = {
        "SELECT s.name, town FROM SHIPS s": ("ok", []),
        "SELECT s.name, ports.town FROM (ships AS s, ports)": ("ok", []),
        'SELECT name FROM ships WHERE name = "Petrel"': ("ok", []),
        "WITH big AS (SELECT id FROM ships) SELECT b.anything FROM big b": ("ok", []),
        "SELECT x.anything, count(*) AS n FROM (SELECT id FROM ships) x ORDER BY n": (
            "ok",
            [],
        ),
        "SELECT x.town FROM ships x WHERE id IN (SELECT x.id FROM ports x)": ("ok", []),
        "SELECT b.keel, mast FROM boats b": (
            "unknown_table",
            [("table", "boats"), ("bare_column", "mast")],
        ),
        "SELECT s.town, s.town FROM ships s": (
            "unknown_column",
            [("qualified_column", "town")],
        ),
        "SELECT ports.town FROM ships": ("unknown_column", [("qualifier", "ports")]),
        "SELECT x.name, y.id FROM [ships] 'x', (SELECT 1) 'y' WHERE id IN ports": (
            "ok",
            [],
        ),
        "SELECT id FROM ships WHERE id IN boats": (
            "unknown_table",
            [("table", "boats")],
        ),
        "SELECT [id FROM ships": ("not_query", []),
        "DELETE FROM boats": ("not_query", []),
        None: ("not_query", []),
    }
    ddl_schema = "; ".join(
        f"CREATE TABLE {definition}" for definition in SCHEMA.split("; ")
    )
    for schema in (SCHEMA, ddl_schema):
        assert apply(spark, ground, list(cases), [schema] * len(cases)) == list(
            cases.values()
        )


def test_catalog_join_verdict_matches_schema_text_verdict(spark):
    columns = [
        *(
            ("sea", "Ships", 0, "keel", "INT"),
            ("sea", "ships", 0, "ID", None),
            ("sea", "ports", 0, "town", "TEXT"),
        ),
        *(
            ("sea", "ANY", 0, "ANY", ""),
            ("broken", "ships", 0, "id", "INT("),
            ("hidden", "sqlite_stat", 0, "id", ""),
        ),
    ]
    queries = [
        *(
            "SELECT s.id, town FROM ships s",
            "SELECT keel FROM ships",
            "SELECT s.town FROM ships s",
            "SELECT 1",
            None,
        ),
        *(
            "SELECT x.id, x.town FROM ships x, ports x",
            "SELECT id FROM boats",
            'SELECT s."ANY" FROM ships s',
        ),
        *(
            'SELECT a.id FROM "ANY" a WHERE id > 0',
            "WITH boats AS (SELECT 1) SELECT b.mast FROM boats b",
        ),
    ]
    cases = itertools.product(["sea", "broken", "hidden", "unlisted", None], queries)
    queries_df = create_small_df(
        spark,
        [(i, *case) for i, case in enumerate(cases)],
        "id int, db_id string, sql string",
    )
    db_columns_df = table(spark, "db_columns", columns)
    schemas = {
        row.db_id: row.schema_text for row in render_schemas(db_columns_df).collect()
    }
    expected = [
        (*row, slow.verdict(row.sql, schemas.get(row.db_id)))
        for row in queries_df.collect()
    ]
    assert_same_rows(
        with_catalog_verdict(queries_df, "sql", db_columns_df, ["id"]), expected
    )
    duplicate_keys_df = queries_df.withColumn(
        "shared", F.floor(F.col("id") / len(queries))
    )
    assert_same_rows(
        with_catalog_verdict(duplicate_keys_df, "sql", db_columns_df, ["shared"]).drop(
            "shared"
        ),
        expected,
    )


def test_schema_is_validated_before_query(spark):
    groundings = apply(spark, ground, ["no query"] * 3, [None, "　", "ships(id"])
    assert [grounding.verdict for grounding in groundings] == [
        "skipped",
        "skipped",
        "bad_schema",
    ]


def test_rejection_checks_safety_first_and_reports_unknown_identifier(spark):
    queries = [
        "SELECT keel FROM boats",
        "SELECT keel FROM ships",
        "SELECT 1; DROP TABLE boats",
        "SELECT id FROM ports",
    ]
    expected = [
        ("unknown_table", "boats"),
        ("unknown_column", "keel"),
        ("unsafe", None),
        None,
    ]
    assert apply(spark, rejection, queries, [SCHEMA] * 4) == expected


def test_malformed_and_very_large_queries_do_not_fail_the_job(spark):
    # Synthetic malformed queries that still pass the lexical check.
    malformed_queries = [
        "SELECT",
        "SELECT . FROM . JOIN , AS",
        'SELECT "" FROM ""',
        "WITH select",
        "SELECT a FROM t AS (b) ON",
    ]
    nested_query = (
        "SELECT keel FROM " + "(SELECT id FROM " * 2000 + "ships" + ")" * 2000
    )
    long_in_list_query = "SELECT id FROM ships WHERE id IN (" + "1, " * 50_000 + "keel)"
    groundings = apply(
        spark,
        ground,
        [*malformed_queries, nested_query, long_in_list_query],
        [SCHEMA] * 7,
    )
    assert [grounding.violations for grounding in groundings[-2:]] == [
        [("bare_column", "keel")]
    ] * 2
