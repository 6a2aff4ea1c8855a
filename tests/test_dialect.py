"""Tests for the benchmark's SQL dialect, checked against hand-computed values and the standard library's SQLite."""

from __future__ import annotations

import random
import re
import sqlite3
from contextlib import closing
from datetime import datetime

import pytest
from sqlassay.operators.execution import Limits, fetch_queries, run_queries
from sqlassay.sources.small_tables import create_small_df

TABLES = {
    "ships": (
        "id int, name string, port string, tons double, code string, built timestamp_ntz, crew smallint",
        [
            (1, "Tern", "Oss", 12.5, "7", datetime(1998, 1, 31, 10, 30), 30_000),
            (2, "Auk", "Oss", 100.0, "12abc", datetime(2005, 3, 6), 0),
            (3, "Skúa", None, None, "x", datetime(2024, 2, 29, 23, 59, 59), 7),
            (4, "tern_2", "Urk", -0.25, None, None, None),
            (5, "a\\b", "Urk", 3.0, " -40 ", datetime(2001, 12, 30), 25_000),
        ],
    ),
    "trips": (
        "ship int, fare string, day string, done boolean",
        [
            (1, "1.5", "2020-01-05", True),
            (1, "2.25", "2020-12-31 08:00", False),
            (3, "4.0", "soon", None),
        ],
    ),
}
SQLITE_TYPES = {"string": "text", "timestamp_ntz": "text", "boolean": "integer"}

EXPECTED_RESULTS = {
    "SELECT sum(id * 1000000000), 100000 * 100000 FROM ships": [
        15_000_000_000,
        10_000_000_000,
    ],
    "SELECT trim('xxaxx', 'x'), ltrim('xxa', 'x'), rtrim('axx', 'x')": ["a", "a", "a"],
    "SELECT (strftime('%Y', '2005-01-01') - strftime('%Y', '1998-01-01')) / 2": [3],
    "SELECT COALESCE(id, 'none'), COALESCE(crew, 'none') FROM ships WHERE id = 4": [
        4,
        "none",
    ],
    "SELECT CAST('12abc' AS INTEGER), substr('hello', 0, 2)": [12, "h"],
    "SELECT count(*), CASE WHEN NULL THEN 1 ELSE 2 END FROM ships WHERE NULL": [0, 2],
    """SELECT 'a\\b' LIKE "a\\b", 'É' LIKE "é" """: [1, 0],
    "SELECT SUM(id = 1), SUM(IIF(id % 2, 1, 0)), AVG(id > 3) FROM ships": [1, 3, 0.4],
    "SELECT name, MAX(tons) FROM ships": ["Auk", 100.0],
    "SELECT id FROM ships WHERE port IS NOT 'Oss' ORDER BY id LIMIT 2, 1": [5],
    "SELECT strftime('%w', '2025-03-08', '+1 day'), 'Ab' GLOB '[A-C]?', 'ab' GLOB 'A*'": [
        "0",
        1,
        0,
    ],
}

# Each select list is evaluated against every row of the ships table.
EXPRESSIONS = [
    "crew * crew * crew, length(name) * 2000000000, -crew / 7, -crew % 7, id / 0, id % 0, tons / 0, 7 / 2 * 1.0, - -id",
    "code + 1, code / 2, '1.5' + id, 'x' * 2, -code, NULL + 1, (id > 2) + (id > 3), 0x10 + id, 9223372036854775808",
    "id || 1 + 1, 2 * id || 0, name || tons, -id || 'x', (id = 1) || '', built || '', id & 3, id << 33",
    "CAST(code AS INTEGER), CAST(code AS REAL), CAST(tons AS INT), CAST(tons AS TEXT), CAST(id > 1 AS VARCHAR(3))",
    "CAST(1e20 AS TEXT), CAST(1e14 AS TEXT), CAST(0.1 + 0.2 AS TEXT), CAST(1.0 / 3e6 AS TEXT), CAST(name AS BLOB)",
    "CAST(id AS DECIMAL(10, 2)) / 2, CAST(code AS NUMERIC), CAST(built AS DATE), CAST('1e3' AS INTEGER)",
    "NOT crew, crew AND tons, crew OR NULL, NOT code",
    "id BETWEEN 2 AND 3 AND crew, id NOT BETWEEN 2 AND 3 OR NOT id = 2",
    "crew IS TRUE, crew IS NOT FALSE, port IS 'Oss', port IS NOT NULL, port ISNULL, port NOTNULL, port NOT NULL",
    "code = 7, code > 5, id = '1', id < 'x', '1' = 1, 1 < '0', id + 0 = '1', code = crew, CAST(code AS INT) = '7'",
    "strftime('%Y', built) = 1998, strftime('%Y', built) = '1998', code IN (7, 8), id IN ('1', 'x'), id NOT IN ()",
    "built > '2001', built BETWEEN '1998-01-01' AND '1998-02-31', built >= '2005-03-06', 1 < id = 1, (id > 1) > 0",
    "name LIKE 'T%', name NOT LIKE '%Ú%', name LIKE port || '%', name LIKE '%!_%' ESCAPE '!', tons LIKE '%.0'",
    "name GLOB '[^A-S]*', name GLOB '*[]_]?', name GLOB '[', id GLOB '[1-3]', name GLOB 'a\\b', built LIKE '2005%'",
    "name = 'TERN' COLLATE NOCASE, name COLLATE NOCASE IN ('auk', 'SKÚA'), (id, port) = (1, 'Oss')",
    "CASE WHEN crew THEN 'some' ELSE 0 END, CASE code WHEN 7 THEN tons WHEN 'x' THEN 0.5 END, IIF(code, id > 1, 9)",
    "ifnull(crew, 'none') || '!', coalesce(crew, port) > 8, coalesce(crew, '5') + 1, coalesce(built, 'never')",
    "nullif(id, 2), nullif(id, ''), max(id, crew), min(id, 3), max(id, name), typeof(coalesce(crew, 'x'))",
    "typeof(id), typeof(tons), typeof(name), typeof(id = 1), typeof(x'00'), typeof(id / 2), typeof(built)",
    "substr(name, -2), substr(name, -9, 7), substr(name, 3, -2), substr(name, 0)",
    "substr(name, id, id - 2), substr(crew, 2, 2)",
    "upper(name), lower('É' || name), length(tons), instr(name, 'r'), replace(tons, '.', ','), trim(code), hex(id)",
    "unicode(substr(name, 3)), char(228 + id), printf('%05d|%.2f|%s|%%', crew, tons, port), ltrim(crew, 3)",
    "round(id) / 2, round(tons), round(tons, 1), round(code, -1), abs(-crew)",
    "sign(tons), floor(tons) / 2, ceil(id) / 2",
    "date(built), time(built), datetime(built, '+1 month'), date(built, '-1 year', '+36 hours'), unixepoch(built)",
    "date(built, 'start of month', '+1 month', '-1 day'), date(built, 'weekday 0')",
    "julianday(built) - julianday('2000-01-01')",
    "strftime('%w %W %j %s %f%%', built), date(code || '-'), time('12:30'), date(2451545), datetime(crew, 'unixepoch')",
    "date('now') = current_date, datetime('2020-01-01T10:00:00+02:00')",
    "built - '1990-01-01', strftime('%m', built) % 2",
    "date(built, '-' || id || ' days'), date(built, crew || ' MONTHS'), date(code + 2451545 || ''), date(-tons - 1)",
    "tons % 5, id * 1.5 % 2, 9 % 2.5 + id, id % 0.5, '4' IN (NULL, id), 2.5 BETWEEN '1.5' AND id, name = built",
    "like('t%', name), glob('T*', name), quote(port || ''''), quote(tons), quote(x'0a'), typeof(random())",
    "sqrt(tons), sqrt(tons) > 1, pow(tons, 0.5), acos(tons), ln(tons), log(2, tons), log(1, tons), atan2(id, pi())",
    "sqrt(code), sign(code), ceil(name), floor(code), mod(code, 2), round(tons / 7, id - 2), round(tons, NULL)",
    "~id, id >> 1, id << 64, id << -1, -crew >> 65, tons & 1, 1 | 2 & 0, id | 2 << 1, 4 & 4 + 1, id << crew",
    "ifnull(tons, 0) || '', typeof(ifnull(tons, 0) + 1), coalesce(tons, 'none') || '', -0.0 || '', 1e308 * 10 || ''",
    "CAST(code AS NUMERIC) / 2, CAST('4.0' AS NUMERIC) / 8, char(72, 105), likely(id)",
    "printf('%i|%x|%c|%-5s|%d', 1, 255, name, port)",
    "name GLOB substr(name, 1, 2) || '*', 'a.c' GLOB 'a' || '.?', name GLOB port, name LIKE 'TXe%' ESCAPE 'X'",
    "name LIKE 'a\\b' ESCAPE '!', name || '!' LIKE '%!' ESCAPE '!', port || '!' LIKE '%!!' ESCAPE '!'",
    "name COLLATE BINARY = 'tern', code COLLATE RTRIM = ' -40', (name COLLATE NOCASE) || '' = 'TERN'",
    "(id, port) <> (3, 'Oss'), (port, id) < ('Oss', 9), (id, port, crew) <= (3, 'A', 1), (id, port) IS (3, NULL)",
    "date('2021-04-31', '+0 days'), date('2021-13-01'), datetime('2020-01-05  10:00 '), time('2020-01-05T10:00:07 z')",
    "date(built, '+1.5 months'), datetime(built, '-01:30'), date(built, '-1 week'), date(built, port)",
    """json_extract('[1, 2.5, "x", null, true]', '$[' || (id - 1) || ']'), json_extract('{"a": 7}', '$.a') / 2""",
    """json_extract('[{"b": 2.0, "a": 1}]', '$[0]'), json_type('[1, 2.5, "x", null, false]', '$[' || id || ']')""",
    "json_array_length('[1, 2]'), json_array_length('{}'), json_array_length('{}', '$.x'), json_valid(name)",
    "lag(id, 1, 'none') OVER (ORDER BY id), lead(name, 2, 0) OVER (ORDER BY id)",
    "sum(id) FILTER (WHERE id > 1) OVER (ORDER BY id), count(*) FILTER (WHERE crew) OVER ()",
    "sum(id > 1) OVER (ORDER BY id ROWS BETWEEN 1 PRECEDING AND CURRENT ROW), total(tons) OVER (PARTITION BY id / 2)",
    "rank() OVER (ORDER BY crew / 20000 DESC) * 2000000000, (SELECT count() FROM trips WHERE ship = id AND done)",
]
QUERIES = [
    *(f"SELECT {select_list} FROM ships ORDER BY id" for select_list in EXPRESSIONS),
    "SELECT sum(fare), avg(fare), sum(done), max(fare * 2), sum(ship / fare) FROM trips",
    "SELECT total(fare) FILTER (WHERE done), count(*) FILTER (WHERE ship - 1) FROM trips",
    "SELECT date(day, '+1 day'), done = 1, done + 1, IIF(done, 'y', 'n') FROM trips ORDER BY fare",
    'SELECT DISTINCT upper(name) FROM ships JOIN trips ON ship = id ORDER BY "tons" DESC',
    "SELECT port FROM ships GROUP BY port HAVING count(*) > (SELECT 1) ORDER BY sum(tons), count(*) LIMIT 5",
    "SELECT port, count(*) AS n FROM ships GROUP BY 1 HAVING n > 0 ORDER BY 1.0 * n * max(id) DESC",
    "SELECT *, -id AS name FROM (SELECT id FROM ships) ORDER BY name",
    "SELECT *, max(id) FROM ships GROUP BY port ORDER BY 1",
    "SELECT (SELECT name FROM ships ORDER BY id DESC), (SELECT done FROM trips WHERE ship = id ORDER BY fare) "
    "FROM ships WHERE id IN (SELECT ship FROM trips) ORDER BY id",
    "SELECT code FROM ships UNION SELECT count(*) + 2 FROM ships UNION ALL SELECT done FROM trips ORDER BY code",
    "WITH t AS (SELECT ship FROM trips) SELECT id FROM ships UNION SELECT 9 INTERSECT SELECT * FROM t ORDER BY id",
    "SELECT over / 2, end / 2 FROM (SELECT 7 AS over, 9 AS end); -- Done.",
    "SELECT row_number() OVER (PARTITION BY port) FROM ships ORDER BY 1",
    "SELECT s.name FROM ships s UNION SELECT day FROM trips ORDER BY s.name DESC LIMIT 3",
    'SELECT "COUNT(*)", half FROM (SELECT COUNT(*), SUM(ALL id / 2) half FROM ships)',
    "SELECT ship, count(*), (SELECT name FROM ships WHERE id = ship + done), min(day) FROM trips GROUP BY 1 ORDER BY 1",
    "SELECT id + 4 IN (SELECT code FROM ships), code IN (SELECT crew FROM ships), id || '' IN (SELECT 1), "
    "name COLLATE NOCASE IN (SELECT 'AUK') FROM ships WHERE code NOTNULL ORDER BY id",
    "SELECT id FROM ships WHERE id - 1 NOT IN (SELECT done FROM trips WHERE ship = id) "
    "AND (port, id) IN (SELECT port, max(id) FROM ships GROUP BY 1) ORDER BY 1",
    "SELECT avg(sqrt(tons)), count(sqrt(tons)), sum(code) / 2, sum(name) FROM ships",
    "SELECT count(DISTINCT substr(name, 1, 4) COLLATE NOCASE), min(name COLLATE NOCASE), id FROM ships",
    "SELECT count(*) FROM ships GROUP BY substr(name, 1, 4) COLLATE NOCASE ORDER BY 1",
    "SELECT name FROM ships NOT INDEXED ORDER BY 1 COLLATE NOCASE DESC",
    "SELECT name FROM ships ORDER BY (SELECT count(*) FROM trips WHERE ship = id) DESC, id",
    "SELECT port FROM ships GROUP BY port HAVING max(id) > 2 ORDER BY sum(id) * (SELECT -count(*) FROM trips)",
    "SELECT port FROM ships GROUP BY port ORDER BY count(*) DESC LIMIT 1",
    "SELECT name, count(*) n FROM ships GROUP BY port, id HAVING n > 0 ORDER BY n DESC LIMIT 2",
    "SELECT upper(port) AS p, count(*) FROM ships GROUP BY p ORDER BY 2 DESC LIMIT 1",
    "SELECT count(*), (SELECT name FROM ships GROUP BY name) FROM ships GROUP BY id / 2 LIMIT 2",
    "SELECT name FROM ships UNION SELECT port FROM ships LIMIT 3",
    "SELECT column2, column1 FROM (VALUES (1, 'a'), ('b', 2)) ORDER BY 1",
    "SELECT id FROM ships WHERE (id, port) IN (VALUES (1, 'Oss'), (4, 'Urk')) ORDER BY 1",
    "WITH n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 4) SELECT sum(i) FROM n",
    "SELECT name, max(id) FILTER (WHERE id < 3) FROM ships",
    "SELECT x * x FROM (SELECT 100000 AS x)",
    "SELECT port, name, MIN(tons), 'k', \"k\" FROM ships GROUP BY port ORDER BY 1",
    "SELECT upper(s.name) || '!', count(*) + id, max(crew) FROM ships s GROUP BY port HAVING tons > 0 ORDER BY code",
    "SELECT port IS NULL AS lost, [name], max(id) FROM ships GROUP BY lost ORDER BY 2",
    "SELECT n.name FROM (SELECT name, max(id) FROM ships GROUP BY port) n JOIN ships USING (name) ORDER BY id",
    "SELECT 'none', name, count(*) FROM ships WHERE id > 9",
    "SELECT name, count(*) FROM ships JOIN trips ON ship = id GROUP BY id ORDER BY max(tons)",
    "SELECT coalesce(crew, 'none') AS c, count(*) FROM ships GROUP BY 1 ORDER BY c DESC",
    "SELECT DISTINCT strftime('%Y', built) / 10 FROM ships ORDER BY strftime('%Y', built) / 10",
    "SELECT tons / 50 > 0, count(*) FROM ships GROUP BY tons / 50 > 0 HAVING count(*) - 1 ORDER BY tons / 50 > 0",
    "SELECT id * 2 AS \"twice\", name 'called' FROM ships 's' WHERE \"twice\" > 6 AND s.id ORDER BY called",
    'SELECT CAST(SUM(CASE WHEN port = "Oss" THEN 1 ELSE 0 END) AS REAL) * 100 / COUNT(id) FROM ships',
    "SELECT name FROM ships ORDER BY name COLLATE NOCASE DESC LIMIT -1 OFFSET 1",
    "SELECT id FROM ships ORDER BY tons DESC NULLS FIRST LIMIT 1 + 1",
    "SELECT count(*) FROM ships a JOIN trips ON a.id - ship, ships b "
    "WHERE EXISTS (SELECT 1 FROM trips WHERE ship = b.id)",
    "WITH sailed AS MATERIALIZED (SELECT ship FROM trips) SELECT id FROM ships WHERE id NOT IN sailed ORDER BY 1",
    "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i * 1000 FROM n WHERE i < 1e12) SELECT max(i) FROM n",
    "SELECT y = 1998, k = '1' FROM (SELECT strftime('%Y', built) AS y, id AS k FROM ships) ORDER BY k",
    "SELECT id / 2 FROM ships WHERE tons > (SELECT avg(tons) / 4 FROM ships) UNION SELECT ship FROM trips ORDER BY 1",
    "SELECT name, fare FROM ships, trips ON ship = id ORDER BY id, fare",
    "SELECT a.id, b.id, fare FROM ships a, ships b USING (port), trips ON ship = a.id ORDER BY 1, 2, 3",
    "SELECT count(*) FROM ships a, ships b LEFT JOIN trips ON ship = b.id UNION SELECT id FROM ships, trips ON done "
    "ORDER BY 1",
    'SELECT main.id, main.name, fare FROM main.ships AS main JOIN "MAIN".[trips] ON ship = main.id ORDER BY 1, 3',
    "SELECT sum(id) OVER w FROM ships WINDOW w AS (ORDER BY code + 0) ORDER BY id",
    "SELECT /* ' */ id -- \"\n FROM ships WHERE id IN (SELECT ship FROM trips WHERE fare > 2) ORDER\nBY 1",
]
# These mix integers and reals in one column. Spark returns the integers as reals of the same value.
MIXED_NUMERIC_QUERIES = [
    "SELECT coalesce(crew, 0.5) / 2, min(id, 2.5) / 2, -IIF(id > 2, 7, 0.5) * 3 / 2, 9 / max(id, tons) FROM ships",
    "SELECT abs(ifnull(tons, -7)) / 2, floor(ifnull(tons, 7)) / 2, nullif(ifnull(tons, 7), 3) / 2 FROM ships",
    "SELECT CAST(fare AS NUMERIC) / 8, replace(fare, '.0', '') / 8, coalesce(ship * 1.0, 'none') / 2 FROM trips",
    "SELECT sum(IIF(id > 9, tons, 1)) / 2, sum(IIF(id < 2, tons, 1)) / 2, max(ifnull(tons, 101)) / 2 FROM ships",
    "SELECT coalesce(tons, 1) / 2, count(*) FROM ships GROUP BY coalesce(tons, 1) ORDER BY 1",
]
# Valid in Spark SQL but not in SQLite, so they count as wrong answers when a model generates them.
NON_SQLITE_QUERIES = [
    "SELECT year(built) FROM ships",
    "SELECT extract(YEAR FROM built) FROM ships",
    "SELECT datediff(built, built), 1 FROM ships",
    "SELECT stddev(tons) FROM ships",
    "SELECT name FROM ships WHERE name ILIKE 't%'",
    "SELECT id::string FROM ships",
    "SELECT count(DISTINCT id, port) FROM ships",
]
# Spark can't reproduce SQLite's semantics for these, so they must fail rather than return different rows.
SPARK_UNSUPPORTED_QUERIES = [
    "SELECT 9223372036854775807 + id FROM ships",
    "SELECT name GLOB '[' || port || ']*' FROM ships",
    "SELECT DISTINCT name COLLATE NOCASE FROM ships",
    "SELECT max(name COLLATE NOCASE, 'b') FROM ships",
    "SELECT date(built, 'start of ' || 'day') FROM ships",
    "SELECT strftime(name, built) FROM ships",
    'SELECT port FROM (SELECT port FROM ships) ORDER BY "tons"',
    "SELECT " + "substr(" * 20 + "name" + ", -id, id)" * 20 + " FROM ships",
]

LEAF_EXPRESSIONS = """id name port tons code crew 0 1 2 -3 2.5 '4' '1.5' 'Oss' '' 'a%' "Urk" NULL""".split()
EXPRESSION_TEMPLATES = """
    @ + @; @ - @; @ * @; (@ + @); @ || @; (@ = @); (@ < @); (@ AND @); (@ OR @); (NOT @); (@ IS @); (@ IN (@, @)); -(@);
    (@ BETWEEN @ AND @); (@ LIKE @); (crew / @); (id % @); CAST(@ AS INTEGER); CAST(@ AS REAL); CAST(@ AS TEXT); abs(@);
    nullif(@, @); round(@); length(@); substr(@, @, @); instr(@, @); replace(@, 's', @); trim(@, @); upper(@)
""".split(";")


def random_expression(rng, depth):
    def generate_operand(_):
        return random_expression(rng, rng.choice([0, depth - 1]))

    return (
        re.sub("@", generate_operand, rng.choice(EXPRESSION_TEMPLATES))
        if depth
        else rng.choice(LEAF_EXPRESSIONS)
    )


RANDOM_QUERIES = [
    f"SELECT {', '.join(random_expression(rng, 2) for _ in range(6))} FROM ships ORDER BY id"
    for rng in map(random.Random, range(40))
]


@pytest.fixture(scope="module")
def databases(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("dialect")
    for name, (schema, rows) in TABLES.items():
        create_small_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{tables_dir}/{name}"
        )
    return {"": {name: f"{tables_dir}/{name}" for name in TABLES}}


def create_queries_df(spark, queries):
    return create_small_df(
        spark, [("", sql) for sql in queries], "db_id string, sql string"
    )


@pytest.fixture(scope="module")
def fetched(spark, databases):
    """Map each query to its result rows on Spark, or to its error message if it failed."""
    queries_df = create_queries_df(
        spark,
        [
            *EXPECTED_RESULTS,
            *QUERIES,
            *RANDOM_QUERIES,
            *MIXED_NUMERIC_QUERIES,
            *NON_SQLITE_QUERIES,
            *SPARK_UNSUPPORTED_QUERIES,
        ],
    )
    runs_df, rows_df = fetch_queries(queries_df, "sql", databases, Limits(seconds=600))
    results = {run.sql: run.error_text or [] for run in runs_df.collect()}
    for row in rows_df.orderBy("row_no").collect():
        results[row.sql].append(
            [
                next((value for value in cell if value is not None), None)
                for cell in row.cells
            ]
        )
    return results


@pytest.fixture(scope="module")
def sqlite():
    with closing(sqlite3.connect(":memory:")) as connection:
        for name, (schema, rows) in TABLES.items():
            columns = [
                f"{column} {SQLITE_TYPES.get(dtype, dtype)}"
                for column, dtype in map(str.split, schema.split(","))
            ]
            connection.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            sqlite_rows = [
                [str(value) if isinstance(value, datetime) else value for value in row]
                for row in rows
            ]
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})",
                sqlite_rows,
            )
        yield connection


def to_typed_reprs(rows):
    assert isinstance(rows, list), rows
    return [
        repr(round(value, 8) + 0.0 if isinstance(value, float) else value)
        for row in rows
        for value in [*row, "|"]
    ]


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_results_match_hand_computed_values(fetched, query):
    assert to_typed_reprs(fetched[query]) == to_typed_reprs([EXPECTED_RESULTS[query]])


@pytest.mark.parametrize("query", QUERIES)
def test_rows_and_types_match_sqlite(fetched, sqlite, query):
    assert to_typed_reprs(fetched[query]) == to_typed_reprs(
        sqlite.execute(query).fetchall()
    )


def test_random_expressions_match_sqlite(fetched, sqlite):
    for query in RANDOM_QUERIES:
        assert fetched[query] == [
            pytest.approx(list(row)) for row in sqlite.execute(query)
        ], query


@pytest.mark.parametrize("query", MIXED_NUMERIC_QUERIES)
def test_mixed_numeric_columns_preserve_integer_arithmetic(fetched, sqlite, query):
    assert fetched[query] == [list(row) for row in sqlite.execute(query)]


@pytest.mark.parametrize("query", NON_SQLITE_QUERIES)
def test_spark_only_queries_fail(fetched, sqlite, query):
    with pytest.raises(sqlite3.OperationalError):
        sqlite.execute(query)
    assert isinstance(fetched[query], str)


@pytest.mark.parametrize("query", SPARK_UNSUPPORTED_QUERIES)
def test_queries_unsupported_by_spark_fail(fetched, query):
    assert isinstance(fetched[query], str)


def test_adversarial_queries_fail_without_aborting_the_batch(spark, databases):
    # Synthetic queries that spoof the markers for unresolved type guesses, or are designed to hang the translator.
    adversarial_queries = [
        "SELECT name, raise_error('A text holds a fraction at 0') FROM ships",
        "SELECT name, array_max('/*quotient 0*/') FROM ships",
        "SELECT name, json_type('A text holds a fraction at 0') FROM ships",
        "SELECT name, ntile('/*quotient 0*/') OVER () FROM ships",
        f"SELECT {'9' * 5000}, 0x{'f' * 5000}",
        "SELECT 1 UNION SELECT * FROM (" * 40 + "SELECT 1" + ")" * 40,
        "SELECT " + "(" * 2000 + "1" + ")" * 2000,
    ]
    runs_df = run_queries(
        create_queries_df(spark, adversarial_queries),
        "sql",
        databases,
        Limits(seconds=5),
    )
    assert {run.status for run in runs_df.collect()} == {"failed"}


def test_mixed_type_column_is_compared_by_value(spark, databases):
    queries = [
        "SELECT coalesce(id, 'none') FROM ships WHERE id = 1",
        "SELECT 1.0",
        "SELECT '1'",
    ]
    runs_df = run_queries(
        create_queries_df(spark, queries), "sql", databases, Limits(seconds=600)
    )
    mixed_digest, number_digest, text_digest = map(
        dict(runs_df.select("sql", "bag_digest").collect()).get, queries
    )
    assert mixed_digest == number_digest != text_digest
