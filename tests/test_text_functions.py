"""Tests for text primitives and SQL extraction, normalisation and safety checks, on synthetic, often invalid SQL."""

from __future__ import annotations

import random
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from sqlassay.functions import text
from sqlassay.functions.model_output import (
    has_continuation,
    has_code_fence,
    looks_like_sql,
    sql_candidate,
)
from sqlassay.functions.safety import keyword_gate, strict_gate
from sqlassay.functions.schema_text import schema_catalog
from sqlassay.functions.sql_text import orders_result, sql_form
from tests.brute_force import text as slow
from tests.helpers import apply

WHITESPACE_CHARS = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "　"]
SPECIAL_TOKENS = [
    *"'\"`();,-/*~",
    "''",
    "--",
    "/*",
    "*/",
    "ß",
    "İ",
    "ı",
    "Σ",
    "²",
    "😀",
    "𠀀",
    "_",
    "\\",
    "\0",
]
SQL_PARTS = [
    *"SELECT with Order BY form drop UPDATE insert explain t reflect java_method".split(),
    *("(a)", "'x;'", '"reflect"', " order by ", "/* ' */"),
]
OUTPUT_PARTS = [
    "```",
    "```sql",
    "```SQL",
    "###",
    "Instruction:",
    "### instruction:",
    "Human:",
    "#",
    "`",
    "select 1",
]
SCHEMA_PARTS = [
    *(
        "t(a, b)",
        'CREATE TABLE "T" (c DECIMAL(10,2), PRIMARY KEY (c))',
        "create table if not exists u (`d,``e` int)",
    ),
    *("; ", "; ", ";", "v()", "w(x default ',(', unique)", "CREATE INDEX i ON t (a)"),
]


def generate_random_texts(parts, count=4000, starts=("",), most=10):
    rng = random.Random(7)
    return [
        rng.choice(starts) + "".join(rng.choices(parts, k=rng.randrange(most)))
        for _ in range(count)
    ]


def assert_matches_reference(spark, column_fn, reference_fn, texts):
    for value, actual in zip(texts, apply(spark, column_fn, texts)):
        assert actual == reference_fn(value), repr(value)


def test_casefold_matches_python_on_every_assigned_character(spark):
    assigned_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(assigned_chars[start : start + 20])
        for start in range(0, len(assigned_chars), 20)
    ]
    assert_matches_reference(
        spark, text.casefold, str.casefold, [*texts, "ΟΔΟΣ ΟΔΟΣ", "~1~0~ı", "ASCII ~1"]
    )


def test_is_blank_matches_python_isspace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["﻿"]
    assert_matches_reference(spark, text.is_blank, str.isspace, characters)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.strip, str.strip),
        (text.tokens, str.split),
        (text.token_count, lambda value: len(value.split())),
        (text.casefold, str.casefold),
        (text.normalise_answer, slow.normalised),
        (looks_like_sql, slow.is_sql),
        (keyword_gate, slow.keyword_reason),
        (strict_gate, slow.strict_reason),
        (sql_form, slow.form),
        (orders_result, slow.ordered),
    ],
    ids=lambda function: function.__name__,
)
def test_function_matches_reference_on_random_sql(spark, function, expected):
    texts = generate_random_texts(
        WHITESPACE_CHARS * 4 + SPECIAL_TOKENS + SQL_PARTS * 2,
        starts=("", "SELECT ", "select a ", "WITH "),
    )
    assert_matches_reference(spark, function, expected, texts)


def test_extraction_matches_reference_and_is_idempotent(spark):
    texts = generate_random_texts(WHITESPACE_CHARS + OUTPUT_PARTS * 2)

    def build_extraction_struct(col_name):
        return F.struct(
            sql_candidate(col_name),
            has_continuation(col_name),
            has_code_fence(col_name),
        )

    assert_matches_reference(spark, build_extraction_struct, slow.extract, texts)
    assert_matches_reference(
        spark, sql_candidate, str, [slow.candidate(value) for value in texts]
    )


def test_schema_catalog_matches_reference_on_random_schemas(spark):
    texts = generate_random_texts(
        WHITESPACE_CHARS
        + [token for token in SPECIAL_TOKENS if token != "İ"]
        + SCHEMA_PARTS * 12,
        most=7,
    )
    for schema, catalog in zip(texts, apply(spark, schema_catalog, texts)):
        tables = catalog.tables and {
            table.name: frozenset(table.columns) for table in catalog.tables
        }
        assert tables == slow.catalog(schema), repr(schema)
        assert (catalog.problem is None) == (tables is not None) and len(
            tables or ()
        ) == len(catalog.tables or ())


def test_schema_catalog_reports_error_codes(spark):
    cases = {
        "t(a": "unbalanced",
        't("a)': "unbalanced",
        "t(a); and more": "unreadable",
        "; -- nothing": "no_tables",
        "t(); t(a)": "table_without_columns",
        "CREATE TABLE t (PRIMARY KEY (a))": "table_without_columns",
        'CREATE TABLE t ("primary" INT); any prose': None,
    }
    assert [
        catalog.problem for catalog in apply(spark, schema_catalog, list(cases))
    ] == list(cases.values())


def test_keyword_and_strict_safety_checks_return_expected_reasons(spark):
    cases = {
        "SELECT a FROM t": (None, None),
        "SELECT last_update FROM t": ("unsafe", None),
        "SELECT 'drop it'": ("unsafe", None),
        "SELECT 1; DROP\nTABLE t": (None, "mutation"),
        "Done with that.": (None, "not_query"),
        "SELECT `Reflect` /* */ ('a', 'b')": (None, "reflection"),
        "DELETE FROM t": ("unsupported", "mutation"),
        "\xa0": ("empty", "not_query"),
        None: ("empty", "not_query"),
    }
    assert apply(
        spark,
        lambda col_name: F.struct(keyword_gate(col_name), strict_gate(col_name)),
        list(cases),
    ) == list(cases.values())


def test_long_and_deeply_nested_inputs_are_processed_without_truncation(spark):
    nested_query = "SELECT " + "(" * 5000 + "1 ORDER BY a" + ")" * 5000
    long_literal = "SELECT '" + "it''s " * 100_000 + "'"
    texts = [
        nested_query,
        nested_query + " ORDER BY 1",
        long_literal + " ORDER BY 1",
        long_literal + "; DROP TABLE t",
    ]
    assert apply(spark, orders_result, texts) == [False, True, True, None]
    assert apply(spark, strict_gate, texts) == [None, None, None, "mutation"]
    assert apply(spark, text.strip, [" " * 200_000 + "a" + " " * 200_000]) == ["a"]


def test_digest_distinguishes_field_boundaries_and_nulls(spark):
    digests = apply(
        spark,
        text.digest,
        ["a", "ab", "", None, 'a","b', None],
        ["b", "", "ab", "ab", None, None],
    )
    assert len(set(map(bytes, digests))) == len(digests)
