"""Reference implementations of the SQL text checks. A function named after a query returns its expected rows."""

from __future__ import annotations

from collections import Counter

from tests.brute_force import names, text
from tests.brute_force.corpus import group_by_key
from tests.brute_force.evaluation import load_distinct_predictions, scores
from tests.brute_force.serving import load_distinct_requests
from tests.helpers import load


def extract_sql_candidates(data_dir):
    return [
        (row.prediction_id, *text.extract(row.actual))
        for row in load_distinct_predictions(data_dir)
    ]


def _load_supplied_sql(data_dir):
    return [
        (row.request_id, row.model_response)
        for row in load_distinct_requests(data_dir)
        if row.model_response is not None
    ]


def safety_gate(data_dir):
    return [
        (request_id, not text.keyword_reason(sql), text.keyword_reason(sql))
        for request_id, sql in _load_supplied_sql(data_dir)
    ]


def strict_safety_gate(data_dir):
    for request_id, sql in _load_supplied_sql(data_dir):
        yield request_id, not text.strict_reason(sql), text.strict_reason(
            sql
        ), not text.keyword_reason(sql)


def check_sql_form(data_dir):
    return [
        (row.source_id, *text.form(row.answer)) for row in load(data_dir, "source_rows")
    ]


def parse_schema_catalog(data_dir):
    for row in load(data_dir, "source_rows"):
        for table, columns in (text.catalog(row.context) or {}).items():
            yield from ((row.source_id, table, column) for column in columns)


def _load_single_query_rows(data_dir):
    return [
        row
        for row in load(data_dir, "source_rows")
        if text.form(row.answer).single_query
    ]


def query_table_refs(data_dir):
    return [
        (row.source_id, *table)
        for row in _load_single_query_rows(data_dir)
        for table in names.names(row.answer).tables
    ]


def query_column_refs(data_dir):
    return [
        (row.source_id, *column)
        for row in _load_single_query_rows(data_dir)
        for column in names.names(row.answer).columns
    ]


def grounding_violations(data_dir):
    return [
        (row.source_id, *violation)
        for row in _load_single_query_rows(data_dir)
        for violation in names.violations(row.answer, row.context)
    ]


def grounding_verdict(data_dir):
    verdicts = [
        (row.source_id, names.verdict(row.answer, row.context))
        for row in load(data_dir, "source_rows")
    ]
    return [
        (source_id, verdict, verdict in ("ok", "skipped"))
        for source_id, verdict in verdicts
    ]


def top_hallucinated_names(data_dir):
    counts = Counter(
        (score.variant, *violation)
        for score in scores(data_dir)
        if text.is_sql(score.output_text)
        for violation in names.violations(
            text.candidate(score.actual), score.schema_text
        )
    )
    for keys in group_by_key(
        sorted(counts, key=lambda key: (-counts[key], key)), lambda key: key[:2]
    ).values():
        yield from ((*key, counts[key], rank) for rank, key in enumerate(keys[:20], 1))
