"""Reference implementation of the execution benchmark, using DuckDB to run the queries.

A function with the same name as a library query returns that query's expected rows.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb

from tests.brute_force import names, text
from tests.brute_force.corpus import (
    group_by_key,
    prompt,
    shuffle_sort_key,
    load_valid_records,
)
from tests.brute_force.evaluation import VARIANTS, metrics, rate, summarize_metrics
from tests.helpers import connect_duckdb, load


def canonical(value):
    if isinstance(value, float | Decimal):
        return None if math.isnan(value) else round(float(value), 8)
    return value.hex() if isinstance(value, bytes) else value


@functools.cache
def schemas(data_dir):
    def quote_identifier(name):
        return '"' + '""'.join(name.split('"')) + '"'

    columns = sorted(
        load(data_dir, "db_columns"),
        key=lambda column: (column.table_name, column.ordinal),
    )
    statements = defaultdict(list)
    for (db_id, table), table_columns in group_by_key(
        columns, lambda column: (column.db_id, column.table_name)
    ).items():
        if table[:7].lower() != "sqlite_":
            column_defs = ", ".join(
                f"{quote_identifier(column.column_name)} {column.data_type or ''}".rstrip()
                for column in table_columns
            )
            statements[db_id].append(
                f"CREATE TABLE {quote_identifier(table)} ({column_defs})"
            )
    return {
        db_id: "; ".join(db_statements) for db_id, db_statements in statements.items()
    }


def benchmark_prompts(data_dir):
    for row in load(data_dir, "bench_questions"):
        schema = schemas(data_dir).get(row.db_id)
        error = (
            "no_database"
            if schema is None
            else "no_question" if row.question is None else None
        )
        request = (
            None
            if error
            else "\nEvidence: ".join(
                [row.question.strip(), *filter(None, [row.evidence])]
            )
        )
        full_prompt = (
            None
            if error
            else prompt(
                "Generate a read-only SQL query. Return only the SQL query.",
                request,
                schema,
            )
        )
        yield row.question_id, row.db_id, error, request, full_prompt, row.gold_sql


def gold_order_flags(data_dir):
    return [
        (row.question_id, text.ordered(text.candidate(row.gold_sql)))
        for row in load(data_dir, "bench_questions")
    ]


@functools.cache
def _load_saved_results(data_dir):
    def get_cell_value(cell):
        return canonical(
            next((field for field in (cell or {}).values() if field is not None), None)
        )

    results = defaultdict(dict)
    for row in sorted(load(data_dir, "result_rows"), key=lambda row: row.row_no):
        results[row.question_id, row.side][row.row_no] = tuple(
            map(get_cell_value, row.cells or [])
        )
    return dict(results)


def result_bag_profile(data_dir):
    for run_key, rows in _load_saved_results(data_dir).items():
        for values, row_numbers in group_by_key(rows, rows.get).items():
            yield *run_key, row_numbers[0], len(row_numbers), len(values)


def _load_completed_results(data_dir):
    run_keys = [
        (run.question_id, run.side)
        for run in load(data_dir, "query_runs")
        if run.error_text is None
    ]
    return {
        run_key: list(_load_saved_results(data_dir).get(run_key, {}).values())
        for run_key in run_keys
    }


def _iter_completed_pairs(data_dir):
    results = _load_completed_results(data_dir)
    for (question_id, side), actual in results.items():
        if side in VARIANTS and (question_id, "gold") in results:
            yield question_id, side, results[question_id, "gold"], actual


def compare_result_bags(data_dir):
    for *run_key, gold, actual in _iter_completed_pairs(data_dir):
        common = (Counter(gold) & Counter(actual)).total()
        missing = len(gold) - common
        extra = len(actual) - common
        yield *run_key, len(gold), len(actual), missing, extra, missing == extra == 0


def diagnose_mismatch(gold, actual):
    def build_multisets(extract):
        return [
            Counter(item for row in rows for item in extract(row))
            for rows in (gold, actual)
        ]

    column_counts = [max(map(len, rows), default=0) for rows in (gold, actual)]
    mismatched_columns = [
        i + 1
        for i in range(max(column_counts))
        if operator.ne(*build_multisets(lambda row: row[i : i + 1]))
    ]
    conditions = {
        "no_rows": not actual,
        "column_count": gold and column_counts[0] != column_counts[1],
        "repeats": set(actual) == set(gold),
        "subset": set(actual) <= set(gold),
        "superset": set(actual) >= set(gold),
        "column_order": operator.eq(
            *build_multisets(lambda row: [frozenset(Counter(row).items())])
        ),
        "some_columns": 0 < len(mismatched_columns) < column_counts[0],
    }
    return next(filter(conditions.get, conditions), "other_rows"), mismatched_columns


def diagnose_wrong_results(data_dir):
    for *run_key, gold, actual in _iter_completed_pairs(data_dir):
        if Counter(gold) != Counter(actual):
            yield *run_key, *diagnose_mismatch(gold, actual)


def compare_result_order(data_dir):
    for *run_key, gold, actual in _iter_completed_pairs(data_dir):
        mismatches = [
            position
            for position, (gold_row, actual_row) in enumerate(
                itertools.zip_longest(gold, actual), 1
            )
            if gold_row != actual_row
        ]
        yield *run_key, len(mismatches), min(mismatches, default=None), not mismatches


def outcome(gold_sql, gold, actual):
    is_ordered = text.ordered(text.candidate(gold_sql))
    if gold is None or gold[10000:] or is_ordered is None:
        return "gold_failed"
    if actual is None or actual[10000:]:
        return "run_failed" if actual is None else "too_many_rows"
    if Counter(gold) - Counter(actual) or len(gold) != len(actual):
        return "wrong_rows"
    return "wrong_order" if is_ordered and gold != actual else "correct"


def _load_predictions(data_dir):
    return {
        (row.question_id, row.variant_name): row.actual
        for row in load(data_dir, "bench_predictions")
    }


def evaluate_predictions(data_dir):
    """Yield ``(question, variant, outcome, prediction)`` for each variant of every question that has query runs."""
    results = _load_completed_results(data_dir)
    predictions = _load_predictions(data_dir)
    executed_question_ids = {run.question_id for run in load(data_dir, "query_runs")}
    for question, variant in itertools.product(
        load(data_dir, "bench_questions"), VARIANTS
    ):
        if question.question_id in executed_question_ids:
            gold, actual = (
                results.get((question.question_id, side)) for side in ("gold", variant)
            )
            prediction = predictions.get((question.question_id, variant))
            yield question, variant, outcome(
                question.gold_sql, gold, actual
            ), prediction


def execution_match(data_dir):
    return [
        (question.question_id, variant, status, status == "correct")
        for question, variant, status, _ in evaluate_predictions(data_dir)
    ]


def accuracy_by_database(data_dir):
    for db_id, rows in group_by_key(
        evaluate_predictions(data_dir), lambda row: row[0].db_id
    ).items():
        statuses = [row[2] for row in rows]
        base, adapter = (
            [status == "correct" for status in statuses[offset::2]] for offset in (0, 1)
        )
        pairs = list(zip(base, adapter))
        gold_failures = statuses.count("gold_failed") // 2
        yield db_id, len(base), gold_failures, rate(base), rate(adapter), pairs.count(
            (1, 0)
        ), pairs.count((0, 1))


def benchmark_saved_run_report(data_dir):
    for variant in VARIANTS:
        variant_rows = [
            row for row in evaluate_predictions(data_dir) if row[1] == variant
        ]
        scores = [
            metrics(question.gold_sql, actual)
            for question, _, _, actual in variant_rows
        ]
        yield variant, *summarize_metrics(scores), rate(
            row[2] == "correct" for row in variant_rows
        )


def schema_guard_audit(data_dir):
    counts = Counter(
        (
            variant,
            status == "correct",
            names.verdict(text.candidate(actual), schemas(data_dir).get(question.db_id))
            in ("ok", "skipped"),
        )
        for question, variant, status, actual in evaluate_predictions(data_dir)
    )
    for variant in VARIANTS:
        confusion_matrix = [
            counts[variant, correct, accepted]
            for correct in (True, False)
            for accepted in (True, False)
        ]
        yield variant, *confusion_matrix, rate(
            [False] * confusion_matrix[2] + [True] * confusion_matrix[3]
        )


def guarded_benchmark_accuracy(data_dir, first="adapter", repair="base"):
    def validate_prediction(question, _, status, actual):
        sql = text.candidate(actual)
        error = text.keyword_reason(sql) or names.verdict(
            sql, schemas(data_dir).get(question.db_id)
        )
        return None if error in ("ok", "skipped") else error, status == "correct"

    for question_id, rows in group_by_key(
        evaluate_predictions(data_dir), lambda row: row[0].question_id
    ).items():
        (first_error, first_correct), (repair_error, repair_correct) = map(
            {row[1]: validate_prediction(*row) for row in rows}.get, (first, repair)
        )
        if first_error is None:
            yield question_id, None, None, "first", first_correct, first_correct
        else:
            yield question_id, first_error, repair_error, (
                "none" if repair_error else "repair"
            ), first_correct, repair_correct and not repair_error


def diff_clauses(gold, actual):
    def parse_clauses(sql):
        clause_keywords = "with select from where group having order limit union intersect except".split()
        (tokens,), clauses = (
            text.split_statements(text.tokenize_without_comments(sql)),
            [],
        )
        for token, depth in zip(tokens, text.compute_paren_depths(tokens)):
            if token.kind == "word" and token.text in clause_keywords and depth == 0:
                clauses.append([])
            clauses[-1].append(
                (token.text, "word" if token.kind == "quoted" else token.kind)
            )
        return group_by_key(clauses, lambda clause: clause[0][0])

    gold_clauses = parse_clauses(gold)
    actual_clauses = parse_clauses(actual)
    changed = [
        keyword
        for keyword in gold_clauses.keys() & actual_clauses
        if gold_clauses[keyword] != actual_clauses[keyword]
    ]
    return (
        sorted(gold_clauses.keys() - actual_clauses),
        sorted(actual_clauses.keys() - gold_clauses),
        sorted(changed),
    )


def clause_mismatches(data_dir):
    gold_sql_by_id = {
        row.question_id: row.gold_sql for row in load(data_dir, "bench_questions")
    }
    for (question_id, variant), actual in _load_predictions(data_dir).items():
        sql_pair = text.candidate(gold_sql_by_id.get(question_id)), text.candidate(
            actual
        )
        if all(text.form(sql).single_query for sql in sql_pair):
            yield question_id, variant, *diff_clauses(*sql_pair)


def pattern(sql):
    keywords = "with select distinct from left join where and or not in exists between like group having order limit"
    keywords += " union intersect except case over count sum avg min max"
    words = [
        word
        for word in text.words(text.tokenize_without_comments(sql))
        if word in keywords.split()
    ]
    return " ".join(words).upper() if text.form(sql).single_query else None


def query_pattern_coverage(data_dir):
    counts = Counter(
        (pattern(record.output_text), "train")
        for record in load_valid_records(data_dir, "train")
    )
    counts.update(
        (pattern(text.candidate(row.gold_sql)), "asked")
        for row in load(data_dir, "bench_questions")
    )
    for question, variant, status, _ in evaluate_predictions(data_dir):
        counts[pattern(text.candidate(question.gold_sql)), "judged"] += (
            variant == "base"
        )
        counts[pattern(text.candidate(question.gold_sql)), variant] += (
            status == "correct"
        )
    for query_pattern in {query_pattern for query_pattern, _ in counts} - {None}:
        yield query_pattern, *(
            counts[query_pattern, metric]
            for metric in ("train", "asked", "judged", *VARIANTS)
        )


def schema_linking_report(data_dir):
    def get_referenced_columns(output):
        sql = text.candidate(output)
        references = text.form(sql).single_query and names.names(sql)
        pairs = (
            itertools.product(references.tables, references.columns)
            if references
            else ()
        )
        return {
            (table, name)
            for (table, alias, cte), (qualifier, name, *_) in pairs
            if not cte and qualifier in ("", table, alias)
        }

    counts = Counter()
    predictions = _load_predictions(data_dir)
    for question in load(data_dir, "bench_questions"):
        gold = get_referenced_columns(question.gold_sql)
        base, adapter = (
            get_referenced_columns(predictions.get((question.question_id, variant)))
            for variant in VARIANTS
        )
        for metric_index, columns in enumerate(
            [gold, gold - base, base - gold, gold - adapter, adapter - gold]
        ):
            counts.update((question.db_id, *column, metric_index) for column in columns)
    catalog = load(data_dir, "db_columns")
    for column in {
        (row.db_id, row.table_name.casefold(), row.column_name.casefold())
        for row in catalog
    }:
        if not column[1].startswith("sqlite_"):
            yield *column, *(counts[*column, metric_index] for metric_index in range(5))


def _categorize_outcome(data_dir, question, status, sql):
    schema_verdict = names.verdict(sql, schemas(data_dir).get(question.db_id))
    conditions = {
        "correct": status == "correct",
        "gold_failed": status == "gold_failed",
        "no_answer": not sql,
        "invalid_sql": not text.form(sql).well_formed,
        "unsafe_sql": not text.form(sql).single_query or text.keyword_reason(sql),
        "hallucinated_table": schema_verdict == "unknown_table",
        "hallucinated_column": schema_verdict == "unknown_column",
        "run_failed": status in ("run_failed", "too_many_rows"),
    }
    return next(filter(conditions.get, conditions), "semantic_mismatch")


def benchmark_scorecard(data_dir):
    for key, rows in group_by_key(
        evaluate_predictions(data_dir), lambda row: (row[0].db_id, row[1])
    ).items():
        predictions = [
            (question, status, text.candidate(actual))
            for question, _, status, actual in rows
        ]
        schema = schemas(data_dir).get(key[0])
        rejected_correctness = [
            status == "correct"
            for _, status, sql in predictions
            if names.verdict(sql, schema) not in ("ok", "skipped")
        ]
        category_counts = Counter(
            _categorize_outcome(data_dir, *prediction) for prediction in predictions
        )
        top_error = max(
            sorted(category_counts.keys() - {"correct", "gold_failed"}),
            key=category_counts.get,
            default=None,
        )
        yield *key, len(rows), category_counts["correct"] / len(
            rows
        ), rejected_correctness.count(False), rejected_correctness.count(
            True
        ), top_error


def error_taxonomy(data_dir):
    rows = [
        (
            variant,
            _categorize_outcome(data_dir, question, status, text.candidate(actual)),
            metrics(question.gold_sql, actual)[1],
        )
        for question, variant, status, actual in evaluate_predictions(data_dir)
    ]
    for key, group_rows in group_by_key(rows, lambda row: row[:2]).items():
        yield *key, len(group_rows), 2 * len(group_rows) / len(rows), sum(
            row[2] for row in group_rows
        )


def _sample_runnable_questions(data_dir):
    runnable_db_ids = ("shared_freight", "shared_supply", "shared_trade")
    questions = [
        row for row in load(data_dir, "bench_questions") if row.db_id in runnable_db_ids
    ]
    questions_by_db = group_by_key(
        sorted(questions, key=lambda row: shuffle_sort_key(row.question_id)),
        lambda row: row.db_id,
    )
    ranked_questions = {
        (rank, db_id): row
        for db_id, db_questions in questions_by_db.items()
        for rank, row in enumerate(db_questions)
    }
    return [ranked_questions[key] for key in sorted(ranked_questions)[:30]]


def _execute_query(data_dir, db_id, output):
    """Extract the SQL from ``output``, run it in DuckDB, and return ``(status, rows, column_count)``."""
    sql = text.candidate(output)
    if text.keyword_reason(sql) or text.strict_reason(sql):
        return "refused", None, None
    connection = connect_duckdb(
        data_dir,
        {row.table_name for row in load(data_dir, "db_columns") if row.db_id == db_id},
    )
    try:
        rows = connection.execute(sql).fetchall()
    except duckdb.Error:
        return "failed", None, None
    if rows[10000:]:
        return "too_many_rows", None, None
    return (
        "ok",
        [tuple(map(canonical, row)) for row in rows],
        len(connection.description),
    )


def benchmark_gold_preflight(data_dir):
    for question in _sample_runnable_questions(data_dir):
        status, rows, column_count = _execute_query(
            data_dir, question.db_id, question.gold_sql
        )
        yield question.question_id, question.db_id, status, (
            None if rows is None else len(rows)
        ), column_count


def benchmark_execution_report(data_dir):
    predictions = _load_predictions(data_dir)
    for question, variant in itertools.product(
        _sample_runnable_questions(data_dir), VARIANTS
    ):
        actual = predictions.get((question.question_id, variant))
        results = (
            _execute_query(data_dir, question.db_id, sql)[1]
            for sql in (question.gold_sql, actual)
        )
        is_correct = outcome(question.gold_sql, *results) == "correct"
        yield question.question_id, variant, question.db_id, *metrics(
            question.gold_sql, actual
        ), is_correct
