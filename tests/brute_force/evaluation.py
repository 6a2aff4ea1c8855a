"""Reference implementations of scoring and metric breakdowns. A function named after a query returns its expected rows."""

from __future__ import annotations

import functools
import itertools
from types import SimpleNamespace

from tests.brute_force import text
from tests.brute_force.corpus import group_by_key, load_valid_records
from tests.helpers import load

VARIANTS = ("base", "adapter")
METRICS = ("non_empty", "exact_match", "sql_syntax_valid", "sql_safe")


def rate(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def get_comparison_text(gold, actual):
    return text.candidate(actual) if text.is_sql(gold) else actual


def metrics(gold, actual):
    answer = get_comparison_text(gold, actual)
    sql_metrics = (
        (text.form(answer).well_formed, not text.keyword_reason(answer))
        if text.is_sql(gold)
        else (None, None)
    )
    return (
        not text.blank(actual),
        text.normalised(gold) == text.normalised(answer),
        *sql_metrics,
    )


def summarize_metrics(all_metrics):
    exact, valid, safe = ([row[index] for row in all_metrics] for index in (1, 2, 3))
    return (
        len(exact),
        rate(exact),
        len(valid) - valid.count(None),
        rate(valid),
        rate(safe),
    )


def load_distinct_predictions(data_dir):
    by_id = {
        prediction.prediction_id: prediction
        for prediction in load(data_dir, "predictions")
    }
    return [by_id[prediction_id] for prediction_id in sorted(by_id)]


def _get_latest_predictions(data_dir):
    return {
        (prediction.example_id, prediction.variant_name): prediction
        for prediction in load_distinct_predictions(data_dir)
    }


@functools.cache
def scores(data_dir, *splits):
    latest_predictions = _get_latest_predictions(data_dir)
    rows = []
    for record, variant in itertools.product(
        load_valid_records(data_dir, *splits), VARIANTS
    ):
        prediction = latest_predictions.get((record.example_id, variant))
        actual = prediction.actual if prediction else None
        metric_values = metrics(record.output_text, actual)
        rows.append(
            SimpleNamespace(
                **vars(record),
                variant=variant,
                actual=actual,
                missing=not prediction,
                metrics=metric_values,
            )
        )
    return rows


def render_template_sql(request):
    return (
        "SELECT * FROM example_table WHERE description LIKE '%"
        + "''".join(request.strip().split("'"))
        + "%';"
    )


def generate_with_plugin(data_dir):
    return [
        (record.example_id, "template", render_template_sql(record.input_text))
        for record in load_valid_records(data_dir)
    ]


def score_predictions(data_dir):
    return [
        (score.example_id, score.variant, *score.metrics) for score in scores(data_dir)
    ]


def evaluate_base_and_adapter(data_dir):
    for variant in VARIANTS:
        variant_scores = [
            score for score in scores(data_dir, "test") if score.variant == variant
        ]
        yield variant, *summarize_metrics(
            [score.metrics for score in variant_scores]
        ), sum(score.missing for score in variant_scores)


def evaluate_generators(data_dir):
    for record in load_valid_records(data_dir, "test"):
        answers = (
            render_template_sql(record.input_text),
            "FROM".join(record.input_text.split("FORM")) + "\n### Instruction:",
        )
        for variant, actual in zip(VARIANTS, answers):
            yield record.example_id, variant, actual, *metrics(
                record.output_text, actual
            )


def base_vs_adapter_metrics(data_dir):
    for split, rows in group_by_key(
        scores(data_dir), lambda score: score.split_name
    ).items():
        for index, metric in enumerate(METRICS):
            values = [
                score.metrics[index]
                for score in rows
                if score.metrics[index] is not None
            ]
            base, adapter = values[::2], values[1::2]
            pairs = list(zip(base, adapter))
            yield split, metric, len(base), rate(base), rate(adapter), pairs.count(
                (0, 1)
            ), pairs.count((1, 0))


def transfer_by_origin(data_dir):
    for key, rows in group_by_key(
        scores(data_dir, "train", "test"), lambda score: (score.origin, score.variant)
    ).items():
        train, test = (
            [score.metrics[1] for score in rows if score.split_name == split]
            for split in ("train", "test")
        )
        yield *key, len(train), len(test), rate(train), rate(test), (
            rate(train) - rate(test) if train and test else None
        )


def _compute_match_rates(rows, key):
    for group_key, group_scores in group_by_key(
        rows, lambda score: (score.variant, *key(score))
    ).items():
        matches = [score.metrics[1] for score in group_scores]
        yield *group_key, len(matches), sum(matches), rate(matches)


def match_rate_by_overlap(data_dir):
    def overlap_keys(record):
        return record.schema_text.strip().casefold(), text.normalised(
            record.output_text
        )

    train_keys = {
        entry
        for record in load_valid_records(data_dir, "train")
        for entry in enumerate(overlap_keys(record))
    }
    return _compute_match_rates(
        scores(data_dir, "test"),
        lambda score: [entry in train_keys for entry in enumerate(overlap_keys(score))],
    )


def match_rate_by_schema_distance(data_dir):
    tables_by_schema = {
        r.schema_text: set((text.catalog(r.schema_text) or {}).items())
        for r in load_valid_records(data_dir)
    }
    distances, frontier = {}, {
        record.schema_text for record in load_valid_records(data_dir, "train")
    }
    for distance in itertools.takewhile(lambda _: frontier, itertools.count()):
        distances |= dict.fromkeys(frontier, distance)
        frontier_tables = set().union(
            *(tables_by_schema[schema] for schema in frontier)
        )
        frontier = {
            schema
            for schema, tables in tables_by_schema.items()
            if schema not in distances and tables & frontier_tables
        }
    return _compute_match_rates(
        scores(data_dir, "validation", "test"),
        lambda score: [distances.get(score.schema_text, -1)],
    )


def stream_score_upsert(data_dir):
    gold_by_id = {
        record.example_id: record.output_text for record in load_valid_records(data_dir)
    }
    for (example_id, variant), prediction in _get_latest_predictions(data_dir).items():
        if example_id in gold_by_id:
            yield example_id, variant, prediction.prediction_id, *metrics(
                gold_by_id[example_id], prediction.actual
            )


def stream_hourly_gate_rates(data_dir):
    def variant_hour_key(prediction):
        return prediction.variant_name, prediction.predicted_at.replace(
            minute=0, second=0, microsecond=0
        )

    for key, predictions in group_by_key(
        load_distinct_predictions(data_dir), variant_hour_key
    ).items():
        candidates = [text.candidate(prediction.actual) for prediction in predictions]
        invalid_rate = rate(not text.form(sql).well_formed for sql in candidates)
        unsafe_rate = rate(bool(text.keyword_reason(sql)) for sql in candidates)
        yield *key, len(predictions), invalid_rate, unsafe_rate, rate(
            prediction.latency_ms for prediction in predictions
        )
