"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

High-recall patterns generate overlapping candidate spans. Boosted trees score each span on format and context features,
and Platt scaling on held-out examples calibrates the score to a probability. Each PII kind uses the lowest threshold
that meets the target precision on the held-out set. Email addresses, IP addresses, card numbers and international phone
numbers that pass format validation are always redacted.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import DataError, require
from sqlassay.functions.expressions import ColumnOrName
from sqlassay.llm.boosting import BoostedTrees, fit_boosted_trees_on_examples
from sqlassay.llm.documents import text_or_empty, uniform
from sqlassay.llm.examples import Examples, examples_from_table
from sqlassay.llm.logistic import LogisticModel, fit_logistic_on_examples
from sqlassay.llm.pii_spans import (
    RULE_BASED_KINDS,
    LEARNED_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    exclude_contained_spans,
    span_features,
)
from sqlassay.llm.tasks import Columns, map_texts, make_text_udf, transposed
from sqlassay.sources.workspace import materialize_to_parquet

_CALIBRATION_FRACTION = 0.25
_CANDIDATES_PER_CALL = 4096
_THRESHOLDS = np.arange(50, 100) / 100

_LABELLED_SCHEMA = "draw double, features array<double>, outcome boolean"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_FINDINGS_DDL = "spans array<struct<kind: string, start: int, end: int, probability: double>>, redacted string"


class PiiModel(NamedTuple):
    trees: BoostedTrees
    calibration: LogisticModel
    thresholds: dict[str, float]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.probability(self.trees.log_odds(features)[:, None])


def train_pii_model(examples: DataFrame, precision: float = 0.98) -> PiiModel:
    """Train and calibrate a PII model on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches a ground-truth span. Candidates contained in a span of another kind
    are excluded from training. Thresholds are at least 0.5, and a kind that meets ``precision`` at no threshold is
    never predicted. Null texts and spans are treated as empty. Raises ``DataError`` if there are too few candidates.
    """
    require(0 < precision <= 1, "Need 0 < precision <= 1.")
    examples = examples.select(
        text_or_empty().alias("text"), "spans", uniform("text").alias("draw")
    )
    candidates = materialize_to_parquet(
        map_texts(examples, _label_candidates, _LABELLED_SCHEMA)
    )
    is_held_out = F.col("draw") < _CALIBRATION_FRACTION
    has_both_splits, num_features = candidates.agg(
        F.some(is_held_out) & F.some(~is_held_out), F.max(F.size("features"))
    ).first()
    if not has_both_splits:
        raise DataError(
            "The examples hold too few candidates to fit and calibrate a model."
        )

    trees = fit_boosted_trees_on_examples(
        examples_from_table(candidates.filter(~is_held_out), num_features)
    )
    held_out = examples_from_table(candidates.filter(is_held_out), num_features)
    scored = held_out.mapped(
        lambda part: part._replace(features=trees.log_odds(part.features)[:, None])
    )
    model = PiiModel(trees, fit_logistic_on_examples(scored), {})
    counts = held_out.total(
        functools.partial(_count_by_threshold, model=model)
    ).reshape(2, len(LEARNED_KINDS), -1)
    return model._replace(
        thresholds={
            kind: _select_threshold(*kind_counts, precision)
            for kind, *kind_counts in zip(LEARNED_KINDS, *counts)
        }
    )


def detect_pii(text: ColumnOrName, model: PiiModel) -> Column:
    """Return a struct of the detected PII ``spans`` and the ``redacted`` text, with placeholders such as ``[EMAIL]``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``probability``. Spans are sorted by
    kind, rule-based kinds first, and then by start offset. Candidates contained in a rule-based span or a longer
    accepted span are dropped as redundant; for identical offsets, the one with the higher probability is kept.
    Overlapping spans are merged into one redaction. Null text is treated as empty. Each text is scanned in full within
    a single task, in time linear in its length.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        flagged_texts = zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist(),
        )
        return pa.array(
            [
                _detect_and_redact(text, model) if may_contain_pii else ([], text)
                for text, may_contain_pii in flagged_texts
            ],
            _FINDINGS_TYPE,
        )

    return make_text_udf(detect_batch, _FINDINGS_DDL)(text_or_empty(text))


def _label_candidates(chunk: pa.RecordBatch) -> Columns:
    rows = []
    for text, spans, split_value in zip(*chunk.to_pydict().values()):
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in spans or ()
            if span
        }
        for kind, spans in itertools.groupby(
            find_candidate_spans(text), lambda span: span.kind
        ):
            training_spans = exclude_contained_spans(
                list(spans), [span for span in true_spans if span.kind != kind]
            )
            rows += [
                (split_value, span_features(text, span), span in true_spans)
                for span in training_spans
            ]
    return transposed(rows, 3)


def _count_by_threshold(part: Examples, model: PiiModel) -> np.ndarray:
    """Count predicted and true positives per kind and threshold. The leading features one-hot encode the kind."""
    kind_indicators = part.features[:, : len(LEARNED_KINDS)].T
    meets_threshold = model.probability(part.features)[:, None] >= _THRESHOLDS
    return np.array(
        [
            (kind_indicators * weights) @ meets_threshold
            for weights in (part.weights, part.weights * part.outcomes)
        ]
    )


def _select_threshold(
    predicted_positives: np.ndarray, true_positives: np.ndarray, precision: float
) -> float:
    return float(
        _THRESHOLDS[
            true_positives / np.maximum(predicted_positives, 1) >= precision
        ].min(initial=np.inf)
    )


def _detect_and_redact(text: str, model: PiiModel) -> tuple[list[tuple], str]:
    detections = [(span, 1.0) for span in find_rule_based_spans(text)]
    detections += _filter_candidates(
        text,
        exclude_contained_spans(
            find_candidate_spans(text), [span for span, _ in detections]
        ),
        model,
    )

    output_spans, redacted_parts, max_end = [], [], 0
    for span, probability in sorted(
        detections, key=lambda pair: (pair[0].start, -pair[0].end, -pair[1])
    ):
        if span.end > max_end or span.kind in RULE_BASED_KINDS:
            output_spans.append((*span, probability))
        if span.start >= max_end:
            redacted_parts += text[max_end : span.start], f"[{span.kind.upper()}]"
        max_end = max(max_end, span.end)
    kind_order = RULE_BASED_KINDS + LEARNED_KINDS
    return sorted(output_spans, key=lambda span: kind_order.index(span[0])), "".join(
        [*redacted_parts, text[max_end:]]
    )


def _filter_candidates(
    text: str, candidates: list[Span], model: PiiModel
) -> Iterator[tuple[Span, float]]:
    for offset in range(0, len(candidates), _CANDIDATES_PER_CALL):
        spans = candidates[offset : offset + _CANDIDATES_PER_CALL]
        probabilities = model.probability(
            np.array([span_features(text, span) for span in spans])
        ).tolist()
        yield from (
            pair
            for pair in zip(spans, probabilities)
            if pair[1] >= model.thresholds[pair[0].kind]
        )
