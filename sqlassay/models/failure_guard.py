"""Estimate the probability that a predicted query returns a wrong result, without executing it or using the gold query.

The model is a logistic regression on a few binary signals. Spark computes the signals and counts failures per signal
combination. The number of combinations is fixed, so the cost of fitting is independent of the data size.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.grounding import PASSING_VERDICTS
from sqlassay.functions.safety import keyword_gate
from sqlassay.functions.text import contains_any_word, find_all_matches

SIGNALS = (
    "intercept",
    "is_adapter",
    "ungrounded",
    "not_query",
    "fails_keyword_gate",
    "value_not_asked_for",
    "number_not_asked_for",
    "asked_number_unused",
    "hinted_column_unused",
    "selects_all_columns",
    "uses_distinct",
    "uses_limit",
    "uses_order",
    "uses_join",
    "uses_group",
)
NUM_FOLDS = 5

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 30


class TrainedGuard(NamedTuple):
    """Weights fitted on all rows, out-of-fold scores (with folds split by question), and the AUC of those scores."""

    weights: dict[str, float]
    held_out: DataFrame
    held_out_auc: float | None


def with_signals(grounded: DataFrame) -> DataFrame:
    """Add a ``signals`` bitmask, one bit per ``SIGNALS`` entry, to the output of ``benchmark_reports.with_grounding``."""
    normalized = grounded.withColumns(
        {
            "_asked": F.lower(F.concat_ws(" ", "question", "evidence")),
            "_sql": F.lower("candidate"),
        }
    )
    question_text = F.col("_asked")
    sql = F.col("_sql")

    def has_unmatched_numbers(text: Column, other: Column) -> Column:
        number_pattern = r"\b(?![01]\b)\d++\b"
        return (
            F.size(
                F.array_except(
                    find_all_matches(text, number_pattern),
                    find_all_matches(other, number_pattern),
                )
            )
            > 0
        )

    def any_missing(substrings: Column, text: Column) -> Column:
        return F.exists(substrings, lambda substring: ~text.contains(substring))

    flags = {
        "intercept": F.lit(True),
        "is_adapter": F.col("variant_name") == "adapter",
        "ungrounded": ~F.col("verdict").isin(*PASSING_VERDICTS),
        "not_query": F.col("verdict") == "not_query",
        "fails_keyword_gate": keyword_gate("candidate").isNotNull(),
        "value_not_asked_for": any_missing(
            find_all_matches(sql, "'%?([^']*?)%?'", 1), question_text
        ),
        "number_not_asked_for": has_unmatched_numbers(sql, question_text),
        "asked_number_unused": has_unmatched_numbers(question_text, sql),
        "hinted_column_unused": any_missing(
            find_all_matches(question_text, r"\w\.(\w++)", 1), sql
        ),
        "selects_all_columns": sql.rlike(r"select\s++\*"),
        **{
            f"uses_{word}": contains_any_word(sql, [word])
            for word in ("distinct", "limit", "order", "join", "group")
        },
    }
    bitmask = sum(
        F.when(flags[name], 1 << bit).otherwise(0) for bit, name in enumerate(SIGNALS)
    )
    return normalized.select(*grounded.columns, bitmask.alias("signals"))


def train(labeled: DataFrame, seed: int = 42) -> TrainedGuard:
    """Fit the model on a materialized DataFrame with ``question_id``, ``signals`` and ``failed`` columns."""
    with_fold = labeled.withColumn(
        "fold",
        F.pmod(F.xxhash64(F.lit(seed), "question_id"), F.lit(NUM_FOLDS)).cast("int"),
    )
    # Collects at most NUM_FOLDS * 2 ** len(SIGNALS) rows.
    grouped_counts = (
        with_fold.groupBy("fold", "signals")
        .agg(F.count("*"), F.count_if("failed"))
        .collect()
    )
    folds, signals, totals, failures = (
        np.array(sorted(grouped_counts), dtype=np.int64).reshape(-1, 4).T
    )
    design_matrix = (signals[:, None] >> np.arange(len(SIGNALS))) & 1

    fold_weights = np.array(
        [
            _fit_ridge_logistic(
                design_matrix, totals * (folds != fold), failures * (folds != fold)
            )
            for fold in range(NUM_FOLDS)
        ]
    )
    held_out = with_fold.withColumn(
        "failure_score",
        _failure_probability(F.lit(fold_weights.tolist())[F.col("fold")]),
    ).drop("fold")
    auc = _roc_auc(
        (design_matrix * fold_weights[folds]).sum(axis=1), failures, totals - failures
    )
    return TrainedGuard(
        dict(
            zip(SIGNALS, _fit_ridge_logistic(design_matrix, totals, failures).tolist())
        ),
        held_out,
        auc,
    )


def with_failure_score(grounded: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Score new rows from ``benchmark_reports.with_grounding`` using saved weights."""
    score = _failure_probability(F.lit([weights[name] for name in SIGNALS]))
    return with_signals(grounded).withColumn("failure_score", score).drop("signals")


def _failure_probability(weights: Column) -> Column:
    terms = F.transform(weights, lambda weight, bit: weight * F.getbit("signals", bit))
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
    )


def _fit_ridge_logistic(
    design_matrix: np.ndarray, totals: np.ndarray, failures: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression on grouped counts using Newton's method with a bounded step size."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (totals * probs - failures) + _RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (totals * probs * (1 - probs))
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def _roc_auc(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float | None:
    if not (positives.any() and negatives.any()):
        return None
    rank = np.unique(scores, return_inverse=True)[1]
    positives = np.bincount(rank, positives)
    negatives = np.bincount(rank, negatives)
    return float(
        positives
        @ (negatives.cumsum() - negatives / 2)
        / (positives.sum() * negatives.sum())
    )
