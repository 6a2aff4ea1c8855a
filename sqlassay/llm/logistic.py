"""Logistic regression on a small number of features, for combining signals and calibrating scores as probabilities."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.llm.examples import Examples, StoredExamples, examples_from_arrays

_MAX_STEPS = 100
_INTERCEPT_PENALTY = 0.01
_MAX_PENALTY = 1e6


class LogisticModel(NamedTuple):
    slopes: np.ndarray
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.slopes + self.intercept)

    def log_odds(self, features: Sequence[Column]) -> Column:
        terms = (
            feature * slope
            for feature, slope in zip(features, self.slopes.tolist(), strict=True)
        )
        return sum(terms, F.lit(self.intercept))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sigmoid_column(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | None = None,
    penalty: float = 1.0,
) -> LogisticModel:
    """Fit a logistic regression on in-memory arrays. See ``fit_logistic_on_examples``."""
    return fit_logistic_on_examples(
        examples_from_arrays(features, labels, weights), penalty
    )


def fit_logistic_on_examples(
    examples: Examples | StoredExamples, penalty: float = 1.0
) -> LogisticModel:
    """Fit by full-batch Newton's method on standardised features. Empty input gives a model that predicts 0.5.

    Each feature's ridge penalty starts at ``penalty`` and is raised to maximize the marginal likelihood (MacKay's
    update). This shrinks features to near zero when their only support is a chance correlation in a few rows.
    """
    sums = examples.total(
        lambda batch: np.append(batch.weights @ batch.features, batch.weights.sum())
    )
    if not sums[-1]:
        return LogisticModel(np.zeros(examples.width), 0.0)
    mean = sums[:-1] / sums[-1]
    scale = np.sqrt(
        examples.total(lambda batch: batch.weights @ (batch.features - mean) ** 2)
        / sums[-1]
    )
    scale[scale < 1e-9] = 1
    ridge = np.append(np.full(examples.width, penalty), _INTERCEPT_PENALTY)

    def compute_gradient_and_hessian(batch: Examples, coefs: np.ndarray) -> np.ndarray:
        design = np.column_stack(
            [(batch.features - mean) / scale, np.ones(len(batch.features))]
        )
        predicted = sigmoid(design @ coefs)
        residuals = batch.weights * (predicted - batch.outcomes)
        curvatures = batch.weights * predicted * (1 - predicted)
        return np.vstack([design.T @ residuals, (design.T * curvatures) @ design])

    coefs = np.zeros(len(ridge))
    for _ in range(_MAX_STEPS):
        derivatives = examples.total(
            functools.partial(compute_gradient_and_hessian, coefs=coefs)
        ).reshape(-1, len(coefs))
        covariance = np.linalg.inv(derivatives[1:] + np.diag(ridge))
        step = covariance @ (derivatives[0] + ridge * coefs)
        coefs -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
        if np.abs(step).max() < 0.1:
            updated_ridge = (1 - ridge * np.diag(covariance)) / (coefs**2 + 1e-12)
            ridge[:-1] = np.clip(updated_ridge[:-1], penalty, _MAX_PENALTY)
    slopes = coefs[:-1] / scale
    return LogisticModel(slopes, float(coefs[-1] - slopes @ mean))
