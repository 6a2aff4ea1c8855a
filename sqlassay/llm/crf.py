"""A linear-chain conditional random field (CRF) with forward-backward inference and gradient ascent training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLOCK = 48
_LEARNING_RATE = 0.3


class SequenceBatch(NamedTuple):
    """Concatenated sequences. Identical tokens share a type, and features are stored once per type."""

    types: np.ndarray
    is_first: np.ndarray
    features: np.ndarray
    feature_types: np.ndarray


class Crf(NamedTuple):
    """Model parameters as log potentials: ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal label probabilities given its whole sequence, indexed ``[label, token]``."""
        forward, evidence, backward = self._sweep(batch)
        return _normalise(forward * evidence * backward)

    def gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient for ``labels``: observed minus expected feature and transition counts."""
        forward, evidence, backward = self._sweep(batch)
        observed = np.eye(len(self.transitions))[:, labels]
        residuals = observed - _normalise(forward * evidence * backward)
        weight_grads = [
            np.bincount(
                batch.features,
                np.bincount(batch.types, row)[batch.feature_types],
                self.weights.shape[1],
            )
            for row in residuals
        ]
        next_idx = np.flatnonzero(~batch.is_first)
        potentials = np.exp(self.transitions)
        left = (forward * evidence)[:, next_idx - 1]
        right = (evidence * backward)[:, next_idx]
        expected = potentials * (
            left / (left * (potentials @ right)).sum(axis=0) @ right.T
        )
        return (
            np.array(weight_grads),
            observed[:, next_idx - 1] @ observed[:, next_idx].T - expected,
        )

    def _sweep(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.array(
            [
                np.bincount(batch.feature_types, row.take(batch.features))
                for row in self.weights
            ]
        )
        evidence = np.exp(scores - scores.max(axis=0)).take(batch.types, axis=1)
        potentials = np.exp(self.transitions)
        backward = _forward_messages(
            evidence[:, ::-1], np.roll(batch.is_first, -1)[::-1], potentials.T
        )[:, ::-1]
        return (
            _forward_messages(evidence, batch.is_first, potentials),
            evidence,
            backward,
        )


def fit_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    shape: tuple[int, int],
    steps: int = 40,
    penalty: float = 1.0,
) -> Crf:
    """Maximise the log likelihood with AdaGrad and an L2 ``penalty``. ``shape`` is ``(n_labels, n_features)``."""
    active_features, reindexed = np.unique(batch.features, return_inverse=True)
    batch = batch._replace(features=reindexed)
    crf = Crf(
        np.zeros((shape[0], len(active_features))), np.zeros((shape[0], shape[0]))
    )
    accumulators = [np.ones_like(param) for param in crf]
    for _ in range(steps):
        for param, grad, grad_sq_sum in zip(
            crf, crf.gradient(batch, labels), accumulators
        ):
            grad = grad - penalty * param
            grad_sq_sum += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    weights = np.zeros(shape, np.float32)
    weights[:, active_features] = crf.weights
    return Crf(weights, crf.transitions)


def _forward_messages(
    evidence: np.ndarray, is_first: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each token from all earlier tokens in its sequence.

    Tokens are split into blocks that are processed in lockstep. Each block starts from the previous block's outgoing
    message in the last iteration, until those messages converge. The influence of distant tokens decays quickly, so
    two or three iterations are usually enough.
    """
    n_labels, n_tokens = evidence.shape
    n_blocks = -(-n_tokens // _BLOCK)
    padding = (0, n_blocks * _BLOCK - n_tokens)
    evidence = np.pad(evidence, ((0, 0), padding), constant_values=1).reshape(
        n_labels, n_blocks, _BLOCK
    )
    evidence = evidence.transpose(2, 0, 1).copy()
    is_first = np.pad(is_first, padding).reshape(n_blocks, _BLOCK).T

    messages = np.empty_like(evidence)
    incoming = np.ones((n_labels, n_blocks))
    for _ in range(n_blocks):
        message = incoming
        for step in range(_BLOCK):
            messages[step] = np.where(is_first[step], 1, message)
            message = potentials.T @ _normalise(messages[step] * evidence[step])
        incoming, previous = np.roll(message, 1, axis=1), incoming
        if np.allclose(incoming, previous, rtol=1e-12, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_tokens]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
