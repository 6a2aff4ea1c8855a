"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

from sqlassay.llm.examples import Examples, StoredExamples, examples_from_arrays
from sqlassay.llm.logistic import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 2.0
# Number of trees between updates of the stored log odds. In between, every pass re-evaluates the newer trees.
_TREES_PER_UPDATE = 6
# Multiples of this step sum without rounding error, so row order never breaks a tie between equal-gain splits.
_QUANTIZATION_STEP = 2.0**-24


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order: node ``n`` routes a row to ``2n + 2`` if above the threshold, else ``2n + 1``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.outputs(features).sum(axis=1)

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row in each tree."""
        num_trees, num_internal_nodes = self.columns.shape
        tree_idx = np.arange(num_trees)
        row_idx = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[row_idx, self.columns[tree_idx, node]]
                    > self.cuts[tree_idx, node]
                )
            )
        return self.leaves[tree_idx, node - num_internal_nodes]

    def between(self, start: int, end: int) -> BoostedTrees:
        return BoostedTrees(*(array[start:end] for array in self))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees on in-memory arrays. See ``fit_boosted_trees_on_examples``."""
    return fit_boosted_trees_on_examples(
        examples_from_arrays(features, labels), trees, depth, learning_rate
    )


def fit_boosted_trees_on_examples(
    examples: Examples | StoredExamples,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree as a Newton step on the ensemble's logistic loss, with one aggregation over all rows per level."""
    # Use quantiles of the distinct values, so one frequent value can't take up the bins needed for rare ones.
    edges = examples.quantiles(np.linspace(0, 1, _NUM_BINS))
    examples = examples.mapped(functools.partial(_bin_features, edges=edges))

    # During training, split thresholds are stored as bin indices.
    model = BoostedTrees(
        *np.zeros((2, trees, 2**depth - 1), np.int64), np.zeros((trees, 2**depth))
    )
    num_applied = 0
    for tree_idx in range(trees):
        if tree_idx - num_applied == _TREES_PER_UPDATE:
            examples = examples.mapped(
                functools.partial(
                    _update_log_odds, trees=model.between(num_applied, tree_idx)
                )
            )
            num_applied = tree_idx
        for level in range(depth):
            num_nodes = 2**level
            histogram_fn = functools.partial(
                _compute_histograms,
                trees=model.between(num_applied, tree_idx + 1),
                level=level,
            )
            cumulative_sums = (
                examples.total(histogram_fn)
                .reshape(2, num_nodes, -1, _NUM_BINS)
                .cumsum(axis=3)
            )
            split_column, split_bin = np.divmod(
                _split_gain(*cumulative_sums).reshape(num_nodes, -1).argmax(axis=1),
                _NUM_BINS,
            )
            model.columns[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = split_column
            model.cuts[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = split_bin
        left_sums = cumulative_sums[:, np.arange(num_nodes), split_column, split_bin]
        neg_gradients, hessians = np.stack(
            [left_sums, cumulative_sums[:, :, 0, -1] - left_sums], axis=2
        ).reshape(2, -1)
        model.leaves[tree_idx] = (
            learning_rate * neg_gradients / (hessians + _LEAF_L2_PENALTY)
        )
    return model._replace(cuts=edges[model.columns, model.cuts])


def _bin_features(part: Examples, edges: np.ndarray) -> Examples:
    bins = [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, part.features.T)
    ]
    return part._replace(features=np.column_stack(bins).astype(np.uint8))


def _update_log_odds(part: Examples, trees: BoostedTrees) -> Examples:
    return part._replace(log_odds=sum(trees.outputs(part.features).T, part.log_odds))


def _compute_histograms(part: Examples, trees: BoostedTrees, level: int) -> np.ndarray:
    """Sum the loss's negative gradients and Hessians by node, column and bin, at ``level`` of the last tree."""
    bins = part.features
    row_idx = np.arange(len(part.features))
    node = np.zeros(len(bins), np.int64)
    for _ in range(level):
        node = (
            2 * node
            + 1
            + (bins[row_idx, trees.columns[-1, node]] > trees.cuts[-1, node])
        )
    num_nodes = 2**level
    probabilities = sigmoid(_update_log_odds(part, trees.between(0, -1)).log_odds)
    derivatives = np.array(
        [part.outcomes - probabilities, probabilities * (1 - probabilities)]
    )
    derivatives = (
        np.round(derivatives / _QUANTIZATION_STEP) * _QUANTIZATION_STEP * part.weights
    )

    histograms = np.empty((2, num_nodes, part.width, _NUM_BINS))
    node_offsets = (node - num_nodes + 1) * _NUM_BINS
    for column in range(part.width):
        flat_idx = node_offsets + bins[:, column]
        histograms[:, :, column] = [
            np.bincount(flat_idx, values, num_nodes * _NUM_BINS).reshape(num_nodes, -1)
            for values in derivatives
        ]
    return histograms


def _split_gain(neg_gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Return the gain from splitting a node after each bin, given cumulative sums over the bins."""
    left_gain = neg_gradients**2 / (hessians + _LEAF_L2_PENALTY)
    return left_gain + (neg_gradients[..., -1:] - neg_gradients) ** 2 / (
        hessians[..., -1:] - hessians + _LEAF_L2_PENALTY
    )
