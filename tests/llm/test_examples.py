"""Test that models fitted with Spark aggregations match those fitted in memory on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from sqlassay.llm import examples
from sqlassay.llm.boosting import fit_boosted_trees_on_examples, fit_boosted_trees
from sqlassay.llm.logistic import fit_logistic, fit_logistic_on_examples, sigmoid
from sqlassay.sources.small_tables import create_small_df

EXAMPLES_SCHEMA = "features array<double>, outcome boolean"


@pytest.fixture(scope="module")
def arrays():
    """Return high-cardinality, low-cardinality and constant features with their outcomes, including duplicate rows."""
    rng = np.random.default_rng(0)
    features = (rng.normal(size=(3000, 4)) * [100, 3, 0.5, 0]).round() / 7
    return features, rng.random(3000) < sigmoid(features @ [0.1, -2, 9, 0] + 0.5)


@pytest.fixture(
    params=[(500, examples.StoredExamples), (5000, examples.Examples)],
    ids=["stored", "held"],
)
def table(spark, arrays, monkeypatch, request):
    monkeypatch.setattr(examples, "MAX_LOCAL_ROWS", request.param[0])
    dataset = examples.examples_from_table(
        create_small_df(
            spark, zip(*(array.tolist() for array in arrays)), EXAMPLES_SCHEMA
        ),
        4,
    )
    assert isinstance(dataset, request.param[1])
    return dataset


def test_quantiles_use_distinct_values(arrays, table):
    probabilities = np.linspace(0, 1, 32)
    expected = [np.quantile(np.unique(column), probabilities) for column in arrays[0].T]
    assert table.quantiles(probabilities) == pytest.approx(np.array(expected))


def test_logistic_regression_matches_in_memory_fit(arrays, table):
    actual = fit_logistic_on_examples(table)
    expected = fit_logistic(*arrays)
    assert (*actual.slopes, actual.intercept) == pytest.approx(
        (*expected.slopes, expected.intercept), rel=1e-7
    )


def test_boosted_trees_match_in_memory_fit(arrays, table):
    (features, outcomes), model = arrays, fit_boosted_trees_on_examples(
        table, trees=8, depth=3
    )
    assert all(
        map(
            np.array_equal,
            model,
            fit_boosted_trees(features, outcomes, trees=8, depth=3),
        )
    )
    outputs = model.outputs(features)
    for tree_index, leaf_values in enumerate(outputs.T):
        predicted = sigmoid(outputs[:, :tree_index].sum(axis=1))
        for leaf_value in np.unique(leaf_values):
            leaf_probs = predicted[leaf_values == leaf_value]
            leaf_outcomes = outcomes[leaf_values == leaf_value]
            assert leaf_value == pytest.approx(
                0.3
                * (leaf_outcomes - leaf_probs).sum()
                / ((leaf_probs * (1 - leaf_probs)).sum() + 2),
                abs=1e-6,
            )


def test_empty_input_yields_zero_coefficients(spark):
    model = fit_logistic_on_examples(
        examples.examples_from_table(create_small_df(spark, [], EXAMPLES_SCHEMA), 2)
    )
    assert (*model.slopes, model.intercept) == (0, 0, 0)
