"""Test the quality classifier against held-out labels, and its host and path priors. All sites are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlassay.llm.documents import read_corpus
from sqlassay.llm.logistic import fit_logistic, sigmoid
from sqlassay.llm.quality import score_quality
from sqlassay.llm.queries import document_quality
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import load
from tests.llm.corpora import EDGE_CASE_TEXTS, create_edge_case_documents

LABELS_SCHEMA = "doc_id long, good boolean"


def score_unlabelled_by_site(spark, labels_by_site):
    """Return the scored row of one unlabelled document per site, using identical text for all documents."""
    rows = [
        (site, label)
        for site, labels in labels_by_site.items()
        for label in [None, *labels]
    ]
    docs = [(doc_id, "The same words.", *site) for doc_id, (site, _) in enumerate(rows)]
    labels_df = create_small_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(rows)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(
        create_small_df(spark, docs, "doc_id long, text string, h string, p string"),
        labels_df,
        "h",
        "p",
    )
    return {
        rows[row.doc_id][0]: row
        for row in scored_df.collect()
        if rows[row.doc_id][1] is None
    }


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2)) * [1, 100] + [5, 0]
    model = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -0.01] - 9)
    )
    assert (*model.slopes, model.intercept) == pytest.approx((2, -0.01, -9), rel=0.05)


def test_priors_match_leave_one_out_anova_reference(spark):
    n_hosts, n_paths, docs_per_path = shape = 8, 4, 25
    rng = np.random.default_rng(2)
    is_good = rng.random(shape) < rng.uniform(
        0.25, 0.75, (n_hosts, 1, 1)
    ) + rng.uniform(-0.25, 0.25, (n_hosts, n_paths, 1))
    ms_within = is_good.var(axis=2, ddof=1).mean()
    ms_paths = docs_per_path * is_good.mean(axis=2).var(axis=1, ddof=1).mean()
    ms_hosts = n_paths * docs_per_path * is_good.mean(axis=(1, 2)).var(ddof=1)
    prior_strengths = ms_within * n_paths * docs_per_path / (
        ms_hosts - ms_paths
    ), ms_within * docs_per_path / (ms_paths - ms_within)

    def compute_prior(index):
        rate = (is_good.sum() + 1) / (is_good.size + 2)
        for group_labels, strength in zip(
            (is_good[index[:1]], is_good[index[:2]]), prior_strengths
        ):
            rate = (group_labels.sum() - is_good[index] + strength * rate) / (
                group_labels.size - 1 + strength
            )
        return rate

    indices = list(np.ndindex(shape))
    docs = [
        (doc_id, "The same words.", *index[:2]) for doc_id, index in enumerate(indices)
    ]
    labels_df = create_small_df(
        spark, enumerate(is_good.ravel().tolist()), LABELS_SCHEMA
    )
    scored_df = score_quality(
        create_small_df(spark, docs, "doc_id long, text string, h int, p int"),
        labels_df,
        "h",
        "p",
    )
    for row, index in zip(sorted(scored_df.collect()), indices, strict=True):
        odds = (
            np.exp(row.good_evidence)
            * compute_prior(index)
            / (1 - compute_prior(index))
        )
        assert (row.good_prior, row.good_score) == pytest.approx(
            (compute_prior(index), odds / (1 + odds)), abs=1e-5
        )
        assert row.keep == (odds >= 1)


def test_site_priors_classify_identical_texts_and_shrink_for_sparse_sites(spark):
    rng = random.Random(1)
    rate_by_host_type = {"fine": 0.9, "spam": 0.1}
    rates = {
        (f"{host_type}{i}", path): rate
        for host_type, rate in rate_by_host_type.items()
        for i in range(4)
        for path in "abc"
    }
    rates["fine0", "ads"] = 0.05
    labels_by_site = {
        site: [rng.random() < rate for _ in range(60)] for site, rate in rates.items()
    }
    sparse_sites = {
        ("fine1", "new"): [],
        ("spam1", "new"): [],
        ("new", "a"): [],
        (None, None): [False],
    }
    rows = score_unlabelled_by_site(spark, labels_by_site | sparse_sites)
    priors = {site: row.good_prior for site, row in rows.items()}
    assert all(rows[site].keep == (rate > 0.5) for site, rate in rates.items())
    assert (
        priors["spam1", "new"]
        < 0.2
        < priors[None, None]
        < priors["new", "a"]
        < 0.8
        < priors["fine1", "new"]
    )
    assert priors["new", "a"] == pytest.approx(0.48, abs=0.03)


def test_priors_shrink_to_global_rate_when_sites_differ_only_by_noise(spark):
    rng = random.Random(2)
    labels_by_site = {
        (f"host{i}", path): [rng.random() < 0.7 for _ in range(20)]
        for i in range(40)
        for path in "abc"
    }
    assert all(
        abs(row.good_prior - 0.7) < 0.08
        for row in score_unlabelled_by_site(spark, labels_by_site).values()
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    criteria = (F.col("quality") == 1).alias("quality"), (F.col("toxic") == 0).alias(
        "civility"
    )
    labels_df = read_corpus(spark, data_dir, "labels").select("doc_id", *criteria)
    is_held_out = F.xxhash64("doc_id") % 4 == 0
    scored_df = score_quality(
        read_corpus(spark, data_dir), labels_df.filter(~is_held_out), "source", "lang"
    )
    rows = scored_df.join(labels_df.filter(is_held_out), "doc_id").collect()
    assert np.mean([row.keep for row in rows if row.quality and row.civility]) > 0.99
    assert np.mean([row.keep for row in rows if not row.quality]) < 0.03
    assert np.mean([row.keep for row in rows if not row.civility]) < 0.15


def test_every_document_is_scored(spark, small_dir):
    rows = document_quality(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc.doc_id for doc in load(small_dir, "documents")
    )
    assert all(
        row.keep == (min(row.quality_score, row.civility_score) >= 0.5) for row in rows
    )


@pytest.mark.parametrize(
    "labels", [[], [(5, True), (5, True), (6, None), (None, False), (404, False)]]
)
def test_keeps_all_non_blank_texts_without_negative_examples(spark, labels):
    docs, labels = create_edge_case_documents(spark), create_small_df(
        spark, labels, LABELS_SCHEMA
    )
    keep_by_doc_id = {
        row.doc_id: row.keep
        for row in score_quality(docs, labels, "source", "lang").collect()
    }
    assert keep_by_doc_id == {
        doc_id: bool((text or "").strip()) for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_handles_empty_input(spark):
    docs = create_edge_case_documents(spark).limit(0)
    labels_df = create_small_df(spark, [], LABELS_SCHEMA)
    assert score_quality(docs, labels_df, "source", "lang").collect() == []
