"""Score document quality with hierarchical empirical Bayes, combining text evidence with a site-level prior.

Each criterion has a text classifier that outputs a log likelihood ratio. Document outcomes are aggregated into a
posterior rate per host, shrunk toward the global rate, and per path, shrunk toward its host's rate. Shrinkage strength
is estimated from the variance between hosts and between paths. Each document uses its path's rate as its prior.
"""

from __future__ import annotations

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.expressions import ColumnOrName, as_column
from sqlassay.llm.documents import deduplicate_by_id, select_texts
from sqlassay.llm.logistic import sigmoid_column
from sqlassay.llm.text_classifier import classify_texts
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet

# Bounds on the parent rate's weight, as a pseudo-count. The minimum keeps one document from dominating a site's rate.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6
# Clip priors away from 0 and 1 so that text evidence can always override them.
_MIN_PRIOR = 1e-3


class Hyperprior(NamedTuple):
    """The global rate and the shrinkage strengths for hosts (toward the global rate) and paths (toward their host)."""

    rate: float
    host_strength: float
    path_strength: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep``, and each criterion's ``_evidence``, ``_prior`` and ``_score``.

    ``labels`` has ``doc_id`` and one boolean column per criterion: true for a good document and null if unknown.
    Conflicting labels resolve to false. The text classifiers are trained on all labelled documents. Site rates are
    leave-one-out estimates over all documents, using the label if present and the predicted probability otherwise.
    A document is kept if it has at least one word and every score (a posterior probability) is at least ``threshold``.

    A null host or path is treated as an empty string. Without labels, the probability defaults to 0.5. Null and
    duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows. Each text is scored in full
    within a single task, with time and memory linear in its length.
    """
    criteria = [name for name in labels.columns if name != "doc_id"]
    require(bool(criteria), "Need at least one criterion.")
    host, path = (
        F.coalesce(as_column(url_part).cast("string"), F.lit(""))
        for url_part in (host, path)
    )
    texts = select_texts(
        deduplicate_by_id(docs), host.alias("host"), path.alias("path")
    )
    labels = labels.groupBy("doc_id").agg(
        F.array(*(F.min(name).cast("double") for name in criteria)).alias("labels")
    )

    classified = classify_texts(texts, labels, len(criteria)).join(
        labels, "doc_id", "left"
    )
    outcomes = [
        F.coalesce(F.col("labels")[index], F.col("probabilities")[index])
        for index in range(len(criteria))
    ]
    doc_outcomes = materialize_to_parquet(
        classified.withColumn("outcomes", F.array(*outcomes)).drop(
            "labels", "probabilities"
        )
    )
    site_stats = _aggregate_site_stats(doc_outcomes, len(criteria))

    columns: dict[str, Column] = {}
    for index, name in enumerate(criteria):
        evidence = F.col("evidence")[index]
        prior = _leave_one_out_prior(index, _estimate_hyperprior(site_stats, index))
        score = sigmoid_column(evidence + F.log(prior / (1 - prior)))
        columns |= {
            f"{name}_evidence": evidence,
            f"{name}_prior": prior,
            f"{name}_score": score,
        }
    columns = {name: F.round(column, 6) for name, column in columns.items()}
    threshold_checks = (columns[f"{name}_score"] >= threshold for name in criteria)
    keep = functools.reduce(operator.and_, threshold_checks, F.col("n_words") > 0)
    docs_with_stats = salted_lookup_join(
        doc_outcomes, site_stats, ["host", "path"], "inner"
    )
    return docs_with_stats.select(
        "doc_id",
        keep.alias("keep"),
        *(column.alias(name) for name, column in columns.items()),
    )


def _aggregate_site_stats(doc_outcomes: DataFrame, num_criteria: int) -> DataFrame:
    """Aggregate document counts, outcome sums and sums of squares per path, joined with the host-level totals."""

    def sum_elementwise(column: str, power: int = 1) -> Column:
        return F.array(
            *(F.sum(F.col(column)[index] ** power) for index in range(num_criteria))
        )

    path_stats = doc_outcomes.groupBy("host", "path").agg(
        F.count("*").alias("path_size"),
        sum_elementwise("outcomes").alias("path_sums"),
        sum_elementwise("outcomes", 2).alias("squares"),
    )
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("host_paths"),
        F.sum("path_size").alias("host_size"),
        sum_elementwise("path_sums").alias("host_sums"),
    )
    return materialize_to_parquet(
        salted_lookup_join(path_stats, host_stats, ["host"], "inner")
    )


def _estimate_hyperprior(site_stats: DataFrame, criterion_index: int) -> Hyperprior:
    """Estimate the hyperprior by the method of moments, using a nested ANOVA over hosts, paths and documents."""
    path_size = F.col("path_size")
    path_sum = F.col("path_sums")[criterion_index]
    totals = site_stats.agg(
        F.count("*"),
        F.sum(1 / F.col("host_paths")),
        F.sum(path_size),
        F.sum(path_sum),
        F.sum(F.col("squares")[criterion_index]),
        F.sum(path_sum**2 / path_size),
        F.sum(path_sum * F.col("host_sums")[criterion_index] / F.col("host_size")),
        F.sum(path_size**2 / F.col("host_size")),
        F.sum(path_size**2),
        F.sum(path_size.cast("double") * F.col("host_size")),
    ).first()
    (
        num_paths,
        num_hosts,
        num_docs,
        outcome_sum,
        ss_docs,
        ss_paths,
        ss_hosts,
        nested_size_sq,
        path_size_sq,
        host_size_sq,
    ) = totals
    if not num_paths:
        return Hyperprior(0.5, _MAX_STRENGTH, _MAX_STRENGTH)

    def estimate_variance(excess_ss: float, weight: float) -> float:
        return max(excess_ss / weight, 0.0) if weight > 0.5 else 0.0

    rate = (outcome_sum + 1) / (num_docs + 2)
    within_var = (
        estimate_variance(ss_docs - ss_paths, num_docs - num_paths)
        if num_docs > num_paths
        else estimate_variance(ss_docs - ss_hosts, num_docs - num_hosts)
    )
    path_var = estimate_variance(
        ss_paths - ss_hosts - (num_paths - num_hosts) * within_var,
        num_docs - nested_size_sq,
    )
    lower_level_ss = (num_hosts - 1) * within_var + (
        nested_size_sq - path_size_sq / num_docs
    ) * path_var
    host_var = estimate_variance(
        ss_hosts - outcome_sum**2 / num_docs - lower_level_ss,
        num_docs - host_size_sq / num_docs,
    )
    strengths = (
        within_var / between_var if between_var > 1e-12 else _MAX_STRENGTH
        for between_var in (host_var, path_var)
    )
    return Hyperprior(
        rate,
        *(min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH) for strength in strengths),
    )


def _leave_one_out_prior(criterion_index: int, hyperprior: Hyperprior) -> Column:
    """Return the posterior mean of the path's rate, excluding the current row's document."""
    rate = F.lit(hyperprior.rate)
    for level, strength in (
        ("host", hyperprior.host_strength),
        ("path", hyperprior.path_strength),
    ):
        leave_one_out_sum = (
            F.col(f"{level}_sums")[criterion_index] - F.col("outcomes")[criterion_index]
        )
        rate = (leave_one_out_sum + strength * rate) / (
            F.col(f"{level}_size") - 1 + strength
        )
    return F.least(F.greatest(rate, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
