"""Filter URLs by rules, falling back to the likelihood ratio of two character language models when no rule matches.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. Each predicts a byte from the
longest observed context, smoothed toward shorter contexts by Witten-Bell interpolation. A URL's score is the difference
of its per-byte log likelihoods, calibrated into a probability on held-out hosts.

The models are Spark tables of unpruned n-gram counts, so they grow with the input and scoring is done with joins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.expressions import ColumnOrName
from sqlassay.llm.arrays import sizes_to_offsets, owners, concat_ranges
from sqlassay.llm.documents import text_or_empty
from sqlassay.llm.logistic import LogisticModel, fit_logistic, sigmoid_column
from sqlassay.llm.tasks import (
    lists,
    map_batches,
    partial_counts,
    iter_text_chunks,
    make_text_udf,
    utf8_buffers,
)
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate pornography, gambling, drug sales, advertising or abuse sites.
UNWANTED_SITE_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder"),
    *("malware", "phishing", "spam", "warez"),
)

# Number of most frequent n-grams whose scores are sent to every task. The rest are joined, with the same result.
BROADCAST_GRAMS = 100_000

# An n-gram is packed into one integer: a leading 1, up to this many context bytes, then the predicted byte.
_MAX_CONTEXT = 5
# Sentinel that pads the start of a URL and marks its end. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = 0xFF
# Hosts are hashed into folds numbered from 1. The high bits of a longest n-gram store the held-out fold, or 0 for none.
_NUM_FOLDS = 3
_FOLD_SHIFT = 8 * (_MAX_CONTEXT + 1)
_LABELS = ("accepted", "rejected")
# Multiples of this value sum without rounding error, so scores don't depend on summation order.
_SCORE_UNIT = 2.0**-32

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class MarkovModels(NamedTuple):
    """Per-label n-gram counts, plus the total count and number of distinct successors of each context.

    Each statistic is an array: index 0 covers all URLs, and index ``k`` excludes fold ``k``.
    """

    grams: DataFrame
    contexts: DataFrame

    def with_log_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``accepted`` and ``rejected`` log probabilities. The n-grams in ``longest`` must be distinct."""
        suffixes = df.withColumn("gram", _explode_suffixes("longest")).withColumn(
            "context", F.shiftright("gram", 8)
        )
        joined = salted_lookup_join(
            salted_lookup_join(suffixes, self.grams, ["gram"]),
            self.contexts,
            ["context"],
            probe=suffixes,
        )
        fold = F.shiftright("longest", _FOLD_SHIFT)
        count_cols = self.grams.columns[1:] + self.contexts.columns[1:]
        step = F.struct(
            "gram",
            *(
                F.coalesce(F.col(name)[fold], F.lit(0)).alias(name)
                for name in count_cols
            ),
        )
        backoff_chains = joined.groupBy(*df.columns).agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        )

        def log_probability(label: str) -> Column:
            def interpolate(lower_order_prob: Column, step: Column) -> Column:
                n, total, successors = (
                    step[f"{label}_{name}"] for name in ("n", "total", "successors")
                )
                return F.when(
                    total > 0,
                    (n + successors * lower_order_prob) / (total + successors),
                ).otherwise(lower_order_prob)

            return F.log(F.aggregate("steps", F.lit(1 / 256), interpolate)).alias(label)

        return backoff_chains.select(*df.columns, *map(log_probability, _LABELS))


class UrlModel(NamedTuple):
    markov: MarkovModels
    calibration: LogisticModel


def url_host(url: ColumnOrName) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the text between the host and the next ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio``, ``p_block``.

    The longest matching rule applies, with blocking rules winning ties. An unmatched URL is blocked if ``p_block``
    exceeds ``threshold``. If no ``model`` is given, one is trained on the URLs that match a rule. Null URLs are treated
    as empty. Every row is classified and counted, so ids may be null or duplicated. Empty input returns no rows.
    """
    require(
        all(rule.verdict in (ALLOW, BLOCK) for rule in rules),
        f"A rule's verdict is {ALLOW} or {BLOCK}.",
    )
    parsed = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    with_rule = parsed.withColumn("rule", _longest_matching_rule(rules))
    model = model or train_url_model(
        with_rule.select("url", (F.col("rule.verdict") == BLOCK).alias("rejected"))
    )

    scored = with_log_ratio(with_rule, model.markov)
    scored = scored.withColumn(
        "p_block", sigmoid_column(model.calibration.log_odds([F.col("log_ratio")]))
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    )
    decision_cols = F.col("rule.name").alias("rule"), verdict.alias("verdict")
    return scored.select(
        "page_id", "host", "path", *decision_cols, "log_ratio", "p_block"
    )


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_SITE_WORDS
) -> DataFrame:
    """Build weak labels for ``train_url_model``: a ``url`` is ``rejected`` if its host contains any of ``words``.

    Only whole words match, but the trained models generalize to similar names. A null URL is not rejected.
    """
    require(bool(words) and all(words), "Need at least one word, and no empty one.")
    whole_word_pattern = (
        f"(?<![a-z])({'|'.join(re.escape(word.lower()) for word in words)})(?![a-z])"
    )
    return pages.select(
        "url", url_host("url").rlike(whole_word_pattern).alias("rejected")
    )


def train_url_model(labeled: DataFrame) -> UrlModel:
    """Train and calibrate the n-gram models on every ``url`` with a non-null ``rejected`` label.

    All n-grams, however rare, are materialized in the shared folder. Calibration uses out-of-fold scores, with folds
    split by host. If those scores don't separate the classes (e.g. with a single rejected host), the raw score is used
    as the log odds. If either class is missing, the probability is 0.5.
    """
    fold = 1 + F.pmod(F.xxhash64(url_host("url")), F.lit(_NUM_FOLDS))
    labeled = labeled.filter(F.col("rejected").isNotNull()).select(
        "url", "rejected", fold.alias("fold")
    )

    def iter_count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            ngrams, sizes = _extract_longest_ngrams(chunk["text"])
            yield ngrams * 2 + np.repeat(
                chunk["rejected"].cast(pa.int64()).to_numpy(), sizes
            )

    texts = labeled.select(_fold_prefixed_url(F.col("fold")), "rejected")
    counts = map_batches(
        texts,
        lambda batches: partial_counts(iter_count_keys(batches)),
        "key long, n long",
    )
    counts = materialize_to_parquet(
        counts.groupBy("key").agg(F.sum("n").alias("n"))
    ).select(
        F.shiftright("key", 1).alias("longest"),
        F.shiftright("key", 1 + _FOLD_SHIFT).alias("fold"),
        F.getbit("key", F.lit(0)).alias("rejected"),
        "n",
    )

    models = _fit_markov_models(counts)
    fold_labels = counts.select("fold", "rejected").distinct().collect()
    calibration_folds = [
        held_out.fold
        for held_out in fold_labels
        if len({row.rejected for row in fold_labels if row.fold != held_out.fold}) == 2
    ]
    scored = with_log_ratio(
        labeled.filter(F.col("fold").isin(calibration_folds)),
        models,
        without_fold=F.col("fold"),
    )
    # Scores are bounded, so rounding leaves only a few thousand bins to collect for calibration.
    bins = sorted(scored.groupBy(F.round("log_ratio", 2), "rejected").count().collect())
    scores, rejected, weights = (
        np.array(bins if len({row.rejected for row in bins}) == 2 else [])
        .reshape(-1, 3)
        .T
    )
    calibration = fit_logistic(scores[:, None], rejected, weights)
    if calibration.slopes[0] <= 0 and len({row.rejected for row in fold_labels}) == 2:
        calibration = LogisticModel(np.ones(1), 0.0)
    return UrlModel(models, calibration)


def with_log_ratio(
    df: DataFrame, models: MarkovModels, without_fold: Column | int = 0
) -> DataFrame:
    """Add ``log_ratio``, the log likelihood ratio of ``url`` (rejected model over accepted), in nats per byte."""
    ngram_scores = _ngram_log_ratios(
        df.select(_fold_prefixed_url(without_fold)), models
    )
    top_ngrams = (
        ngram_scores.orderBy(F.desc("n"), "longest")
        .limit(BROADCAST_GRAMS)
        .toArrow()
        .sort_by("longest")
    )
    frequent_lookup = (
        top_ngrams["longest"].to_numpy(),
        top_ngrams["difference"].to_numpy(),
    )

    def score_chunk(urls: pa.Array) -> pa.Array:
        ngrams, sizes = _extract_longest_ngrams(urls)
        scores = _look_up(*frequent_lookup, ngrams, np.nan)
        url_idx = owners(sizes)
        is_rare = np.isnan(scores)
        rare_ngrams = lists(
            sizes_to_offsets(np.bincount(url_idx[is_rare], minlength=len(sizes))),
            ngrams[is_rare],
        )
        sums = np.bincount(url_idx, np.nan_to_num(scores))
        return pa.StructArray.from_arrays(
            [sizes, sums, rare_ngrams], ["size", "sum", "rare"]
        )

    partial_score = make_text_udf(
        score_chunk, "size long, sum double, rare array<long>"
    )(_fold_prefixed_url(without_fold))
    partial_df = df.select(F.struct("*").alias("row"), partial_score.alias("part"))
    partial_df = materialize_to_parquet(
        partial_df.withColumn("number", F.monotonically_increasing_id())
    )
    # Frequent n-grams are already scored, so this join has no hot keys.
    rare_scores = partial_df.select(
        "number", F.explode("part.rare").alias("longest")
    ).join(ngram_scores, "longest")
    rare_sums = rare_scores.groupBy("number").agg(F.sum("difference").alias("rest"))
    ratio = (F.col("part.sum") + F.coalesce("rest", F.lit(0.0))) / F.col("part.size")
    return partial_df.join(rare_sums, "number", "left").select(
        "row.*", ratio.alias("log_ratio")
    )


def _ngram_log_ratios(texts: DataFrame, models: MarkovModels) -> DataFrame:
    """Return each distinct n-gram (``longest``) with its count (``n``) and log probability ratio (``difference``)."""

    def iter_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _extract_longest_ngrams(chunk["text"])[0]
            for chunk in iter_text_chunks(batches)
        )

    counts = map_batches(
        texts,
        lambda batches: partial_counts(iter_ngrams(batches)),
        "longest long, n long",
    )
    scored = models.with_log_probabilities(
        materialize_to_parquet(counts.groupBy("longest").agg(F.sum("n").alias("n")))
    )
    difference = (
        F.rint((F.col("rejected") - F.col("accepted")) / _SCORE_UNIT) * _SCORE_UNIT
    )
    return materialize_to_parquet(
        scored.select("longest", "n", difference.alias("difference"))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    candidates = [F.lit(None).cast("struct<name: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(*candidates)


def _fold_prefixed_url(fold: Column | int) -> Column:
    return F.concat(F.char(F.lit(fold)), text_or_empty("url")).alias("text")


def _extract_longest_ngrams(prefixed_urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fold-tagged, full-context n-gram for every byte and end marker, and the n-gram count per URL."""
    data, offsets = utf8_buffers(prefixed_urls)
    sizes = np.diff(offsets)
    folds = data[offsets[:-1]].astype(np.int64)
    data = np.delete(data, offsets[:-1])
    offsets = sizes_to_offsets(sizes - 1)
    padded = np.insert(data, np.repeat(offsets, _MAX_CONTEXT), _BOUNDARY_BYTE).astype(
        np.int64
    )
    positions = concat_ranges(
        offsets[:-1] + _MAX_CONTEXT * np.arange(1, len(offsets)), sizes
    )
    ngrams = sum(
        padded[positions - lag] << (8 * lag) for lag in range(_MAX_CONTEXT + 1)
    )
    return ngrams + np.repeat(folds << _FOLD_SHIFT, sizes), sizes


def _explode_suffixes(ngram_col: str) -> Column:
    return F.explode(
        F.array(
            *(
                F.col(ngram_col) % 256**size + 256**size
                for size in range(1, _MAX_CONTEXT + 2)
            )
        )
    )


def _fit_markov_models(counts: DataFrame) -> MarkovModels:
    def aggregate_per_fold(aggregate: Callable[[int], Column], name: str) -> Column:
        return F.array(*map(aggregate, range(_NUM_FOLDS + 1))).alias(name)

    ngram_aggs, context_aggs = [], []
    for rejected, label in enumerate(_LABELS):
        label_count, fold_counts = F.when(
            F.col("rejected") == rejected, F.col("n")
        ), F.col(f"{label}_n")
        ngram_aggs.append(
            aggregate_per_fold(
                lambda fold: F.sum(F.when(F.col("fold") != fold, label_count)),
                f"{label}_n",
            )
        )
        context_aggs.append(
            aggregate_per_fold(lambda fold: F.sum(fold_counts[fold]), f"{label}_total")
        )
        context_aggs.append(
            aggregate_per_fold(
                lambda fold: F.count(fold_counts[fold]), f"{label}_successors"
            )
        )
    ngrams = materialize_to_parquet(
        counts.withColumn("gram", _explode_suffixes("longest"))
        .groupBy("gram")
        .agg(*ngram_aggs)
    )
    return MarkovModels(
        ngrams,
        materialize_to_parquet(
            ngrams.groupBy(F.shiftright("gram", 8).alias("context")).agg(*context_aggs)
        ),
    )


def _look_up(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(query_keys), default)
    idx = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[idx] == query_keys, values[idx], default)
