"""Classify texts on binary criteria using logistic regression over text shape features and word scores.

Each word or stem is scored by the log ratio of its rates in negative (label 0) and positive (label 1) documents. The
ratios are cross-fitted to prevent label leakage: texts are split into two folds, and each fold's features use the
ratios learned from the other.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.llm.arrays import sizes_to_offsets, owners, run_bounds, top_bits
from sqlassay.llm.documents import materialise_ids
from sqlassay.llm.examples import examples_from_table
from sqlassay.llm.logistic import fit_logistic_on_examples, sigmoid_column, sigmoid
from sqlassay.llm.tasks import Columns, lists, map_texts, matrix_to_list_array
from sqlassay.llm.words import Words, letters_and_digits
from sqlassay.sources.workspace import materialize_to_parquet

_WORD_BITS = 18
_STEM_LENGTHS = (4, 6)
_SHINGLE_BITS = 40
# Additive smoothing: shrink each word's rate toward the base rate as if it occurred in this many more documents.
_PSEUDO_DOCUMENTS = 8.0

# Character classes: whitespace, lowercase or caseless letters, uppercase letters, digits, punctuation, other symbols.
_SPACE, _LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL = range(6)
_SENTENCE_MARKS = ".,;:?'\"()-。、，"
_SHAPE_FEATURES = 8
_WORD_FEATURES = 3


def classify_texts(texts_df: DataFrame, labels: DataFrame, criteria: int) -> DataFrame:
    """Replace ``text`` with ``n_words`` and per-criterion ``probabilities`` and ``evidence`` (log likelihood ratios).

    ``labels`` has one row per ``doc_id``, with a ``labels`` array of 1, 0 or null. All labelled texts are used for
    training. A criterion with no examples of one of the two classes has zero evidence.
    """
    label_columns = {
        f"label_{index}": F.col("labels")[index] for index in range(criteria)
    }
    known_labels_df = materialise_ids(
        labels.filter(F.array_max("labels").isNotNull())
        .withColumns(label_columns)
        .drop("labels")
    )
    texts_df = texts_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(2)))
    ratios = _word_ratios(
        texts_df.join(known_labels_df, "doc_id").withColumn(
            "labels", F.array(*label_columns)
        ),
        criteria,
    )

    passthrough_schema = texts_df.drop("text", "fold").schema
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL("n_words long, features array<float>"),
        ]
    )
    features_df = materialize_to_parquet(
        map_texts(texts_df, functools.partial(_extract_features, ratios=ratios), schema)
    )
    labelled = features_df.join(known_labels_df, "doc_id")
    class_counts_df = labelled.agg(
        *(
            F.array(*(F.count_if(F.col(name) == label) for label in (1, 0)))
            for name in label_columns
        )
    )

    evidence, probabilities = [], []
    for index, (name, (num_positive, num_negative)) in enumerate(
        zip(label_columns, class_counts_df.first())
    ):
        word_feature_offset = _SHAPE_FEATURES + index * _WORD_FEATURES
        feature_columns = [
            F.col("features")[feature_idx]
            for feature_idx in (
                *range(_SHAPE_FEATURES),
                *range(word_feature_offset, word_feature_offset + _WORD_FEATURES),
            )
        ]
        log_odds = prior_log_odds = F.lit(
            math.log((num_positive + 0.5) / (num_negative + 0.5))
        )
        if num_positive and num_negative:
            train_df = labelled.select(
                F.array(*feature_columns).alias("features"),
                F.col(name).alias("outcome"),
            ).dropna()
            log_odds = fit_logistic_on_examples(
                examples_from_table(train_df, len(feature_columns)), penalty=0.3
            ).log_odds(feature_columns)
        evidence.append(log_odds - prior_log_odds)
        probabilities.append(sigmoid_column(log_odds))
    score_columns = {
        "evidence": F.array(*evidence),
        "probabilities": F.array(*probabilities),
    }
    return features_df.withColumns(score_columns).drop("features")


def _word_ratios(labelled: DataFrame, criteria: int) -> np.ndarray:
    """Return out-of-fold log ratios of negative to positive word rates, indexed ``[criterion, 2, fold, bucket]``.

    The second table keeps only words significantly associated with the negative class after correcting for multiple
    comparisons, so a single occurrence is sufficient evidence.
    """

    def extract_term_buckets(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"].to_pylist(), letters_and_digits)
        doc_idx, buckets = _distinct_doc_hashes(
            words.owners(), _term_hashes(words), _WORD_BITS
        )
        return (
            chunk["fold"],
            chunk["labels"],
            lists(
                sizes_to_offsets(np.bincount(doc_idx, minlength=len(chunk))), buckets
            ),
        )

    schema = "fold long, labels array<double>, buckets array<int>"
    terms_df = map_texts(
        labelled.select("fold", "labels", "text"), extract_term_buckets, schema
    )
    terms_df = terms_df.withColumn("bucket", F.explode("buckets"))
    count_exprs = [
        F.count_if(F.col("labels")[index] == label)
        for index in range(criteria)
        for label in (0, 1)
    ]
    folds, buckets, *label_counts = (
        column.to_numpy()
        for column in terms_df.groupBy("fold", "bucket").agg(*count_exprs).toArrow()
    )

    counts = np.zeros((2 * criteria, 2, 1 << _WORD_BITS))
    counts[:, 1 - folds, buckets] = label_counts
    neg_counts = counts[0::2]
    pos_counts = counts[1::2]
    # Use the negative class's share of all term occurrences, so words don't score high just because its texts are long.
    base_rate = (neg_counts.sum(axis=-1, keepdims=True) + 0.5) / (
        (neg_counts + pos_counts).sum(axis=-1, keepdims=True) + 1
    )
    ratios = np.log(
        (neg_counts / base_rate + _PSEUDO_DOCUMENTS)
        / (pos_counts / (1 - base_rate) + _PSEUDO_DOCUMENTS)
    )
    term_rate = (neg_counts + 0.5) / (neg_counts + pos_counts + 1)
    log_likelihood_ratio = neg_counts * np.log(
        term_rate / base_rate
    ) + pos_counts * np.log((1 - term_rate) / (1 - base_rate))
    num_tests = np.sum(
        neg_counts + pos_counts >= _PSEUDO_DOCUMENTS, axis=-1, keepdims=True
    )
    return np.stack(
        [
            ratios,
            np.maximum(ratios, 0)
            * sigmoid(log_likelihood_ratio - np.log(num_tests + 100)),
        ],
        axis=1,
        dtype=np.float32,
    )


def _extract_features(chunk: pa.RecordBatch, ratios: np.ndarray) -> Columns:
    words = Words(chunk["text"].to_pylist(), letters_and_digits)
    doc_idx = words.owners()
    word_counts = np.maximum(words.counts, 1)

    def sum_per_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(chunk))

    char_classes = words.map_characters(_classify_character).astype(np.uint8)
    lower, upper, digits, punctuation, symbols = (
        np.add.reduceat(
            char_classes == char_class, words.text_starts[:-1], dtype=np.int32
        )
        for char_class in range(_LOWER, _SYMBOL + 1)
    )
    # The smoothing constants prevent extreme ratios for very short texts.
    non_space_chars = lower + upper + digits + punctuation + symbols + 20
    shingles, shingle_counts = words.shingles(3)
    features = [
        np.log(word_counts),
        (lower + upper + digits + 25) / (word_counts + 5),
        upper / non_space_chars,
        digits / non_space_chars,
        punctuation / non_space_chars,
        symbols / non_space_chars,
        sum_per_doc(
            doc_idx[1:],
            (words.hashes[1:] == words.hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1]),
        )
        / (word_counts + 5),
        sum_per_doc(
            _distinct_doc_hashes(owners(shingle_counts), shingles, _SHINGLE_BITS)[0]
        )
        / shingle_counts,
    ]
    ratio_idx = chunk["fold"].to_numpy()[doc_idx] * ratios.shape[-1] + top_bits(
        _term_hashes(words), _WORD_BITS
    )
    for all_ratios, significant_ratios in ratios:
        word_scores = all_ratios.take(ratio_idx).sum(axis=0)
        significant_scores = significant_ratios.take(ratio_idx).max(axis=0)
        max_scores = np.zeros(len(chunk), np.float32)
        np.maximum.at(max_scores, doc_idx, significant_scores)
        features += [
            sum_per_doc(doc_idx, word_scores) / (word_counts + 5),
            max_scores,
            np.sqrt(
                sum_per_doc(doc_idx, significant_scores * significant_scores)
                / word_counts
            ),
        ]
    return (
        *chunk.drop_columns(["text", "fold"]).columns,
        words.counts,
        matrix_to_list_array(np.float32(features).T),
    )


def _term_hashes(words: Words) -> np.ndarray:
    stem_hashes = [
        words.hash_spans(
            words.starts, np.minimum(words.starts + stem_length, words.ends)
        )
        for stem_length in _STEM_LENGTHS
    ]
    return np.array([words.hashes, *stem_hashes])


def _distinct_doc_hashes(
    doc_idx: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(doc_idx << bits | top_bits(hashes, bits), axis=None)
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    return packed_keys >> bits, packed_keys & ((1 << bits) - 1)


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if letters_and_digits(character):
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    return _MARK if character in _SENTENCE_MARKS else _SYMBOL
