"""Word-level language identification with a linear-chain conditional random field (CRF), supporting code-switching.

A word's features are its character n-grams, its prefixes and suffixes, and its entry in a lexicon built from all
training documents. Each document has only one label, so training sequences are synthesized by concatenating short runs
of words from different documents. This lets the transition weights learn the cost of switching language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import DataError, require
from sqlassay.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    top_bits,
)
from sqlassay.llm.crf import SequenceBatch, Crf, fit_crf
from sqlassay.llm.documents import random_excerpt, select_texts, uniform
from sqlassay.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    to_struct_list_array,
    partial_counts,
    iter_text_chunks,
)
from sqlassay.llm.words import Words, letters
from sqlassay.sources.small_tables import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_LEXICON_BITS = 20
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)

# Rarer words would mostly leak the label of the training excerpt they were counted in.
_MIN_LEXICON_COUNT = 4
_PURITY_GRADES = 8
_MEAN_RUN_WORDS = 12

_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, segments array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """A trained language identification model.

    ``lexicon`` maps a word's hash bucket to a code for its most frequent language and purity grade, or to 0 if rare.
    """

    languages: list[str]
    lexicon: np.ndarray
    crf: Crf


def train_language_model(
    docs: DataFrame, sample_size: int = 3000, excerpt_chars: int = 200
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null language.

    The lexicon is built from all labelled rows. The CRF is fitted on at most ``sample_size`` excerpts of
    ``excerpt_chars`` characters, roughly balanced across languages. With no labelled rows, the model only predicts
    ``UNDETERMINED``.
    """
    require(
        min(sample_size, excerpt_chars) > 0,
        "sample_size and excerpt_chars must be positive.",
    )
    docs = docs.where(F.col("lang").isNotNull())
    language_counts = sorted(
        docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    ) or [(UNDETERMINED, 0)]
    if len(language_counts) > MAX_LANGUAGES:
        raise DataError(f"The documents have more than {MAX_LANGUAGES} languages.")
    label_rows = [(label, *row) for label, row in enumerate(language_counts)]
    labels = F.broadcast(
        create_small_df(
            docs.sparkSession, label_rows, "label long, lang string, documents long"
        )
    )
    labelled = select_texts(docs, "lang").join(labels, "lang")

    lexicon = _build_lexicon(labelled.select("text", "label"), len(language_counts))
    sample_key = uniform("doc_id") * F.col("documents")
    sample = labelled.where(sample_key < 1.2 * sample_size / len(language_counts))
    sample = sample.select(
        sample_key.alias("draw"), random_excerpt(excerpt_chars).alias("text"), "label"
    )
    sequences, word_labels = _build_code_switched_chains(
        sample.orderBy(*sample.columns).limit(sample_size).toArrow(), lexicon
    )
    crf = fit_crf(sequences, word_labels, (len(language_counts), 1 << _FEATURE_BITS))
    return LanguageModel([language for language, _ in language_counts], lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its ``text``, returning ``doc_id``, ``lang_pred``, ``score`` and ``segments``.

    ``lang_pred`` is the language with the highest expected share of letters, with ties broken by name, and ``score`` is
    that share. Letters are counted rather than words because, in scripts without spaces, a whole clause is one word.
    ``segments`` are the runs of consecutive words in the same language, as code point spans.

    A text that is null or has no letters is ``UNDETERMINED`` with score 0. Rows are processed independently, so IDs may
    be null or duplicated, and an empty table gives no rows. Each text is labelled in full in a single task, with time
    and memory linear in its length.
    """
    return map_texts(
        select_texts(docs),
        functools.partial(_predict_languages, model=model),
        _RESULT_SCHEMA,
    )


def _build_lexicon(labelled: DataFrame, num_languages: int) -> np.ndarray:
    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"].to_pylist(), letters)
            yield top_bits(words.hashes, _LEXICON_BITS) * num_languages + np.repeat(
                chunk["label"].to_numpy(), words.counts
            )

    counts = map_batches(
        labelled,
        lambda batches: partial_counts(iter_entries(batches)),
        "entry long, n long",
    )
    counts = counts.groupBy("entry").agg(F.sum("n").alias("n"))
    top_language = F.max_by(F.col("entry") % num_languages, F.struct("n", "entry"))
    odds = (F.max("n") + 1) / (F.sum("n") - F.max("n") + 1)
    purity = F.greatest(
        F.least(F.floor(F.log2(odds)) + 1, F.lit(_PURITY_GRADES - 1)), F.lit(0)
    )
    buckets = counts.groupBy(
        F.floor(F.col("entry") / num_languages).alias("bucket")
    ).agg(
        F.when(
            F.sum("n") >= _MIN_LEXICON_COUNT, 1 + top_language * _PURITY_GRADES + purity
        )
        .cast("short")
        .alias("grade")
    )
    frequent_buckets = (
        buckets.dropna().select(F.col("bucket").cast("int"), "grade").toArrow()
    )
    lexicon = np.zeros(1 << _LEXICON_BITS, np.uint16)
    lexicon[frequent_buckets["bucket"].to_numpy()] = frequent_buckets[
        "grade"
    ].to_numpy()
    return lexicon


def _build_chains(words: Words, lexicon: np.ndarray) -> SequenceBatch:
    type_ids, hashes = pd.factorize(words.hashes)
    example_idx = np.empty(len(hashes), np.int64)
    example_idx[type_ids] = np.arange(len(type_ids))
    starts = words.starts[example_idx]
    ends = words.ends[example_idx]
    all_type_ids = np.arange(len(hashes))

    templates = [
        (
            splitmix64(lexicon[top_bits(hashes, _LEXICON_BITS)].astype(np.uint64)),
            all_type_ids,
        )
    ]
    for size in _AFFIX_SIZES:
        templates.append(
            (words.hash_spans(starts, np.minimum(starts + size, ends)), all_type_ids)
        )
        templates.append(
            (words.hash_spans(np.maximum(ends - size, starts), ends), all_type_ids)
        )
    for size in _NGRAM_SIZES:
        ngram_counts = np.maximum(ends - starts - size + 1, 0)
        ngram_starts = concat_ranges(starts, ngram_counts)
        templates.append(
            (words.hash_spans(ngram_starts, ngram_starts + size), owners(ngram_counts))
        )

    features = [
        top_bits(values, _FEATURE_BITS) ^ template_id
        for template_id, (values, _) in enumerate(templates)
    ]
    is_first = concat_ranges(0, words.counts) == 0
    return SequenceBatch(
        type_ids,
        is_first,
        np.concatenate(features),
        np.concatenate([feature_type_ids for _, feature_type_ids in templates]),
    )


def _build_code_switched_chains(
    sample: pa.Table, lexicon: np.ndarray
) -> tuple[SequenceBatch, np.ndarray]:
    """Build code-switched sequences and word labels by splitting the sample into random-length runs and shuffling."""
    words = Words(sample["text"].to_pylist(), letters)
    sequences = _build_chains(words, lexicon)
    rng = np.random.default_rng(0)
    run_offsets = run_bounds(
        np.cumsum(
            sequences.is_first
            | (rng.random(len(sequences.types)) < 1 / _MEAN_RUN_WORDS)
        )
    )
    run_order = rng.permutation(len(run_offsets) - 1)
    word_order = concat_ranges(run_offsets[run_order], np.diff(run_offsets)[run_order])
    return (
        sequences._replace(types=sequences.types[word_order]),
        np.repeat(sample["label"].to_numpy(), words.counts)[word_order],
    )


def _predict_languages(chunk: pa.RecordBatch, model: LanguageModel) -> Columns:
    texts = [
        text if any(map(str.isalpha, text)) else ""
        for text in chunk["text"].to_pylist()
    ]
    words = Words(texts, letters)
    language_names = pa.array([*model.languages, UNDETERMINED])
    marginals = model.crf.marginals(_build_chains(words, model.lexicon))
    doc_idx = words.owners()
    shares = np.array(
        [
            np.bincount(doc_idx, probs * (words.ends - words.starts), len(chunk))
            for probs in marginals
        ],
        float,
    )
    shares /= np.maximum(shares.sum(axis=0), 1)
    doc_labels = np.where(words.counts > 0, shares.argmax(axis=0), len(model.languages))

    word_labels = marginals.argmax(axis=0)
    run_offsets = run_bounds(doc_idx, word_labels)
    first_word_idx = run_offsets[:-1]
    text_starts = words.text_starts[doc_idx[run_offsets[:-1]]]
    segments = to_struct_list_array(
        sizes_to_offsets(np.bincount(doc_idx[first_word_idx], minlength=len(chunk))),
        start=words.starts[first_word_idx] - text_starts,
        end=words.ends[run_offsets[1:] - 1] - text_starts,
        lang=language_names.take(word_labels[first_word_idx]),
    )
    return (
        chunk["doc_id"],
        language_names.take(doc_labels),
        shares.max(axis=0).round(9),
        segments,
    )
