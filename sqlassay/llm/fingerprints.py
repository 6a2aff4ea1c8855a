"""Similarity digests of improbable features, based on Roussev, "Data Fingerprinting with Similarity Digests" (2010).

Each byte window is ranked by how rare its entropy is in the corpus. Each span of adjacent windows votes for its rarest
window, and windows with enough votes become the text's features. Features are inserted into a chain of small Bloom
filters in text order. Selection is local, so an edit only affects nearby features.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, as_column
from sqlassay.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    sliding_minimum,
)
from sqlassay.llm.documents import text_or_empty, select_texts
from sqlassay.llm.tasks import (
    Columns,
    flatten_list_column,
    lists,
    map_batches,
    matrix_to_list_array,
    iter_text_chunks,
    make_text_udf,
    utf8_buffers,
)
from sqlassay.operators.task_code import register_pickle_by_value

_WINDOW_BYTES = 16
_ENTROPY_CLASSES = 1000
_VOTING_SPAN = 24
_MIN_VOTES = 6

_ADDRESS_BITS = 11
_FILTER_BITS = 1 << _ADDRESS_BITS
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160
# An overlap is significant if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE = 3.5
_PAIRS_PER_BLOCK = 2048


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by their frequency over all windows in the corpus, rarest first, breaking ties by entropy.

    Fingerprints are only comparable if built with the same ranks, so store the ranks alongside them. Null texts have no
    windows, duplicate rows are counted each time, and an empty table ranks the classes by entropy alone.
    """

    def count_entropy_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histogram = np.zeros(_ENTROPY_CLASSES, np.int64)
        for chunk in iter_text_chunks(batches):
            content, offsets = utf8_buffers(chunk["text"])
            histogram += np.bincount(
                _window_entropy_classes(content, offsets),
                minlength=_ENTROPY_CLASSES + 1,
            )[:-1]
        yield np.flatnonzero(histogram), histogram[histogram > 0]

    counts = map_batches(
        select_texts(docs).select("text"),
        count_entropy_classes,
        "entropy int, windows long",
    )
    frequency = np.zeros(_ENTROPY_CLASSES, np.int64)
    for entropy, num_windows in counts.groupBy("entropy").sum("windows").collect():
        frequency[entropy] = num_windows
    return np.argsort(np.argsort(frequency, kind="stable"))


def fingerprint(text: ColumnOrName, ranks: np.ndarray) -> Column:
    """Compute a text's fingerprint as a chain of Bloom filters, each an array of 64-bit words.

    The result does not depend on other rows, so identical texts have identical fingerprints. A null or empty text has
    no filters. Any other text has at least one feature, even if it is shorter than a window. Each text is processed in
    full in a single task, regardless of length, and produces about one filter per 3 kB.
    """
    return make_text_udf(
        lambda texts: _build_bloom_filters(*_extract_features(texts, ranks)),
        "array<array<long>>",
    )(text_or_empty(text))


def format_fingerprint(filters: ColumnOrName) -> Column:
    """Format a fingerprint as the string ``<filter count>:<filter bits in hex>``."""
    hex_words = F.transform(
        F.flatten(filters), lambda word: F.lpad(F.hex(word), 16, "0")
    )
    return F.concat_ws(":", F.size(filters), F.array_join(hex_words, ""))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of content that two texts share, from 0 to 1. Identical fingerprints score 1.

    Each filter is scored by its bit overlap with the filters of the other chain, scaled from random overlap (0) to full
    overlap (1). Shifted content can span two filters, so the top two scores are summed. Filters are weighted by their
    number of set bits. Returns null if either fingerprint is null.
    """
    register_pickle_by_value()

    @F.arrow_udf("double")
    def symmetric_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left_chains = _BloomFilterChains(left_batch)
        right_chains = _BloomFilterChains(right_batch)
        return pa.array(
            (
                left_chains.bits_found_in(right_chains)
                + right_chains.bits_found_in(left_chains)
            )
            / np.maximum(left_chains.totals + right_chains.totals, 1)
        )

    left, right = as_column(left), as_column(right)
    return F.when(left == right, 1.0).when(
        left != right, symmetric_similarity(left, right)
    )


class _BloomFilterChains:
    """The Bloom filters of a fingerprint column, flattened into a single array."""

    def __init__(self, fingerprints: pa.Array) -> None:
        filters, self.sizes = flatten_list_column(fingerprints)
        self.words = (
            filters.flatten().to_numpy().view(np.uint64).reshape(-1, _FILTER_BITS // 64)
        )
        self.row, self.bits = owners(self.sizes), _count_set_bits(self.words)
        self.totals = np.bincount(self.row, self.bits, len(self.sizes))

    def bits_found_in(self, other: _BloomFilterChains) -> np.ndarray:
        """Estimate the set bits matched by ``other`` in each row. Long chains are compared in bounded-size blocks."""
        pair_counts = other.sizes[self.row]
        other_starts = sizes_to_offsets(other.sizes)[self.row]
        filter_scores = np.zeros(len(self.row))
        for start, end in itertools.pairwise(
            run_bounds(sizes_to_offsets(pair_counts)[:-1] // _PAIRS_PER_BLOCK)
        ):
            own_idx = start + owners(pair_counts[start:end])
            other_idx = concat_ranges(other_starts[start:end], pair_counts[start:end])
            scores = _overlap_score(
                _count_set_bits(self.words[own_idx] & other.words[other_idx]),
                self.bits[own_idx],
                other.bits[other_idx],
            )
            own_idx = own_idx[scores > 0]
            scores = scores[scores > 0]
            top_two = np.lexsort((-scores, own_idx))[
                concat_ranges(0, np.diff(run_bounds(own_idx))) < 2
            ]
            np.add.at(filter_scores, own_idx[top_two], scores[top_two])
        return np.bincount(
            self.row, self.bits * np.minimum(filter_scores, 1), len(self.sizes)
        )


def _overlap_score(
    shared_bits: np.ndarray, own_bits: np.ndarray, other_bits: np.ndarray
) -> np.ndarray:
    fill_ratio = other_bits / _FILTER_BITS
    expected_overlap = own_bits * fill_ratio
    std_dev = np.sqrt(
        expected_overlap * (1 - fill_ratio) * (1 - own_bits / _FILTER_BITS)
    )
    min_overlap = expected_overlap + np.maximum(
        _SIGNIFICANCE * std_dev, _BITS_PER_FEATURE - 1
    )
    return np.where(shared_bits >= min_overlap, shared_bits - expected_overlap, 0) / (
        own_bits - expected_overlap
    )


def _count_set_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int16)


def _window_entropy_classes(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, or ``_ENTROPY_CLASSES`` if it overruns its text.

    The rolling sum of ``n log n`` over a window's byte counts uses integers, so rounding does not depend on preceding
    data. Each step updates the sum from the counts of the incoming and outgoing bytes.
    """
    padded = np.concatenate([content, np.zeros(_WINDOW_BYTES, np.uint8)])
    repeats_before, repeats_after = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, _WINDOW_BYTES):
        is_equal = (padded[distance:] == padded[:-distance]).view(np.uint8)
        repeats_before[distance:] += is_equal
        repeats_after[:-distance] += is_equal

    counts = np.arange(1, _WINDOW_BYTES + 1)
    terms = counts * np.log(counts)
    increments = np.diff(
        np.round(terms / terms[-1] * (_ENTROPY_CLASSES - 1)), prepend=0
    ).astype(np.int16)
    deltas = increments.take(repeats_before)
    deltas[_WINDOW_BYTES:] -= increments.take(repeats_after[:-_WINDOW_BYTES])
    entropies = (
        _ENTROPY_CLASSES - 1 - np.cumsum(deltas, dtype=np.int16)[_WINDOW_BYTES - 1 : -1]
    )
    tail_lengths = np.minimum(np.diff(offsets), _WINDOW_BYTES - 1)
    entropies[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        _ENTROPY_CLASSES
    )
    return entropies


def _extract_features(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes of each text in order, and the feature count per text.

    Texts are separated by one voting span of padding. Spans may extend into it, so windows at either end of a text can
    receive as many votes as the rest.
    """
    padded_texts = [
        text.ljust(_WINDOW_BYTES, b"\xff") if text else text
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    separator = bytes(_VOTING_SPAN)
    content, offsets = utf8_buffers(
        pa.array(
            [*(part for text in padded_texts for part in (separator, text)), separator]
        )
    )
    entropies = _window_entropy_classes(content, offsets)
    entropies[offsets[::2, None] + np.arange(_VOTING_SPAN)] = _ENTROPY_CLASSES

    keys = (np.append(ranks, _ENTROPY_CLASSES) << 32).take(entropies) | np.arange(
        len(content)
    )
    min_keys = sliding_minimum(keys, _VOTING_SPAN)
    run_offsets = run_bounds(min_keys)
    feature_starts = (
        min_keys[run_offsets[:-1][np.diff(run_offsets) >= _MIN_VOTES]] & 0xFFFFFFFF
    )
    feature_starts = feature_starts[entropies[feature_starts] < _ENTROPY_CLASSES]

    hashes = np.ones(len(feature_starts), np.uint64)
    for word in (
        np.lib.stride_tricks.sliding_window_view(content, _WINDOW_BYTES)[feature_starts]
        .view("<u8")
        .T
    ):
        hashes = splitmix64(hashes + word)
    text_idx = np.searchsorted(offsets[2::2], feature_starts)
    is_first_occurrence = ~pd.Index(hashes + text_idx.view(np.uint64)).duplicated()
    return hashes[is_first_occurrence], np.bincount(
        text_idx[is_first_occurrence], minlength=len(texts)
    )


def _build_bloom_filters(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    chain_offsets = sizes_to_offsets(-(-counts // _FEATURES_PER_FILTER))
    filter_idx = (
        chain_offsets[owners(counts)] + concat_ranges(0, counts) // _FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
    for probe in range(_BITS_PER_FEATURE):
        bits[filter_idx, (hashes >> (probe * _ADDRESS_BITS)) & (_FILTER_BITS - 1)] = (
            True
        )
    return lists(
        chain_offsets, matrix_to_list_array(np.packbits(bits, axis=1).view("<i8"))
    )
