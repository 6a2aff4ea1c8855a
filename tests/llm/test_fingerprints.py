"""Test fingerprint feature selection against a reference implementation, and similarity against known text overlap."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sqlassay.llm import fingerprints
from sqlassay.llm.arrays import splitmix64
from sqlassay.llm.fingerprints import (
    compute_entropy_ranks,
    fingerprint,
    format_fingerprint,
    fingerprint_similarity,
)
from sqlassay.llm.queries import document_fingerprints
from sqlassay.llm.tasks import utf8_buffers
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import load
from tests.llm.corpora import LONG_TEXT, create_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def ranks(spark):
    return compute_entropy_ranks(create_edge_case_documents(spark))


def entropies(text):
    classes = fingerprints._window_entropy_classes(
        *utf8_buffers(pa.array(["what came before", text]))
    )[16:]
    return classes[classes < 1000]


def test_rolling_entropy_matches_per_window_entropy():
    text = (
        generate_text(random.Random(1), 80)
        + "a" * 40
        + "abcdefghijklmnopqrstuvwxyz"
        + generate_text(random.Random(2), 20, "ru")
    )
    windows = [
        Counter(text.encode()[i : i + 16]) for i in range(len(text.encode()) - 15)
    ]
    expected = [
        -sum(count / 16 * math.log2(count / 16) for count in window.values()) / 4 * 999
        for window in windows
    ]
    assert entropies(text).tolist() == pytest.approx(expected, abs=3)


def build_reference_bloom_filters(text, ranks):
    """Yield 2048-bit Bloom filters of the windows with at least six votes, using 160 windows per filter and five probes each."""
    window_ranks = ranks[entropies(text)].tolist()
    spans = (
        range(max(start, 0), min(start + 24, len(window_ranks)))
        for start in range(-23, len(window_ranks))
    )
    votes = Counter(min(span, key=window_ranks.__getitem__) for span in spans)
    features = dict.fromkeys(
        text.encode()[offset : offset + 16]
        for offset, count in votes.items()
        if count >= 6
    )
    for batch in itertools.batched(features, 160):
        halves = np.frombuffer(b"".join(batch), "<u8").reshape(-1, 2)
        hashes = splitmix64(splitmix64(halves[:, 0] + 1) + halves[:, 1]).tolist()
        yield sum(
            {
                1 << (value >> 11 * probe) % 2048
                for value in hashes
                for probe in range(5)
            }
        )


def test_query_matches_reference_bloom_filters(spark, small_dir):
    texts = {
        doc.doc_id: doc.text
        for doc in load(small_dir, "documents")
        if len(doc.text) >= 16
    }
    frequency = Counter(np.concatenate([*map(entropies, texts.values())]).tolist())
    ranks = np.argsort(sorted(range(1000), key=frequency.__getitem__))
    actual = dict(document_fingerprints(spark, small_dir).collect())
    for doc_id, text in texts.items():
        bits_per_filter = (
            np.flatnonzero(np.unpackbits(np.int64(words).view(np.uint8))).tolist()
            for words in actual[doc_id]
        )
        assert [sum(1 << bit for bit in bits) for bits in bits_per_filter] == list(
            build_reference_bloom_filters(text, ranks)
        )


@pytest.mark.parametrize("length", [600, 5000, 60_000])
def test_similarity_tracks_overlap_regardless_of_position(spark, ranks, length):
    base_text = LONG_TEXT[:length]
    other_text = LONG_TEXT[-length:]
    split_points = {share: int(share * length) for share in (0.0, 0.25, 0.5, 0.75, 1.0)}
    pairs = [
        (share, base_text, base_text[:split] + other_text[split:])
        for share, split in split_points.items()
    ]
    pairs += [
        (share, other_text[split:] + base_text[:split], base_text)
        for share, split in split_points.items()
    ]
    df = create_small_df(spark, pairs, "share double, a string, b string")
    df = df.withColumns({name: fingerprint(name, ranks) for name in "ab"})
    for share, similarity_ab, similarity_ba in df.select(
        "share", fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).collect():
        assert (
            similarity_ab
            == pytest.approx(similarity_ba)
            == pytest.approx(share, abs=0.15 if 0 < share < 1 else 0.05)
        )


def test_similarity_matches_pairwise_filter_comparison(spark, ranks):
    def score_overlap(left, right):
        left_bits = left.bit_count()
        fill_ratio = right.bit_count() / 2048
        common_bits = (left & right).bit_count()
        margin = max(
            3.5
            * math.sqrt(
                left_bits * fill_ratio * (1 - fill_ratio) * (1 - left_bits / 2048)
            ),
            4,
        )
        return (
            (common_bits - left_bits * fill_ratio)
            / (left_bits - left_bits * fill_ratio)
            * (common_bits >= left_bits * fill_ratio + margin)
        )

    def estimate_matched_bits(left_filters, right_filters):
        return sum(
            left.bit_count()
            * min(
                sum(sorted(score_overlap(left, right) for right in right_filters)[-2:]),
                1,
            )
            for left in left_filters
        )

    texts = [
        LONG_TEXT,
        LONG_TEXT[1000:200_000],
        LONG_TEXT[:2000] * 9,
        "short",
        "",
        "other",
    ]
    df = create_small_df(spark, zip(texts, texts[1:]), "a string, b string").coalesce(1)
    df = df.withColumns({name: fingerprint(name, ranks) for name in "ab"})
    for *filter_lists, actual, null_similarity in df.select(
        "*",
        fingerprint_similarity("a", "b"),
        fingerprint_similarity("a", F.nullif("b", "b")),
    ).collect():
        filters_a, filters_b = (
            [int.from_bytes(np.int64(words).tobytes()) for words in filters]
            for filters in filter_lists
        )
        expected = (
            estimate_matched_bits(filters_a, filters_b)
            + estimate_matched_bits(filters_b, filters_a)
        ) / sum(map(int.bit_count, filters_a + filters_b))
        assert actual == pytest.approx(expected) and null_similarity is None


def test_handles_edge_case_documents(spark, ranks):
    docs = create_edge_case_documents(spark).withColumn(
        "filters", fingerprint("text", ranks)
    )
    repartitioned_df = docs.repartition(8).withColumn(
        "filters", fingerprint("text", ranks)
    )
    dfs = docs.coalesce(1), repartitioned_df
    actual, repartitioned = (
        dict(df.select("text", format_fingerprint("filters")).collect()) for df in dfs
    )
    assert (
        actual == repartitioned
        and actual[None] == actual[""] == "0:"
        and len(set(actual.values())) == len(actual) - 1
    )
    empty_similarity_df = docs.withColumn("empty", fingerprint("lang", ranks)).select(
        "text", fingerprint_similarity("filters", "empty")
    )
    assert all(
        similarity == (not text) for text, similarity in empty_similarity_df.collect()
    )
    assert (
        compute_entropy_ranks(docs.limit(0)).tolist() == list(range(1000))
        and docs.limit(0).collect() == []
    )
