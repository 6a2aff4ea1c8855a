"""Test min-max hash deduplication against a brute-force comparison of all shingle sets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from sqlassay.llm import set_links
from sqlassay.llm.minmax import (
    MinMaxHashConfig,
    find_near_duplicates,
    compute_shingle_sets,
    compute_signatures,
    drop_near_duplicates,
)
from sqlassay.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from tests.helpers import assert_same_rows, connect_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    HASH_COLLISION_WORDS,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_text,
    split_words,
)
from tests.llm.test_jaccard import find_connected_components

STRICT_OPTIONS = {"percent": 85, "shingle_words": 3}


def cluster_brute_force(texts, hashing):
    def build_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        width = hashing.shingle_words
        return {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left, right):
        intersection_size = len(left & right)
        return intersection_size and 100 * intersection_size >= hashing.percent * (
            len(left) + len(right) - intersection_size
        )

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(
            shingle_sets, edges
        ).items()
    ]


@pytest.mark.parametrize(
    "hashing",
    [
        MinMaxHashConfig(),
        MinMaxHashConfig(**STRICT_OPTIONS, bucket_size=5, block_size=12),
        MinMaxHashConfig(50, block_items=900),
    ],
    ids=["default", "crowded", "lax"],
)
def test_clusters_edit_chains_and_shared_passages_match_brute_force(spark, hashing):
    rng = random.Random(1)
    template = generate_text(rng, 150)
    passage = generate_text(rng, 50)
    texts = [apply_random_edits(rng, template, rng.randrange(8)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:60]]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    texts += [f"{passage} {generate_text(rng, rng.randrange(40))}" for _ in range(80)]
    texts += [
        rng.choice([str.upper, str.lower])(generate_text(rng, rng.randrange(5)))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), hashing),
        cluster_brute_force(dict(enumerate(texts)), hashing),
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    lengths = [(102, 87) if pair_id % 2 else (102, 86) for pair_id in range(1000)]
    texts = [
        " ".join(f"{pair_id}.{i}" for i in range(length))
        for pair_id, pair_lengths in enumerate(lengths)
        for length in pair_lengths
    ]
    result_df = find_near_duplicates(
        documents(spark, [*texts, *HASH_COLLISION_WORDS, "É", "é"]),
        MinMaxHashConfig(**STRICT_OPTIONS),
    )
    assert {row.doc_id for row in result_df.collect() if not row.kept} == set(
        range(3, 2000, 4)
    )


def test_large_duplicate_and_shared_passage_groups_skip_pairwise_comparison(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_overlaps = set_links.overlaps
    monkeypatch.setattr(
        set_links,
        "overlaps",
        lambda items, sizes: comparison_count.add(len(sizes))
        or original_overlaps(items, sizes),
    )
    rng = random.Random(3)
    template = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    texts = [f"{apply_random_edits(rng, template, 1)} {i}" for i in range(3000)]
    texts += [
        " ".join([passage, *(f"{i}.{j}" for j in range(12))]) for i in range(3000)
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), MinMaxHashConfig(**STRICT_OPTIONS)
    ).select("doc_id", "component_id")
    assert_same_rows(
        result_df, [(doc_id, doc_id if doc_id >= 3000 else 0) for doc_id in range(6000)]
    )
    assert comparison_count.value == 0


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    pairs = [
        [
            " ".join(f"{pair_id}.{i}" for i in word_ids)
            for word_ids in (range(3), range(1, 4))
        ]
        for pair_id in range(4000)
    ]
    signatures = compute_signatures(
        compute_shingle_sets(list(itertools.chain(*pairs)), 1), 32
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=(1, 2))
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 64


def test_band_rows_increase_with_threshold_and_miss_rate():
    assert (
        MinMaxHashConfig(50).band_rows()
        < MinMaxHashConfig(85).band_rows()
        < MinMaxHashConfig(85, miss_rate=0.01).band_rows()
    )
    assert MinMaxHashConfig(100).max_different_bits() == 0
    with pytest.raises(ValueError):
        MinMaxHashConfig(1, permutations=32)


def test_handles_edge_case_documents(spark):
    docs = create_edge_case_documents(spark)
    expected = cluster_brute_force(EDGE_CASE_TEXTS, MinMaxHashConfig())
    assert_same_rows(find_near_duplicates(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )
    assert find_near_duplicates(docs.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = (
        connect_duckdb(medium_dir, ["documents"])
        .execute(NEAR_DUPLICATE_COMPONENTS_SQL)
        .fetchall()
    )
    assert_same_rows(near_duplicate_components(spark, medium_dir), expected)
