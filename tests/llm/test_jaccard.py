"""Test the Chosen Path similarity join and connected components against brute-force references."""

from __future__ import annotations

import itertools
import random

import pytest

from sqlassay.llm import components, families
from sqlassay.llm.jaccard import ChosenPathConfig, cluster_similar_documents
from sqlassay.llm.queries import near_duplicate_classes
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import assert_same_rows, load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    HASH_COLLISION_WORDS,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_text,
    split_words,
)


def find_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {node: min(group) for node, group in groups.items()}


def cluster_brute_force(texts, width=5, threshold=0.8):
    def build_shingles(words):
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        }

    def is_similar(left, right):
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= threshold
        )

    shingle_sets = {
        doc_id: set(map(hash, build_shingles(split_words(text))))
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    endpoints = list(itertools.chain(*edges))
    return [
        (doc_id, component_id, endpoints.count(doc_id))
        for doc_id, component_id in find_connected_components(
            shingle_sets, edges
        ).items()
    ]


@pytest.mark.parametrize(
    "search",
    [
        ChosenPathConfig(),
        ChosenPathConfig(bucket_size=6, max_depth=3, block_size=16),
        ChosenPathConfig(2, threshold=0.45),
    ],
    ids=["default", "crowded", "lax"],
)
def test_clusters_edit_chains_and_shared_passages_match_brute_force(spark, search):
    rng = random.Random(1)
    template = generate_text(rng, 150)
    passage = generate_text(rng, 50)
    texts = [apply_random_edits(rng, template, rng.randrange(5)) for _ in range(120)]
    texts += itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    texts += [f"{passage} {generate_text(rng, rng.randrange(60))}" for _ in range(80)]
    texts += [generate_text(rng, rng.randrange(9)) for _ in range(40)]
    rng.shuffle(texts)
    expected = cluster_brute_force(
        dict(enumerate(texts)), search.shingle_words, search.threshold
    )
    assert_same_rows(
        cluster_similar_documents(documents(spark, texts), search), expected
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    lengths = [(54, 44) if pair_id % 2 else (54, 43) for pair_id in range(1000)]
    texts = [
        " ".join(f"{pair_id}.{i}" for i in range(length))
        for pair_id, pair_lengths in enumerate(lengths)
        for length in pair_lengths
    ]
    linked_ids = {
        row.doc_id
        for row in cluster_similar_documents(documents(spark, texts)).collect()
        if row.n_links
    }
    assert linked_ids == {doc_id for doc_id in range(2000) if doc_id // 2 % 2}


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_jaccard = families._jaccard
    monkeypatch.setattr(
        families,
        "_jaccard",
        lambda texts, width: comparison_count.add(len(texts))
        or original_jaccard(texts, width),
    )
    rng = random.Random(3)
    template = generate_text(rng, 200)
    texts = [f"{apply_random_edits(rng, template, 1)} {i}" for i in range(6000)]
    assert_same_rows(
        cluster_similar_documents(documents(spark, texts)),
        [(doc_id, 0, 5999) for doc_id in range(6000)],
    )
    assert comparison_count.value == 0


def test_links_cjk_near_duplicates_but_not_hash_collisions(spark):
    rng = random.Random(4)
    ideographs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2100))
    texts = [
        ideographs,
        ideographs[:1000] + "道" + ideographs[1001:],
        ideographs[::-1],
        *HASH_COLLISION_WORDS,
    ]
    result_df = cluster_similar_documents(documents(spark, texts))
    assert_same_rows(result_df, [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0)])


def test_run_count_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(max_depth=1).runs()
        < ChosenPathConfig().runs()
        < ChosenPathConfig(recall=0.99999).runs()
    )
    assert ChosenPathConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_handles_edge_case_documents(spark):
    assert_same_rows(
        cluster_similar_documents(create_edge_case_documents(spark)),
        cluster_brute_force(EDGE_CASE_TEXTS),
    )
    assert (
        cluster_similar_documents(create_edge_case_documents(spark).limit(0)).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_dir):
    texts = {doc.doc_id: doc.text for doc in load(small_dir, "documents")}
    assert_same_rows(
        near_duplicate_classes(spark, small_dir), cluster_brute_force(texts)
    )


@pytest.mark.parametrize("last_edges", [0, 50])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, last_edges
):
    monkeypatch.setattr(components, "MAX_LAST_EDGES", last_edges)
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(range(150)),
        *((999, leaf) for leaf in range(300, 500)),
    ] * 2
    edges += [tuple(rng.sample(range(-200, 0), 2)) for _ in range(130)]
    result_df = components.connected_components(
        create_small_df(spark, [*edges, (777, 777), (None, 5)], "a long, b long")
    )
    assert_same_rows(
        result_df,
        find_connected_components(set(itertools.chain(*edges)), edges).items(),
    )
