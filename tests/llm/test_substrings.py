"""Test seed-and-extend substring deduplication against a brute-force count of all word windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sqlassay.llm.queries import TEXTS_WITHOUT_REPEATS_SQL, texts_without_repeats
from sqlassay.llm.substrings import remove_repeats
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


def assert_equals_brute_force(result_df, texts, width):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    windows = {
        doc_id: list(zip(*(words[i:] for i in range(width))))
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = {}
    for doc_id, words in words_by_doc.items():
        removed_positions = {
            start + i
            for start, window in enumerate(windows[doc_id])
            if counts[window] > 1
            for i in range(width)
        }
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
    assert {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("width", "anchor", "group_size"),
    [(12, 4, 1000), (12, 2, 7), (12, 12, 1), (14, 1, 50)],
)
def test_two_word_vocabulary_with_ties_and_overlaps_matches_brute_force(
    spark, width, anchor, group_size
):
    rng = random.Random(width + anchor)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "b\t "], k=rng.randrange(60)))
        for _ in range(60)
    ]
    result_df = remove_repeats(documents(spark, texts), width, anchor, group_size)
    assert_equals_brute_force(result_df, dict(enumerate(texts)), width)


def test_frequent_passage_below_min_length_is_removed_only_where_match_extends(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 34)
    template = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(300)
    ]
    texts += [
        apply_random_edits(rng, template, rng.randrange(4)) for _ in range(300)
    ] + ["la " * 36, "li " * 35]
    assert_equals_brute_force(
        remove_repeats(documents(spark, texts), group_size=20),
        dict(enumerate(texts)),
        35,
    )


def test_removes_maximal_spans_and_preserves_surrounding_whitespace(spark):
    rows = (
        remove_repeats(documents(spark, ["😀 x\n\na b  c d\ty", "a b c q b c d"]), 3, 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.repeats, row.text) for row in rows] == [
        ([(5, 13)], "😀 x\n\n\ty"),
        ([(0, 5), (8, 13)], " q "),
    ]


def test_hash_collisions_are_not_treated_as_repeats(spark):
    texts = [
        f"{generate_text(random.Random(2), 34)} {word}" for word in HASH_COLLISION_WORDS
    ]
    assert [
        row.n_removed for row in remove_repeats(documents(spark, texts)).collect()
    ] == [0, 0]


def test_handles_edge_case_documents(spark):
    assert_equals_brute_force(
        remove_repeats(create_edge_case_documents(spark), 4, 2), EDGE_CASE_TEXTS, 4
    )
    assert remove_repeats(create_edge_case_documents(spark).limit(0)).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = (
        connect_duckdb(medium_dir, ["documents"])
        .execute(TEXTS_WITHOUT_REPEATS_SQL)
        .fetchall()
    )
    assert_same_rows(texts_without_repeats(spark, medium_dir), expected)
