"""Test spelling variant detection with the frequency-vector trie against a brute-force single-edit search."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sqlassay.llm.count_trie import TrieConfig
from sqlassay.llm.queries import word_variants
from sqlassay.llm.spelling import extract_words, find_spelling_variants
from sqlassay.llm.spelling_edits import normalize_spellings
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import assert_same_rows, load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    HASH_COLLISION_WORDS,
    documents,
    create_edge_case_documents,
)


def extract_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def correct_spelling_brute_force(occurrences, min_length=6, min_count=5, min_ratio=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in deletion_index.items():
        for word, other in itertools.permutations(
            words | ({prefix + suffix} & counts.keys()), 2
        ):
            neighbours[word].add(other)
    best_candidates = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
    }
    corrections = {
        word: other
        for word, other in best_candidates.items()
        if counts[other] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    for word, n in counts.items():
        yield word, corrections.get(word), find_root(word), n, len(
            neighbours[word]
        ), counts.get(corrections.get(word))


def create_words_df(spark, occurrences):
    return create_small_df(spark, zip(occurrences), "word string")


@pytest.mark.parametrize(
    "layout",
    [TrieConfig(), TrieConfig(4, 60, 150), TrieConfig(1, 100, 100)],
    ids=["small", "walked", "crowded leaves"],
)
def test_dense_vocabulary_with_ties_matches_brute_force(spark, layout):
    rng = random.Random(4)
    words = [
        "".join(rng.choices("aabbcé道😀\0", k=rng.randrange(1, 7))) for _ in range(2500)
    ]
    words += ["".join(letters) for letters in itertools.permutations("abcdéa")]
    occurrences = [word for word in words for _ in range(rng.choice([1, 1, 2, 4, 9]))]
    variants_df = find_spelling_variants(
        create_words_df(spark, occurrences), 1, 1, 2, layout
    )
    assert_same_rows(variants_df, correct_spelling_brute_force(occurrences, 1, 1, 2))


def test_chained_corrections_resolve_to_one_root(spark):
    occurrences = [
        word for step in range(9) for word in ["spelling" + "s" * step] * 2**step
    ]
    rows = find_spelling_variants(
        create_words_df(spark, occurrences), min_count=1, min_ratio=2
    ).collect()
    assert len(rows) == 9 and {row.root for row in rows} == {"spelling" + "s" * 8}


def test_handles_edge_case_words(spark):
    long_word = "ab" * 100_000
    occurrences = [
        None,
        "",
        *HASH_COLLISION_WORDS,
        *[long_word] * 5,
        long_word[:-1],
        "c" + long_word[1:],
        "ba" + long_word[2:],
    ]
    words_df = create_words_df(spark, occurrences).withColumns(
        dict.fromkeys(["n", "node", "form", "root"], F.lit("clash"))
    )
    actual = {
        row.word: (row.root == long_word, row.n_near)
        for row in find_spelling_variants(words_df, 1, 1).collect()
    }
    expected_variants = {
        long_word: (True, 2),
        long_word[:-1]: (True, 1),
        "c" + long_word[1:]: (True, 1),
    }
    assert actual == expected_variants | dict.fromkeys(
        [*HASH_COLLISION_WORDS, "ba" + long_word[2:]], (False, 0)
    )
    assert find_spelling_variants(words_df.limit(0)).collect() == []


def test_handles_edge_case_documents(spark):
    expected = [
        (doc_id, word)
        for doc_id, text in EDGE_CASE_TEXTS.items()
        for word in extract_letter_runs(text)
    ]
    words_df = extract_words(create_edge_case_documents(spark))
    assert Counter(map(tuple, words_df.collect())) == Counter(expected)
    assert_same_rows(
        find_spelling_variants(words_df),
        correct_spelling_brute_force(word for _, word in expected),
    )


def test_corpus_variants_match_brute_force(spark, medium_dir):
    words_df = extract_words(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    words = [
        word
        for doc in load(medium_dir, "documents")
        for word in extract_letter_runs(doc.text)
    ]
    assert_same_rows(
        word_variants(spark, medium_dir), correct_spelling_brute_force(words)
    )
    variants_df = find_spelling_variants(
        words_df, min_count=2, layout=TrieConfig(subtrie_words=2000)
    )
    assert_same_rows(variants_df, correct_spelling_brute_force(words, min_count=2))


def test_normalization_applies_root_spelling_and_preserves_case(spark):
    docs = documents(
        spark,
        [
            "harbour " * 20,
            "Harbor, HARBOR;\n(harbor)9harbor harborside",
            "道 Théâtre",
            None,
        ],
    )
    normalized_df = normalize_spellings(
        docs, find_spelling_variants(extract_words(docs), min_count=1)
    )
    expected = [
        "harbour " * 20,
        "Harbour, HARBOUR;\n(harbour)9harbour harborside",
        "道 Théâtre",
        None,
    ]
    assert_same_rows(normalized_df, enumerate(expected))


def test_normalization_handles_edge_case_documents_and_variants(spark):
    rows = [
        ("th", "the"),
        ("th", "thy"),
        ("th", "the"),
        ("straße", "street"),
        ("same", None),
        (None, "x"),
        ("", "x"),
    ]
    docs = create_edge_case_documents(spark)
    variants_df = create_small_df(spark, rows, "word string, root string")
    normalized_df = normalize_spellings(
        docs, variants_df.withColumn("doc_id", F.lit("clash"))
    )
    expected = {
        doc_id: text and re.sub(r"\bth\b", "the", text).replace("Straße", "Street")
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert normalized_df.columns == docs.columns and expected[5] != EDGE_CASE_TEXTS[5]
    result_df = normalized_df.select("doc_id", "text", "row", "`a.b`")
    assert_same_rows(result_df, [(*row, "row", "dotted") for row in expected.items()])
    assert_same_rows(
        normalize_spellings(docs, variants_df.limit(0)).select("doc_id", "text"),
        EDGE_CASE_TEXTS.items(),
    )
    assert normalize_spellings(docs.limit(0), variants_df).collect() == []
