"""Tests for the helpers shared by all operators."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sqlassay.llm.arrays import sliding_minimum
from sqlassay.llm.documents import filter_by_ids, deduplicate_by_id, select_texts
from sqlassay.llm.tasks import map_groups
from sqlassay.llm.words import Words, letters
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_edge_case_documents, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\0\x1c\xa0é😀"), max_size=5))
def test_words_match_reference_split_and_hash_consistently(texts):
    words = Words(texts)
    tokens = [words.text[start:end] for start, end in zip(words.starts, words.ends)]
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(split_words, texts))
    assert words.hashes.tolist() == [Words([token]).hashes[0] for token in tokens]
    assert len(set(words.hashes)) == len(set(tokens))


def test_letters_ignores_case_and_non_letter_characters():
    assert (
        Words(["Größe, 12 ΟΔΌ!"], letters).hashes.tolist()
        == Words(["größe οδό"], letters).hashes.tolist()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_deduplicate_keeps_one_row_per_id(spark):
    docs_df = create_edge_case_documents(spark)
    assert deduplicate_by_id(docs_df).columns == docs_df.columns
    assert_same_rows(
        deduplicate_by_id(docs_df).select("doc_id", "text"), EDGE_CASE_TEXTS.items()
    )


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_filter_by_ids_with_and_without_broadcast(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr("sqlassay.llm.documents.MAX_BROADCAST_IDS", broadcast_ids)
    docs_df = spark.range(5).select(
        F.lit("text").alias("text"), F.col("id").alias("doc_id")
    )
    for how, expected in (("semi", [0, 1]), ("anti", [2, 3, 4])):
        assert_same_rows(
            filter_by_ids(docs_df, docs_df.filter("doc_id < 2"), how),
            [("text", i) for i in expected],
        )


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_deduplicates_hot_key_and_keeps_other_rows(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr("sqlassay.llm.documents.MAX_BROADCAST_IDS", broadcast_ids)
    docs_df = spark.range(1000).selectExpr(
        "string(id) AS text", "least(id, 3) AS doc_id"
    )
    assert_same_rows(
        deduplicate_by_id(docs_df), [("0", 0), ("1", 1), ("2", 2), ("999", 3)]
    )


def test_invalid_utf8_is_replaced(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    assert select_texts(docs_df).toArrow()["text"].to_pylist() == ["a\ufffd"]


def test_groups_are_not_split_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes_df = map_groups(
        df,
        "key",
        lambda batch: np.unique(batch["key"], return_counts=True),
        "key long, size long",
    )
    assert_same_rows(sizes_df, [(key, 2 * key + 1) for key in range(20)])
