"""Cluster spelling variants in a corpus by mapping each rare word to a much more frequent word at edit distance 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.count_trie import TrieConfig, find_near_words
from sqlassay.llm.documents import (
    ascii_lower,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
)
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

LATIN_LETTERS = r"A-Za-zÀ-ÿ"


def extract_words(
    docs_df: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null texts produce no rows. Null and duplicate ids are handled by ``deduplicate_by_id``. All words of a text are
    held in memory at once.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    words_df = select_texts(deduplicate_by_id(docs_df)).select(
        "doc_id", F.explode(matches).alias("word")
    )
    return words_df.withColumn("word", ascii_lower("word"))


def find_spelling_variants(
    occurrences_df: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    layout: TrieConfig = TrieConfig(),
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point. ``n`` is the word's
    count and ``n_near`` its number of neighbours. ``form`` and ``form_n`` are the most frequent neighbour (ties broken
    by code point order) and its count, provided that count is at least ``min_ratio`` times ``n``; otherwise both are
    null. ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are dropped, duplicate rows are all counted, and empty input returns no rows. Words are
    compared in full regardless of length.
    """
    require(
        min_length > 0 and min_ratio > 1,
        "The least length must be above 0, and the least ratio above 1.",
    )
    filtered_df = occurrences_df.select(text_or_empty("word").alias("word")).filter(
        F.length("word") >= min_length
    )
    words_df = materialize_to_parquet(
        filtered_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )

    has_form = F.col("best_n") >= min_ratio * F.col("n")
    form_columns = {
        "form": F.when(has_form, F.col("best")),
        "form_n": F.when(has_form, F.col("best_n")),
    }
    words_df = materialize_to_parquet(
        words_df.join(find_near_words(words_df, layout), "word", "left")
        .fillna({"n_near": 0})
        .withColumns(form_columns)
    )
    resolved_df = words_df.join(
        _resolve_roots(words_df.select("word", F.col("form").alias("root")).dropna()),
        "word",
        "left",
    )
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(pointers_df: DataFrame) -> DataFrame:
    """Apply pointer jumping until convergence. Counts increase along a chain, so chains are short and acyclic."""
    changed = True
    while changed:
        joined_df = salted_lookup_join(
            pointers_df,
            pointers_df.select("word", "root").toDF("root", "beyond"),
            ["root"],
        )
        joined_df, changed = materialize_and_count(joined_df, F.count("beyond"))
        pointers_df = joined_df.select(
            "word", F.coalesce("beyond", "root").alias("root")
        )
    return pointers_df
