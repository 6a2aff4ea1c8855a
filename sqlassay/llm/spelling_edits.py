"""Normalize spellings in texts using the output of ``find_spelling_variants``.

The variants table grows with the corpus, so it is joined without broadcasting. Only texts that change are shuffled.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.llm.documents import filter_by_ids, deduplicate_by_id, text_or_empty
from sqlassay.llm.spelling import LATIN_LETTERS, extract_words
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.operators.task_code import register_pickle_by_value
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

_WORD_PATTERN = re.compile(f"[{LATIN_LETTERS}]+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spellings(docs_df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Return ``docs_df`` with each run of letters that matches a ``word`` in ``variants_df`` replaced by its ``root``.

    All-caps and capitalized words keep their casing. The rest of the text and all other columns are unchanged.
    A rare but correctly spelled word can also be flagged as a variant, so filter ``variants_df`` first if that matters.

    Null texts stay null, and empty input returns no rows. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Variants with a null root are ignored; if a variant has several roots, the minimum is used. Texts are processed in
    full regardless of length.
    """
    roots = (
        variants_df.filter(F.col("word") != F.col("root"))
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    (roots, min_word_length), docs_df = materialize_and_count(
        roots, F.min(F.length("word"))
    ), deduplicate_by_id(docs_df)
    matches_df = salted_lookup_join(
        extract_words(docs_df, min_word_length or 1), roots, ["word"], "inner"
    )
    edits_df = materialize_to_parquet(
        matches_df.groupBy("doc_id").agg(
            F.collect_set(F.struct("word", "root")).alias("edits")
        )
    )

    register_pickle_by_value()
    normalized_text = F.udf(_replace_variants, "string", useArrow=True)(
        text_or_empty("row.text"), "edits.word", "edits.root"
    )
    affected_df = (
        filter_by_ids(docs_df, edits_df, "semi")
        .select("doc_id", F.struct("*").alias("row"))
        .join(edits_df, "doc_id")
    )
    updated_df = affected_df.select(
        F.col("row").withField("text", normalized_text).alias("row")
    ).select("row.*")
    return filter_by_ids(docs_df, edits_df, "anti").union(updated_df)


def _replace_variants(text: str, words: list[str], roots: list[str]) -> str:
    root_by_word = dict(zip(words, roots))

    def replace_match(match: re.Match) -> str:
        word = match[0]
        root = root_by_word.get(match[0].translate(_TO_LOWER))
        if root is None:
            return word
        num_uppercase = len(root) if word.isupper() else word[0].isupper()
        return root[:num_uppercase].translate(_TO_UPPER) + root[num_uppercase:]

    return _WORD_PATTERN.sub(replace_match, text)
