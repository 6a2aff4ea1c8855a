"""Test the corpus pipeline stages, individually and end to end, including edge-case input."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sqlassay.llm import decontamination, text_classifier
from sqlassay.llm.packing import pack_pieces
from sqlassay.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import assert_same_rows, load
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_edge_case_documents


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_low_quality, {-(2**63), -1, 2}),
        (corpus_pipeline.drop_near_duplicates, {-1, 2, 2**63 - 1}),
        (corpus_pipeline.drop_contaminated, set()),
        (corpus_pipeline.redact_personal_data, set()),
    ],
)
def test_stage_preserves_schema_on_edge_case_documents(
    spark, small_dir, tmp_path, stage, dropped
):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(
            int(name == "benchmark")
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = (
        create_edge_case_documents(spark)
        .select("text", "*")
        .toDF("first", *create_edge_case_documents(spark).columns)
    )
    result_df = stage(spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_TEXTS.items() if row[0] not in dropped],
    )


def test_decontamination_fits_svd_on_all_documents(spark, tmp_path, monkeypatch):
    svd_results = []
    original_svd = decontamination.randomised_svd
    monkeypatch.setattr(
        decontamination,
        "randomised_svd",
        lambda *args: svd_results.append(original_svd(*args)) or svd_results[-1],
    )
    # Synthetic data: each text repeats one word of the benchmark item for 4,000 passages, so it adds its own SVD direction.
    words = [f"w{i}" for i in range(12)]
    benchmark_df = create_small_df(
        spark, [(1, " ".join(words))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [f"{word} " * 64_016 for word in words])
    assert corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).count() == len(
        words
    )
    ((singular_values, _),) = svd_results
    assert (singular_values**2).tolist() == pytest.approx(
        [1 + 1 / 12] + [1 / 12] * 11, rel=1e-3
    )


def test_quality_stage_trains_on_all_labels(spark, tmp_path, monkeypatch):
    training_dfs = []
    original_word_ratios = text_classifier._word_ratios
    monkeypatch.setattr(
        text_classifier,
        "_word_ratios",
        lambda *args: training_dfs.append(args[0]) or original_word_ratios(*args),
    )
    # Synthetic data: of 25,000 texts, only the 200 with the highest doc_id hashes are spam.
    ids_df = spark.range(25_000).select(F.col("id").alias("doc_id"))
    is_spam = F.col("doc_id").isin(
        [row.doc_id for row in ids_df.orderBy(F.xxhash64("doc_id")).tail(200)]
    )
    labels_df = ids_df.withColumns(
        {"quality": (~is_spam).cast("int"), "toxic": F.lit(0)}
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    text = F.concat(
        F.when(is_spam, "BUY BUY $$$ NOW ").otherwise("A plain sentence on page "),
        "doc_id",
    )
    docs = ids_df.withColumns(
        {"text": text, "source": F.lit("site"), "lang": F.lit("en")}
    )
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert (filtered_df.count(), filtered_df.filter(is_spam).count()) == (24_800, 0)
    assert [df.count() for df in training_dfs] == [25_000]


def test_redaction_stage_trains_on_all_documents(spark, monkeypatch):
    training_rows = []
    original_train = corpus_pipeline.train_pii_model
    monkeypatch.setattr(
        corpus_pipeline,
        "train_pii_model",
        lambda df: training_rows.extend(df.collect()) or original_train(df),
    )
    # Synthetic data: each text is a single unique word.
    texts = [
        "ж" + str(i).translate(str.maketrans("0123456789", "абвгдезикл"))
        for i in range(13_000)
    ]
    assert corpus_pipeline.redact_personal_data(
        spark, documents(spark, texts), ""
    ).count() == len(texts)
    assert sorted(
        word for row in training_rows for word in re.findall(r"ж\w+", row.text)
    ) == sorted(texts)


def test_redaction_adds_no_column(spark):
    docs = create_edge_case_documents(spark).drop("n_chars")
    assert corpus_pipeline.redact_personal_data(spark, docs, "").columns == docs.columns


def test_packing_stage_matches_pack_pieces_on_edge_case_documents(spark):
    docs = create_edge_case_documents(spark)
    expected_df = pack_pieces(
        tokenize_into_pieces(docs, default_tokenizer_file()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed_df.columns == expected_df.columns and {
        row.doc_id for row in packed_df.collect()
    } == set(EDGE_CASE_TEXTS)
    assert_same_rows(packed_df, expected_df.collect())


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
