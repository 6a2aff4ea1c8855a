"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row whose text sorts last. All
stages but the last preserve the columns of ``docs``, including any extra ones. Empty input produces empty output.
Each text is processed whole in a single task, with time and memory linear in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.llm.documents import filter_by_ids, deduplicate_by_id, read_corpus
from sqlassay.llm.jaccard import cluster_similar_documents
from sqlassay.llm.packing import pack_pieces
from sqlassay.llm.pii import detect_pii, train_pii_model
from sqlassay.llm.pii_examples import generate_synthetic_examples
from sqlassay.llm.queries import find_benchmark_contamination, score_document_quality
from sqlassay.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from sqlassay.sources.workspace import materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: junk, abusive content, and null or wordless texts."""
    return _drop_rejected(
        docs, score_document_quality(docs, sf_dir).filter(~F.col("keep"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Wordless texts form one cluster."""
    return _drop_rejected(
        docs,
        cluster_similar_documents(docs).filter(F.col("doc_id") != F.col("class_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are never considered contaminated."""
    return _drop_rejected(
        docs, find_benchmark_contamination(docs, sf_dir).filter("contaminated")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if that column exists. Null texts stay null."""
    docs = deduplicate_by_id(docs)
    redacted = detect_pii("text", train_pii_model(generate_synthetic_examples(docs)))[
        "redacted"
    ]
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a sequence. Null texts are treated as empty.

    The packer has few shards, so only piece lengths are sent through it. The token ids are joined back afterwards.
    """
    pieces = materialize_to_parquet(
        tokenize_into_pieces(docs, default_tokenizer_file()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )
    placements = pack_pieces(pieces.select("doc_id", "piece", "length")).drop("length")
    return pieces.join(placements, ["doc_id", "piece"])


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return filter_by_ids(deduplicate_by_id(docs), rejected, "anti")
