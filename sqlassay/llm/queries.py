"""Queries that run the operators on the corpus tables with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.llm.chat import format_reply_trees
from sqlassay.llm.decontamination import find_benchmark_leaks
from sqlassay.llm.documents import read_corpus, select_texts
from sqlassay.llm.fingerprints import compute_entropy_ranks, fingerprint
from sqlassay.llm.inverted_index import build_index
from sqlassay.llm.jaccard import cluster_similar_documents
from sqlassay.llm.language import identify_languages, train_language_model
from sqlassay.llm.lexical_search import search, with_pair_lists
from sqlassay.llm.minmax import MinMaxHashConfig, find_near_duplicates
from sqlassay.llm.packing import pack_pieces
from sqlassay.llm.pii import detect_pii, train_pii_model
from sqlassay.llm.pii_examples import generate_synthetic_examples
from sqlassay.llm.pii_spans import RULE_BASED_KINDS
from sqlassay.llm.quality import score_quality
from sqlassay.llm.reply_trees import turns_to_messages
from sqlassay.llm.spelling import extract_words, find_spelling_variants
from sqlassay.llm.substrings import remove_repeats
from sqlassay.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from sqlassay.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_host_words,
    train_url_model,
)
from sqlassay.sources import files
from sqlassay.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and segments. The 20% marked ``held_out`` are excluded from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag and its quality and civility probabilities."""
    return score_document_quality(read_corpus(spark, data_dir), data_dir)


def score_document_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score quality and civility. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    criteria = (F.col("quality") == 1).alias("quality"), (F.col("toxic") == 0).alias(
        "civility"
    )
    labels = read_corpus(docs.sparkSession, data_dir, "labels").select(
        "doc_id", *criteria
    )
    return score_quality(docs, labels, host="source", path="lang")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, data_dir), default_tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words and return each document's total and removed word counts and a hash of the rest."""
    deduplicated = remove_repeats(read_corpus(spark, data_dir))
    normalized_text = F.array_join(
        F.array_remove(F.split("text", r"[ \t-\r]"), ""), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


TEXTS_WITHOUT_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), run AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS run FROM word
), started AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS starts_repeat FROM run
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM started
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document as a sequence of Bloom filters, using entropy ranks computed from this corpus."""
    docs = read_corpus(spark, data_dir)
    return select_texts(docs).select(
        "doc_id", fingerprint("text", compute_entropy_ranks(docs)).alias("filters")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's rule-based PII spans, plus all spans as ``kind:start:end``."""
    docs = read_corpus(spark, data_dir)
    findings = detect_pii("text", train_pii_model(generate_synthetic_examples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found.spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        select_texts(docs)
        .select("doc_id", findings.alias("found"))
        .select(
            "doc_id",
            *(
                F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
                for kind in RULE_BASED_KINDS
            ),
            F.sha2(format_spans(filter_by_kind(*RULE_BASED_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("found.spans")).alias("spans"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a classifier for unwanted sites.

    The models are trained on the ``url_labels`` table (``url``, ``rejected``) if it exists, and otherwise on labels
    derived from hostname keywords. Rule verdicts are not used as labels: the rules target sections of specific sites,
    so the models would learn to block those sections on every site.
    """
    pages = read_corpus(spark, data_dir, "pages")
    has_labels = files.find(spark, table_path(data_dir, "url_labels"))
    labelled_urls = (
        read_corpus(spark, data_dir, "url_labels")
        if has_labels
        else label_by_host_words(pages)
    )
    return filter_urls(pages, URL_RULES, train_url_model(labelled_urls))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text, with a loss mask over the assistant turns."""
    return format_reply_trees(
        turns_to_messages(read_corpus(spark, data_dir, "conversations"))
    ).drop("branch")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_similar_documents(read_corpus(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the count and list of leaked items."""
    contamination = find_benchmark_contamination(read_corpus(spark, data_dir), data_dir)
    return contamination.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), "leaks"
    )


def find_benchmark_contamination(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find benchmark leaks in ``docs``. Items have no answer column, so their last eight words are used instead."""
    benchmark = read_corpus(docs.sparkSession, data_dir, "benchmark").select(
        "item_id", "text"
    )
    return find_benchmark_leaks(
        docs, benchmark.withColumn("answer", F.substring_index(F.trim("text"), " ", -8))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and ``kept`` flag, at Jaccard similarity 0.85 on 3-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), MinMaxHashConfig(percent=85, shingle_words=3)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingle AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM word WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT one.doc_id AS a, two.doc_id AS b, count(*) AS common
    FROM shingle one JOIN shingle two USING (shingle) GROUP BY ALL
), link AS (
    SELECT a, b FROM overlap JOIN sized one ON one.doc_id = a JOIN sized two ON two.doc_id = b
    WHERE 100 * common >= 85 * (one.n_shingles + two.n_shingles - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN link ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items = read_corpus(spark, data_dir, "benchmark")
    return search(
        with_pair_lists(build_index(read_corpus(spark, data_dir)), items), items
    )


BEST_DOCUMENTS_SQL = r"""
WITH token AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), posting AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM token WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM posting
), weight AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM posting, corpus GROUP BY term, n_documents
), norm AS (
    SELECT doc_id, 10 + 90 * sum(tf)::BIGINT * n_documents // n_terms AS m
    FROM posting, corpus GROUP BY doc_id, n_documents, n_terms
), scored AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM token WHERE is_item)
    JOIN posting USING (term) JOIN weight USING (term) JOIN norm USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to its more frequent canonical spelling."""
    return find_spelling_variants(
        extract_words(read_corpus(spark, data_dir), min_length=6)
    )
