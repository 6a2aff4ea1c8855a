"""Input conventions and helpers shared by the document operators.

A documents table has an integer ``doc_id`` column and a ``text`` column. Each operator selects the columns it needs
first, so extra columns can have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, as_column
from sqlassay.operators.partitioning import repartition_if_tiny
from sqlassay.sources.tables import table_path
from sqlassay.sources.workspace import materialize_and_count

# Maximum number of 8-byte ids to broadcast.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns, repartitioning small inputs to use all cores."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )
    return repartition_if_tiny(texts, "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest, keeping the row with the greatest text for each id.

    Duplicates are detected from the id column alone, so a few duplicates don't force a shuffle of all other texts.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    duplicate_ids = materialise_ids(duplicate_ids)
    duplicate_docs, unique_docs = (
        valid_docs.join(
            duplicate_ids, valid_docs["doc_id"] == duplicate_ids["doc_id"], how
        )
        for how in ("semi", "anti")
    )
    duplicate_rows = duplicate_docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents in ``ids``. Small id sets are broadcast to avoid a shuffle."""
    ids = materialise_ids(ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def materialise_ids(ids: DataFrame) -> DataFrame:
    """Materialise ``ids`` and add a broadcast hint if it is small. Assumes at most a few extra integer columns."""
    ids, count = materialize_and_count(ids)
    return F.broadcast(ids) if count <= MAX_BROADCAST_IDS else ids


def uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1). Deterministic, so retried tasks produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def random_excerpt(length: int) -> Column:
    """Return up to ``length`` characters from a random offset in ``text``, to bound the size of training rows."""
    max_offset = F.greatest(F.length("text") - length, F.lit(0))
    return F.substring(
        "text",
        (uniform(F.lit("excerpt"), "doc_id") * max_offset).cast("int") + 1,
        length,
    )
