"""An inverted index stored as a Spark table, partitioned by document into shards of bounded size.

Each task indexes the texts it reads, so no text is shuffled and the postings of even the most frequent term are spread
across all shards. Each row belongs to one ``shard`` and is one of the following:

* A term posting list: the ``term``, the positions of its documents within the shard (``places``) and its term
  frequencies (``counts``).
* A pair list: ``term`` and ``partner``, the ``places`` of documents containing both in descending order of joint
  impact, and the maximum joint impact (``peak``). These are added by ``lexical_search.with_pair_lists``.
* The shard header: no term, with the ``doc_ids`` and token counts (``counts``) of the shard's documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.expressions import ColumnOrName
from sqlassay.llm.arrays import sizes_to_offsets, owners
from sqlassay.llm.documents import (
    ascii_lower,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
)
from sqlassay.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    to_binary_array,
    lists,
    map_batches,
    iter_text_chunks,
    utf8_buffers,
)
from sqlassay.sources.workspace import materialize_and_count

# Sentinel for rows that have no term or no partner.
NO_TERM = ""
# Matches ASCII letters and digits, and all non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_TERM_BYTES = np.array(
    [
        ord(bytes([code]).lower()) * (code > 127 or chr(code).isalnum())
        for code in range(256)
    ],
    "u1",
)
_POSTINGS_SCHEMA = "shard long, term string, size int, places array<int>, counts array<int>, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so sums are order-independent. ``k1`` is in tenths, ``b`` in percent."""

    k1: int = 8
    b: int = 90

    def __post_init__(self) -> None:
        require(
            self.k1 >= 0 and 0 <= self.b <= 100,
            "k1 must not be negative, and b must be a percentage.",
        )

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        return F.floor(1000 * F.ln(float(2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: np.ndarray, num_docs: int, num_tokens: int
    ) -> np.ndarray:
        """Compute document length norms with Python integers, as the product overflows 64 bits on a large corpus."""
        return np.array(
            [
                100 - self.b + self.b * length * num_docs // num_tokens
                for length in lengths.tolist()
            ],
            np.int64,
        )

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        return weights * (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1 * norms)
        )


@dataclass(frozen=True)
class InvertedIndex:
    """The postings table (``lists``), the number of indexed ``documents`` and their total token count (``terms``)."""

    lists: DataFrame
    documents: int
    terms: int
    scoring: Bm25


def extract_terms(text: ColumnOrName) -> Column:
    """Return the distinct terms of a text, with ASCII letters lowercased. A null text gives an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower(text_or_empty(text)), F.lit(TERM_PATTERN), 0)
    )


def build_index(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_bytes: int = 8 << 20
) -> InvertedIndex:
    """Index every term of every document in shards of about ``shard_bytes`` of text, and materialize the postings.

    Texts that are null or have no terms are skipped and not counted. Null and duplicate IDs are handled by
    ``deduplicate_by_id``, and an empty table gives an empty index. A text larger than ``shard_bytes`` is indexed
    without splitting, using about 12 bytes of memory per input byte.
    """
    require(shard_bytes > 0, "The size of a shard must be positive.")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _group_into_shards(batches, shard_bytes):
            yield from _build_shard_postings(shard)

    postings = map_batches(
        select_texts(deduplicate_by_id(docs)), index_partition, _POSTINGS_SCHEMA
    )
    postings = postings.withColumns(
        {"partner": F.lit(NO_TERM), "peak": F.lit(0).cast("long")}
    )
    is_header = F.col("term") == NO_TERM
    shard_stats = F.col("size"), F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    totals = F.array(
        *(
            F.coalesce(F.sum(F.when(is_header, value)), F.lit(0))
            for value in shard_stats
        )
    )
    postings, (num_docs, num_tokens) = materialize_and_count(postings, totals)
    return InvertedIndex(postings, num_docs, num_tokens, scoring)


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in iter_text_chunks(batches, min(shard_bytes, CHUNK_BYTES)):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_postings(shard: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a shard's header and term posting lists. The shard ID is the ID of its first indexed document."""
    tokens, lengths = _tokenize(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    if not len(doc_ids):
        return
    yield doc_ids[:1], [NO_TERM], [len(doc_ids)], [None], [lengths.astype(np.int32)], [
        doc_ids
    ]

    encoded = tokens.dictionary_encode()
    term_doc_keys, term_freqs = np.unique(
        encoded.indices.to_numpy() * np.int64(len(doc_ids)) + owners(lengths),
        return_counts=True,
    )
    term_idx, positions = np.divmod(term_doc_keys, len(doc_ids))
    sizes = np.bincount(term_idx).astype(np.int32)
    postings = (
        lists(sizes_to_offsets(sizes), values.astype(np.int32))
        for values in (positions, term_freqs)
    )
    null_doc_ids = pa.nulls(len(sizes), pa.list_(pa.int64()))
    yield np.full(len(sizes), doc_ids[0]), encoded.dictionary.cast(
        pa.string()
    ), sizes, *postings, null_doc_ids


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts in order, and the token count per text."""
    content, offsets = utf8_buffers(texts)
    normalized = np.insert(_TERM_BYTES[content], offsets[1:], 0)
    starts, ends = (
        np.flatnonzero(np.diff(normalized != 0, prepend=False)).reshape(-1, 2).T
    )
    lengths = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return (
        to_binary_array(normalized[normalized != 0], sizes_to_offsets(ends - starts)),
        lengths,
    )
