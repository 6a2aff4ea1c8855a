"""Remove near duplicates by min-max hashing (Ji, Li, Yan, Tian and Zhang, "Min-Max Hash for Jaccard Similarity", 2013).

1. A document's signature holds both the minimum and the maximum shingle hash under each permutation. Each matches
   between two documents with probability equal to their Jaccard similarity, so an unbiased estimate needs only half
   the permutations of MinHash. The two values are sampled without replacement, which lowers the variance.
2. Documents with identical shingle sets are deduplicated. The remaining signatures are split into LSH bands, and
   documents that match on a band share a bucket.
3. Within a bucket, a sketch of one bit per signature value filters out false positives. The connected components of
   the remaining pairs are the candidate clusters (the ``family`` column).
4. ``set_links`` verifies the links in each cluster against the full sets. Their connected components are the result.
"""

from __future__ import annotations

import functools
import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import splitmix64, sizes_to_offsets, run_bounds
from sqlassay.llm.components import union_sets, connected_components
from sqlassay.llm.documents import filter_by_ids, deduplicate_by_id, select_texts
from sqlassay.llm.set_links import LinkRule, verify_links
from sqlassay.llm.tasks import (
    Columns,
    flatten_list_column,
    lists,
    map_groups,
    map_texts,
    matrix_to_list_array,
)
from sqlassay.llm.words import Words, ascii_folded
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class MinMaxHashConfig(LinkRule):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    For a pair exactly at the threshold, banding and the bit sketch filter each have a false negative rate of at most
    ``miss_rate``. Buckets with more than ``bucket_size`` documents skip the filter, so size limits never drop a pair.
    """

    shingle_words: int = 5
    permutations: int = 128
    miss_rate: float = 1e-6
    bucket_size: int = 512

    def __post_init__(self) -> None:
        super().__post_init__()
        require(
            min(self.shingle_words, self.bucket_size) > 0, "Sizes must be positive."
        )
        require(
            self.permutations in range(32, 481, 32),
            "The permutations must be a multiple of 32, up to 480.",
        )
        require(
            self._band_misses(1) <= self.miss_rate < 1,
            "These permutations can't reach that miss rate.",
        )

    def band_rows(self) -> int:
        """Return the largest number of rows per band that satisfies ``miss_rate``."""
        return max(
            rows
            for rows in range(1, self.permutations + 1)
            if self._band_misses(rows) <= self.miss_rate
        )

    def max_different_bits(self) -> int:
        """Return the Hamming distance cutoff for sketches. Each bit differs with probability (1 - Jaccard) / 2."""
        num_bits = 2 * self.permutations
        p_diff = (1 - self.percent / 100) / 2
        pmf = [
            math.comb(num_bits, n) * p_diff**n * (1 - p_diff) ** (num_bits - n)
            for n in range(num_bits, 0, -1)
        ]
        return num_bits - int(np.searchsorted(np.cumsum(pmf), self.miss_rate))

    def _band_misses(self, rows: int) -> float:
        return (1 - (self.percent / 100) ** rows) ** (2 * (self.permutations // rows))


def find_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag.

    A document's shingles are its distinct n-grams of ``shingle_words`` words; a shorter document is a single shingle.
    Words are split on ASCII whitespace, with A to Z lower-cased. ``component_id`` is the smallest id in the connected
    component, and the document with that id is kept. The same applies to exact duplicates.

    Null, empty or blank texts have no shingles or links and are kept. Null and duplicate ids are handled by
    ``deduplicate_by_id``, and empty input returns no rows. Each text is hashed in full within one task, regardless of
    length, using about 50 bytes of memory per character.
    """
    texts = select_texts(deduplicate_by_id(docs))
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"
    signatures = materialize_to_parquet(
        map_texts(
            texts, functools.partial(_compute_band_hashes, hashing=hashing), schema
        )
    )
    signature_aggs = (F.first(name).alias(name) for name in ("bands", "bits"))
    unique_docs = materialize_to_parquet(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )

    candidate_edges, bucket_members = _generate_candidates(unique_docs, hashing)
    clusters = materialize_to_parquet(
        connected_components(candidate_edges).toDF("doc_id", "family")
    )

    def build_shingle_columns(chunk: pa.RecordBatch) -> Columns:
        sets = compute_shingle_sets(chunk["text"].to_pylist(), hashing.shingle_words)
        return chunk["doc_id"], lists(
            sizes_to_offsets([*map(len, sets)]), np.concatenate(sets).view(np.int64)
        )

    shingle_sets = map_texts(
        filter_by_ids(texts, clusters, "semi"),
        build_shingle_columns,
        "doc_id long, items array<long>",
    )
    components = connected_components(
        verify_links(shingle_sets.join(clusters, "doc_id"), bucket_members, hashing)
    )

    representatives = unique_docs.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    representatives = representatives.select(
        "digest", F.coalesce("component", "doc_id").alias("leader")
    )
    component_id = F.coalesce("leader", "doc_id")
    return salted_lookup_join(
        signatures.select("doc_id", "n_shingles", "digest"), representatives, ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return filter_by_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, hashing).filter(~F.col("kept")),
        "anti",
    )


def compute_shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words(texts, ascii_folded)
    shingles, sizes = words.shingles(width)
    sorted_hashes = map(np.sort, np.split(shingles, sizes_to_offsets(sizes)[1:-1]))
    return [
        hashes[run_bounds(hashes)[:-1]] if count else hashes[:0]
        for hashes, count in zip(sorted_hashes, words.counts)
    ]


def compute_signatures(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Return a row of minima and a row of maxima for each set, or zeros for an empty set.

    Each permutation multiplies by an odd constant, which is a bijection on 32-bit values.
    """
    sizes = np.array([*map(len, sets)])
    tokens = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    extrema = np.empty((permutations, 2, len(starts)), np.uint32)
    for (minima, maxima), multiplier in zip(
        extrema, _odd_multipliers(permutations).astype(np.uint32)
    ):
        permuted = tokens * multiplier
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    signatures = np.zeros((len(sets), 2, permutations), np.uint64)
    signatures[sizes > 0] = extrema.T
    return signatures


def _odd_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _compute_band_hashes(chunk: pa.RecordBatch, hashing: MinMaxHashConfig) -> Columns:
    """Compute digests, band hashes and bit sketches. Bands never mix minima and maxima, to keep values independent."""
    sets = compute_shingle_sets(chunk["text"].to_pylist(), hashing.shingle_words)
    band_rows = hashing.band_rows()
    values = splitmix64(
        compute_signatures(sets, hashing.permutations)
        + _odd_multipliers(2 * hashing.permutations).reshape(2, -1)
    )
    bands = (
        values[:, :, : hashing.permutations // band_rows * band_rows]
        .reshape(len(sets), -1, band_rows)
        .sum(axis=2)
    )
    bits = np.packbits((values & 1).astype(bool).reshape(len(sets), -1), axis=1)
    digests = [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
    return (
        chunk["doc_id"],
        [*map(len, sets)],
        digests,
        *(matrix_to_list_array(matrix.view(np.int64)) for matrix in (bands, bits)),
    )


def _generate_candidates(
    unique_docs: DataFrame, hashing: MinMaxHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting candidate duplicates, and the members of each shared bucket, keyed by ``path``."""
    bucket_members = unique_docs.select("doc_id", F.explode("bands").alias("path"))
    shared_buckets = materialize_to_parquet(
        bucket_members.groupBy("path").count().filter(F.col("count") > 1)
    )
    bucket_members = materialize_to_parquet(
        salted_lookup_join(bucket_members, shared_buckets, ["path"], "inner")
    )

    is_oversized = F.col("count") > hashing.bucket_size
    oversized = bucket_members.filter(is_oversized)
    star_edges = salted_lookup_join(
        oversized,
        materialize_to_parquet(
            oversized.groupBy("path").agg(F.min("doc_id").alias("first"))
        ),
        ["path"],
        "inner",
    )
    small_buckets = (
        bucket_members.filter(~is_oversized)
        .join(unique_docs, "doc_id")
        .select("path", "doc_id", "bits")
    )
    compare = functools.partial(
        _compare_bit_sketches, max_different=hashing.max_different_bits()
    )
    edges = map_groups(small_buckets, "path", compare, "a long, b long").union(
        star_edges.select("doc_id", "first")
    )
    return edges, bucket_members.select("path", "doc_id")


def _compare_bit_sketches(seats: pa.RecordBatch, max_different: int) -> Columns:
    """Return a spanning forest of the documents with similar bit sketches, vectorized across buckets."""
    seats = seats.sort_by([("path", "ascending"), ("doc_id", "ascending")])
    bits = (
        flatten_list_column(seats["bits"])[0]
        .to_numpy()
        .view(np.uint64)
        .reshape(len(seats), -1)
    )
    bounds = run_bounds(seats["path"].to_numpy())
    rows = np.arange(len(seats))
    roots = np.arange(len(seats))
    remaining_in_bucket = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    for step in range(1, remaining_in_bucket.max() + 1):
        rows = rows[remaining_in_bucket[rows] >= step]
        unmerged = rows[roots[rows] != roots[rows + step]]
        similar = unmerged[
            np.bitwise_count(bits[unmerged] ^ bits[unmerged + step]).sum(axis=1)
            <= max_different
        ]
        roots = union_sets(roots, similar, similar + step)
    non_roots = np.flatnonzero(roots != np.arange(len(seats)))
    return seats["doc_id"].take(non_roots), seats["doc_id"].take(roots[non_roots])
