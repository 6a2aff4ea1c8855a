"""Jaccard similarity self-join on word n-grams, using the Chosen Path algorithm.

The search follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Identical texts are deduplicated, and each text is embedded as a fixed-length MinHash signature of its shingles.
2. Each run starts with all texts in one bucket. A bucket samples one or two signature positions and splits on their
   values, so texts with the same values follow the same path. This repeats recursively until buckets are small.
3. Small buckets are compared by brute force on sketches. Multiple runs execute in parallel to reach the target recall.
4. Texts connected by candidate pairs form a cluster (``family``), which is verified exactly on its shingles.

No step materializes all pairs. Each task emits a spanning forest and a match count per text, so the shuffle size for a
group of near duplicates does not grow with its number of matching pairs.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import splitmix64, sizes_to_offsets, run_bounds
from sqlassay.llm.components import union_sets, connected_components
from sqlassay.llm.documents import (
    filter_by_ids,
    materialise_ids,
    deduplicate_by_id,
    select_texts,
    uniform,
)
from sqlassay.llm.families import SimilarityConfig, verify_candidate_clusters
from sqlassay.llm.tasks import (
    Columns,
    to_binary_array,
    map_groups,
    map_texts,
    utf8_buffers,
)
from sqlassay.llm.verbatim_runs import unit_shingles
from sqlassay.llm.words import Words
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet

_SIGNATURE_LENGTH = 128
_TOKEN_BYTES = 4


@dataclass(frozen=True)
class ChosenPathConfig(SimilarityConfig):
    """Similarity settings plus Chosen Path search parameters.

    A pair exactly at ``threshold`` is found with probability ``recall``, even if its buckets stay oversized down to
    ``max_depth``; other matching pairs are found with higher probability. A bucket that is still oversized at that
    depth becomes a single candidate cluster, so the size limits never drop candidates.
    """

    recall: float = 0.999
    bucket_size: int = 2048
    max_depth: int = 6

    def __post_init__(self) -> None:
        super().__post_init__()
        require(0 < self.recall < 1, "The recall must lie between 0 and 1.")
        require(min(self.bucket_size, self.max_depth) > 0, "Sizes must be positive.")

    def min_agreement(self) -> int:
        """Return how many sketch positions must match. This filter may use a tenth of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def runs(self) -> int:
        """Return the fewest runs for which a pair shares at least one full path with probability ``recall`` or more."""
        branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        match_prob, survival_prob = (
            np.arange(_SIGNATURE_LENGTH + 1) / _SIGNATURE_LENGTH,
            1.0,
        )
        for _ in range(self.max_depth):
            survival_prob = 1 - (1 - match_prob * survival_prob) ** branches * (
                1 - extra_branch_prob * match_prob * survival_prob
            )
        survival_prob[: self.min_agreement()] = 0
        agreement_pmf = self._agreement_odds()
        return next(
            num_runs
            for num_runs in itertools.count(1)
            if agreement_pmf @ (1 - survival_prob) ** num_runs <= 1 - self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair exactly at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(_SIGNATURE_LENGTH, n) * p**n * q ** (_SIGNATURE_LENGTH - n)
                for n in range(_SIGNATURE_LENGTH + 1)
            ]
        )


def cluster_similar_documents(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near duplicates, returning one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold. ``n_links`` counts
    the other documents that match this one, including exact duplicates, and ``class_id`` is the smallest ID in its
    connected component. Words are split on ASCII whitespace and compared without normalization; in scripts without
    spaces, each character is a word. A text shorter than a shingle counts as one shingle, so null, empty and blank
    texts form one cluster. Null and duplicate IDs are handled by ``deduplicate_by_id``, and an empty table gives no
    rows. Each text is hashed in full in a single task, using about 50 bytes of memory per character.
    """
    texts = select_texts(deduplicate_by_id(docs))
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = "doc_id long, digest binary, n_chars long, embedding binary, sketch binary"
    signatures = materialize_to_parquet(
        map_texts(
            hashed_texts,
            functools.partial(_compute_minhash_sketches, search=search),
            schema,
        )
    )
    distinct_texts = materialize_to_parquet(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max("n_chars").alias("n_chars"),
        )
    )

    edges, buckets = _generate_candidates(
        signatures, signatures.join(distinct_texts, "doc_id", "anti"), search
    )
    members = materialise_ids(
        connected_components(edges)
        .toDF("doc_id", "family")
        .join(distinct_texts.drop("digest"), "doc_id")
    )
    verified = materialize_to_parquet(
        verify_candidate_clusters(texts.join(members, "doc_id"), buckets, search)
    )
    clusters = connected_components(
        verified.select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    )
    match_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))

    results_by_digest = distinct_texts.join(
        clusters.toDF("doc_id", "class_id"), "doc_id", "left"
    ).join(match_counts, "doc_id", "left")
    results_by_digest = results_by_digest.select(
        "digest",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return salted_lookup_join(
        signatures.select("doc_id", "digest"), results_by_digest, ["digest"], "inner"
    ).drop("digest")


def _compute_minhash_sketches(
    chunk: pa.RecordBatch, search: ChosenPathConfig
) -> Columns:
    """Compute each text's MinHash signature (``embedding``) and a ``sketch`` with one byte per signature position."""
    words = Words(chunk["text"].to_pylist())
    shingles, sizes = unit_shingles(words, search.shingle_words)
    tokens = shingles.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1]
    multipliers = (
        splitmix64(np.arange(1, _SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.column_stack(
        [np.minimum.reduceat(tokens * multiplier, starts) for multiplier in multipliers]
    ).ravel()
    sketches = splitmix64(signatures.astype(np.uint64)).astype(np.uint8)
    offsets = np.arange(len(chunk) + 1) * _SIGNATURE_LENGTH
    lengths = np.diff(words.text_starts)
    return (
        chunk["doc_id"],
        chunk["digest"],
        lengths,
        to_binary_array(signatures, offsets),
        to_binary_array(sketches, offsets),
    )


def _generate_candidates(
    signatures: DataFrame, duplicates: DataFrame, search: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges ``(a, b)`` connecting candidate near duplicates, and the ``path`` of each text's leaf buckets."""
    root_paths = F.array(*(F.xxhash64(F.lit(run)) for run in range(search.runs())))
    frontier = signatures.select("doc_id", "embedding", root_paths.alias("paths"))
    small_buckets = []
    is_oversized = F.col("size") > search.bucket_size
    for depth in range(1, search.max_depth + 1):
        assignments = _extend_paths(frontier, search.threshold)
        assignments = materialize_to_parquet(
            filter_by_ids(assignments, duplicates, "anti")
            if depth == 1
            else assignments
        )
        bucket_sizes = assignments.groupBy("path").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        assignments = materialize_to_parquet(
            salted_lookup_join(
                assignments,
                materialize_to_parquet(bucket_sizes.filter(F.col("size") > 1)),
                ["path"],
                "inner",
            )
        )
        small_buckets.append(assignments.filter(~is_oversized).select("path", "doc_id"))
        oversized = assignments.filter(is_oversized)
        if depth == search.max_depth or oversized.isEmpty():
            break
        paths = oversized.groupBy("doc_id").agg(F.collect_list("path").alias("paths"))
        frontier = materialize_to_parquet(
            filter_by_ids(frontier.drop("paths"), paths, "semi").join(paths, "doc_id")
        )

    buckets = functools.reduce(DataFrame.union, small_buckets)
    compare = functools.partial(_compare_sketches, min_agreement=search.min_agreement())
    edges = map_groups(
        buckets.join(signatures.select("doc_id", "sketch"), "doc_id"),
        "path",
        compare,
        "a long, b long",
    )
    return edges.union(oversized.select("doc_id", "first")), buckets.union(
        oversized.select("path", "doc_id")
    )


def _extend_paths(frontier: DataFrame, threshold: float) -> DataFrame:
    """Branch each path on an average of ``1 / threshold`` sampled shingles, so a similar text shares about one."""
    num_branches = F.floor(uniform("path") + 1 / threshold)
    sampled = frontier.select("doc_id", "embedding", F.explode("paths").alias("path"))
    sampled = sampled.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), num_branches))
    )
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(_SIGNATURE_LENGTH)).cast(
        "int"
    )
    shingle = F.substring("embedding", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
    return sampled.select("doc_id", F.xxhash64("path", "branch", shingle).alias("path"))


def _compare_sketches(members: pa.RecordBatch, min_agreement: int) -> Columns:
    """Compare sketches by brute force within each bucket and return the edges of a spanning forest.

    Vectorized across buckets: each row is compared with rows at increasing distances, skipping already connected pairs.
    """
    members = members.sort_by([("path", "ascending"), ("doc_id", "ascending")])
    sketches = utf8_buffers(members["sketch"])[0].reshape(-1, _SIGNATURE_LENGTH)
    bucket_offsets = run_bounds(members["path"].to_numpy())
    bucket_end = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    rows = np.arange(len(members))
    roots = np.arange(len(members))
    for distance in range(1, np.diff(bucket_offsets).max()):
        rows = rows[rows + distance < bucket_end[rows]]
        unconnected = rows[roots[rows] != roots[rows + distance]]
        matched = unconnected[
            (sketches[unconnected] == sketches[unconnected + distance]).sum(
                axis=1, dtype=np.uint8
            )
            >= min_agreement
        ]
        roots = union_sets(roots, matched, matched + distance)
    non_root_rows = np.flatnonzero(roots != np.arange(len(members)))
    return members["doc_id"].take(non_root_rows), members["doc_id"].take(
        roots[non_root_rows]
    )
