"""Verify candidate near-duplicate clusters by exact Jaccard similarity on shingle sets, without materializing pairs.

A small cluster (``family``) is a single tile, compared in one task. A large cluster is first compared with its
consensus, the shingles found in a majority of its members. Core members are close enough to the consensus that any two
must match, so their matches are computed from a count. Other comparisons are split into blocks, and a member is sent
only to the tiles of blocks it shares a bucket with. Cost is therefore linear in cluster size, both for many
near-identical copies and for long chains of revisions.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import sizes_to_offsets, overlaps, run_bounds
from sqlassay.llm.components import union_sets
from sqlassay.llm.tasks import Columns, lists, map_groups, map_texts
from sqlassay.llm.verbatim_runs import unit_shingles
from sqlassay.llm.words import Words
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts.

    A block holds about ``block_size`` texts or ``block_chars`` characters. A tile is a pair of blocks to compare.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_size: int = 512
    block_chars: int = 1_000_000

    def __post_init__(self) -> None:
        require(0.2 <= self.threshold <= 1, "The threshold must lie between 0.2 and 1.")
        require(
            min(self.shingle_words, self.block_size, self.block_chars) > 0,
            "Sizes must be positive.",
        )


def verify_candidate_clusters(
    members: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of ``doc_id``, a representative in its connected component (``leader``) and a count of ``links``.

    Each match is counted once across a document's rows. ``members`` has ``doc_id``, ``family``, ``text``, ``n_chars``
    and ``copies``, the number of identical documents the row represents. ``buckets`` has the ``path`` of every leaf
    bucket that contains a ``doc_id``.
    """
    members = _assign_blocks(materialize_to_parquet(members), similarity, "family")
    single_block = members.filter(F.col("blocks") == 1).withColumn(
        "other", F.col("block")
    )
    multi_block = materialize_to_parquet(members.filter(F.col("blocks") > 1))
    if multi_block.isEmpty():
        return _verify_pairs(single_block, similarity)

    reblocked = materialize_to_parquet(
        _assign_blocks(
            materialize_to_parquet(_with_core_flag(multi_block, similarity)),
            similarity,
            "family",
            "core",
        )
    )
    reblocked = reblocked.withColumn(
        "block", 2 * F.col("block") + F.col("core").cast("int")
    )
    core = reblocked.filter("core")
    core_totals = core.groupBy("family").agg(
        F.min("doc_id").alias("leader"), F.sum("copies").alias("total")
    )
    core_matches = salted_lookup_join(core, core_totals, ["family"]).select(
        "doc_id", "leader", F.col("total") - F.col("copies")
    )

    tiled = (
        multi_block.drop("block")
        .join(find_block_pairs(reblocked, buckets), "doc_id")
        .withColumn("other", F.explode("others"))
    )
    return _verify_pairs(
        single_block.unionByName(tiled.drop("others")), similarity
    ).union(core_matches)


def _assign_blocks(
    members: DataFrame, similarity: SimilarityConfig, *group: str
) -> DataFrame:
    """Add each member's group ``size``, the number of ``blocks`` the group needs, and its hash-assigned ``block``."""
    num_blocks = F.greatest(
        F.count("*") / similarity.block_size, F.sum("n_chars") / similarity.block_chars
    )
    group_sizes = materialize_to_parquet(
        members.groupBy(*group).agg(
            F.count("*").alias("size"), F.ceil(num_blocks).alias("blocks")
        )
    )
    return salted_lookup_join(members, group_sizes, group, "inner").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    )


def _with_core_flag(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Flag as ``core`` the members close enough to their cluster's consensus that any two must match.

    Two members share every consensus shingle that neither is missing, and differ at most by their missing and extra
    shingles. This gives a lower bound on their similarity.
    """

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        shingles, counts = unit_shingles(
            Words(chunk["text"].to_pylist()), similarity.shingle_words
        )
        return *chunk.drop_columns("text").columns, lists(
            sizes_to_offsets(counts), shingles.view(np.int64)
        )

    schema = "doc_id long, family long, copies long, n_chars long, size long, shingles array<long>"
    shingle_sets = map_texts(
        members.select("doc_id", "family", "copies", "n_chars", "size", "text"),
        compute_shingles,
        schema,
    )
    shingle_sets = shingle_sets.withColumn("shingles", F.array_distinct("shingles"))
    shingle_counts = (
        shingle_sets.withColumn("shingle", F.explode("shingles"))
        .groupBy("family", "size", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.filter(2 * F.col("count") > F.col("size"))
    consensus = materialize_to_parquet(
        majority_shingles.groupBy("family").agg(
            F.collect_list("shingle").alias("consensus")
        )
    )

    num_missing = F.size(F.array_except("consensus", "shingles"))
    num_extra = F.size(F.array_except("shingles", "consensus"))
    tolerance = (1 - similarity.threshold) * F.size("consensus") / 2 - 1e-9
    is_core = F.isnotnull("consensus") & (
        num_missing + similarity.threshold * num_extra < tolerance
    )
    with_consensus = salted_lookup_join(
        shingle_sets, consensus, ["family"], probe=members
    )
    return with_consensus.select(
        "doc_id", "family", "copies", "n_chars", is_core.alias("core")
    )


def find_block_pairs(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each member's ``block`` and the blocks of its cluster that it shares a bucket with (``others``).

    Core members are already known to match each other, so core-to-core pairs are skipped.
    """
    bucket_members = materialize_to_parquet(
        buckets.join(members.select("doc_id", "family", "core", "block"), "doc_id")
    )
    partner_core_flag = F.explode(
        F.when(F.col("core"), F.lit([False])).otherwise(F.lit([False, True]))
    )
    join_keys = ["path", "family", "core"]
    bucket_blocks = materialize_to_parquet(
        bucket_members.withColumn("core", partner_core_flag)
        .groupBy(*join_keys)
        .agg(F.collect_set("block").alias("met"))
    )
    other_blocks = F.array_distinct(F.flatten(F.collect_list("met"))).alias("others")
    return (
        salted_lookup_join(bucket_members, bucket_blocks, join_keys, "inner")
        .groupBy("doc_id", "block")
        .agg(other_blocks)
    )


def _verify_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tile_id = F.xxhash64(
        "family", F.least("block", "other"), F.greatest("block", "other")
    ).alias("tile")
    tiles = members.select(
        tile_id,
        F.signum(F.col("block") - F.col("other")).alias("side"),
        "doc_id",
        "copies",
        "text",
    )
    verify = functools.partial(_verify_tiles, similarity=similarity)
    return map_groups(tiles, "tile", verify, "doc_id long, leader long, links long")


def _verify_tiles(tiles: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Return the ID, representative and match count of each document that has a match within a tile.

    A tile compares a block with itself (side 0) or with another block (sides -1 and 1), so each pair is checked once.
    """
    tiles = tiles.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    sides = tiles["side"].to_numpy()
    copies = tiles["copies"].to_numpy()
    roots = np.arange(len(tiles))
    match_counts = np.zeros(len(tiles), np.int64)
    for start, end in itertools.pairwise(run_bounds(tiles["tile"].to_numpy()).tolist()):
        side = sides[start:end]
        is_match = (
            _jaccard(tiles["text"][start:end].to_pylist(), similarity.shingle_words)
            >= similarity.threshold
        )
        is_match &= side[:, None] == -side
        np.fill_diagonal(is_match, False)
        match_counts[start:end] = is_match @ copies[start:end]
        roots[start:end] = start + union_sets(
            np.arange(end - start), *np.nonzero(is_match)
        )
    matched_rows = np.flatnonzero(match_counts)
    return (
        tiles["doc_id"].take(matched_rows),
        tiles["doc_id"].take(roots[matched_rows]),
        match_counts[matched_rows],
    )


def _jaccard(texts: list[str], shingle_words: int) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix. Off-diagonal entries are exact."""
    intersections, sizes = overlaps(*unit_shingles(Words(texts), shingle_words))
    return intersections / (sizes[:, None] + sizes - intersections)
