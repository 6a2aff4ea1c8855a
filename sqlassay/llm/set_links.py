"""Link similar sets within candidate families by exact Jaccard similarity, without materializing candidate pairs.

Two sets of sizes ``n1`` and ``n2`` whose symmetric difference has ``d`` items are ``p`` percent similar if
``(100 - p) * (n1 + n2) >= (100 + p) * d``. That difference is unchanged if both sets are replaced by their diffs
against any third set. Each set therefore gets a *slack* of ``(100 - p) * size - (100 + p) * diff_size``, and two sets
are linked if their slacks, plus ``2 * (100 + p)`` for each item their diffs share, sum to at least 0.

A small family forms a single tile, in which sets are compared directly. In a large family, each set is encoded as its
diff against the family's consensus set, which is small. The hub is the set with the highest slack; the core, the sets
linked to the hub by slack alone, needs no comparison. Sets with too many unique items cannot have a link and are
pruned. Each remaining set is compared only against the blocks it shares a bucket with.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import sizes_to_offsets, overlaps, runs
from sqlassay.llm.components import union_sets
from sqlassay.llm.families import find_block_pairs
from sqlassay.llm.tasks import Columns, flatten_list_column, map_groups
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class LinkRule:
    """Jaccard similarity threshold (``percent``) and target block size (``block_size`` sets, ``block_items`` items)."""

    percent: int = 80
    block_size: int = 512
    block_items: int = 500_000

    def __post_init__(self) -> None:
        require(
            self.percent in range(1, 101),
            "The similarity must be a whole percentage from 1 to 100.",
        )
        require(min(self.block_size, self.block_items) > 0, "Sizes must be positive.")

    def slack(self) -> Column:
        return (100 - self.percent) * F.col("size") - (100 + self.percent) * F.size(
            "items"
        ).cast("long")

    def bonus(self) -> int:
        return 2 * (100 + self.percent)

    def blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of sets needs."""
        return F.ceil(
            F.greatest(
                F.count("*") / self.block_size, F.sum("weight") / self.block_items
            )
        ).alias("blocks")


def verify_links(
    sets_df: DataFrame, buckets_df: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the links between sets sharing a bucket or tile.

    ``sets_df`` has ``doc_id``, ``family`` and distinct ``items``. ``buckets_df`` has each set's bucket ``path``.
    """
    sets_df = materialize_to_parquet(
        sets_df.withColumns(
            dict.fromkeys(["size", "weight"], F.size("items").cast("long"))
        )
    )
    family_sizes_df = sets_df.groupBy("family").agg(
        F.count("*").alias("members"), rule.blocks()
    )
    large_families_df = materialize_to_parquet(
        family_sizes_df.filter(F.col("blocks") > 1).drop("blocks")
    )
    small_family_sets_df = salted_lookup_join(
        sets_df, large_families_df, ["family"], "anti"
    ).withColumn("slack", rule.slack())
    tiles = _assign_tiles(small_family_sets_df, F.lit(0), F.lit(0))
    if large_families_df.isEmpty():
        return _compare_tiles(tiles, rule)

    members_df = _diff_against_consensus(
        materialize_to_parquet(
            salted_lookup_join(sets_df, large_families_df, ["family"], "inner")
        ),
        rule,
    )
    group_keys = ["family", "core"]
    block_id = 2 * F.pmod(F.xxhash64("doc_id"), "blocks") + F.col("core").cast("int")
    block_counts_df = salted_lookup_join(
        members_df.select("doc_id", *group_keys),
        materialize_to_parquet(members_df.groupBy(group_keys).agg(rule.blocks())),
        group_keys,
    )
    candidates_df = members_df.join(
        find_block_pairs(block_counts_df.withColumn("block", block_id), buckets_df),
        "doc_id",
    )
    tiles = tiles.union(
        _assign_tiles(
            candidates_df.withColumn("other", F.explode("others")),
            F.col("block"),
            F.col("other"),
        )
    )
    return _compare_tiles(tiles, rule).union(
        members_df.filter("core").select("doc_id", "hub")
    )


def _diff_against_consensus(sets_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Return linkable sets with ``items`` replaced by their consensus diff, plus ``slack``, ``hub`` and ``core``."""
    grouped_items = sets_df.withColumn("item", F.explode("items")).groupBy(
        "family", "members", "item"
    )
    item_counts_df = materialize_to_parquet(
        grouped_items.agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
    )
    majority_items_df = item_counts_df.filter(2 * F.col("holders") > F.col("members"))
    # Each item occurs in more than half of the sets, so the consensus is less than twice the average set size.
    consensus_df = materialize_to_parquet(
        majority_items_df.groupBy("family").agg(
            F.collect_list("item").alias("consensus")
        )
    )
    unique_counts_df = (
        item_counts_df.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )

    symmetric_diff = F.concat(
        F.array_except("items", "consensus"), F.array_except("consensus", "items")
    )
    diffs_df = salted_lookup_join(sets_df, consensus_df, ["family"]).withColumn(
        "items", F.coalesce(symmetric_diff, "items")
    )
    diffs_df = materialize_to_parquet(
        diffs_df.drop("consensus").withColumns(
            {"slack": rule.slack(), "weight": F.size("items")}
        )
    )
    hub = F.max_by("doc_id", F.struct("slack", "doc_id")).alias("hub")
    hubs_df = materialize_to_parquet(
        diffs_df.groupBy("family").agg(hub, F.max("slack").alias("most"))
    )

    members_df = (
        salted_lookup_join(diffs_df, hubs_df, ["family"])
        .join(unique_counts_df, "doc_id", "left")
        .fillna({"own": 0})
    )
    margin = F.col("slack") + F.col("most")
    can_reach_threshold = margin + rule.bonus() * (F.col("weight") - F.col("own")) >= 0
    has_enough_shared_items = 100 * (
        F.col("size") - F.col("own")
    ) >= rule.percent * F.col("size")
    return materialize_to_parquet(
        members_df.filter(can_reach_threshold & has_enough_shared_items).withColumn(
            "core", margin >= 0
        )
    )


def _assign_tiles(
    members_df: DataFrame, block_id: Column, other_block_id: Column
) -> DataFrame:
    """Assign each row to a tile, which compares a block with itself (side 0) or with another block (sides -1 and 1)."""
    tile_id = F.xxhash64(
        "family",
        F.least(block_id, other_block_id),
        F.greatest(block_id, other_block_id),
    )
    return members_df.select(
        tile_id.alias("tile"),
        F.signum(block_id - other_block_id).alias("side"),
        "doc_id",
        "slack",
        "items",
    )


def _compare_tiles(tiles: DataFrame, rule: LinkRule) -> DataFrame:
    return map_groups(
        tiles,
        "tile",
        functools.partial(_spanning_forest_edges, bonus=rule.bonus()),
        "a long, b long",
    )


def _spanning_forest_edges(tiles: pa.RecordBatch, bonus: int) -> Columns:
    tiles = tiles.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    items, item_counts = flatten_list_column(tiles["items"])
    items = items.to_numpy()
    offsets = sizes_to_offsets(item_counts)
    sides = tiles["side"].to_numpy()
    slacks = tiles["slack"].to_numpy()
    roots = np.arange(len(tiles))
    for tile in runs(tiles["tile"].to_numpy()):
        intersection_sizes, _ = overlaps(
            items[offsets[tile.start] : offsets[tile.stop]], item_counts[tile]
        )
        is_linked = (
            slacks[tile, None] + slacks[tile] + bonus * intersection_sizes >= 0
        ) & (sides[tile, None] == -sides[tile])
        roots[tile] = tile.start + union_sets(
            np.arange(len(intersection_sizes)), *np.nonzero(is_linked)
        )
    non_roots = np.flatnonzero(roots != np.arange(len(tiles)))
    return tiles["doc_id"].take(non_roots), tiles["doc_id"].take(roots[non_roots])
