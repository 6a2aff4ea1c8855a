"""Connected components by iterative graph contraction, with each level materialized to shared storage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.operators.task_code import register_pickle_by_value
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

# Once the contracted graph has at most this many edges, a single task computes its components.
MAX_LAST_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``: the smallest node id connected to it.

    Each iteration assigns every node to the lowest-ranked node among itself and its neighbours, and the edges between
    those groups form the next, smaller graph. The ranking alternates between id order, which contracts a star around
    its smallest node in one step, and a new random order, which halves a chain. Nodes with only self-loops are excluded.
    """
    levels: list[DataFrame] = []
    edges, edge_count = _deduplicate_edges(edges)
    while not levels or edge_count > MAX_LAST_EDGES:
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("near")
        )
        sort_key = (
            F.xxhash64("near", F.lit(len(levels))) if len(levels) % 2 else F.col("near")
        )
        levels.append(
            materialize_to_parquet(
                neighbours.groupBy("node").agg(
                    F.min_by("near", sort_key).alias("group")
                )
            )
        )
        for endpoint_col in ("a", "b"):
            joined_df = salted_lookup_join(
                edges,
                levels[-1].toDF(endpoint_col, "group"),
                [endpoint_col],
                "inner",
                probe=endpoints,
            )
            edges = joined_df.drop(endpoint_col).withColumnRenamed(
                "group", endpoint_col
            )
        edges, edge_count = _deduplicate_edges(edges)

    # A component is keyed by the level at which it contracted to a single group, and that group's id.
    register_pickle_by_value()
    roots = (
        edges.groupBy()
        .applyInArrow(_local_components, "node long, group long")
        .withColumn("level", F.lit(len(levels)))
    )
    for level, groups in reversed(list(enumerate(levels))):
        roots = salted_lookup_join(
            groups, roots.toDF("group", "root", "level"), ["group"]
        ).select(
            "node",
            F.coalesce("root", "group").alias("group"),
            F.coalesce("level", F.lit(level)).alias("level"),
        )
    roots = materialize_to_parquet(roots)
    component_ids = roots.groupBy("level", "group").agg(
        F.min("node").alias("component")
    )
    return salted_lookup_join(roots, component_ids, ["level", "group"], "inner").select(
        "node", "component"
    )


def union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` with in-memory union-find; each element points to its set's minimum."""
    while (is_unmerged := parents[a] != parents[b]).any():
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "group": nodes[
                union_sets(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
            ],
        }
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_and_count(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct()
    )
