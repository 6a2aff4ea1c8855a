"""Multi-source shortest hop counts for graphs with long chains and high-degree nodes.

Breadth-first search would need one Spark job per hop. Instead, unbranched chains are first compressed by pointer
jumping, which doubles the distance covered with each join. Branched regions are then contracted: each round removes an
independent set of low-degree nodes and replaces their paths with shortcuts. The remaining graph is dense. The search
over it takes one iteration per junction and prunes paths that can no longer be shortest. After at least one iteration,
once the remaining paths fit in a single task, that task finishes the search with Dijkstra's algorithm.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, as_column
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.operators.task_code import register_pickle_by_value
from sqlassay.sources.workspace import (
    new_scratch_path,
    materialize_to_parquet,
    materialize_and_count,
)

MAX_PATHS_PER_TASK = 200_000

# A node is contracted only if that adds at most _MAX_SHORTCUTS paths. Contraction continues while each round removes
# at least _MIN_CONTRACTED_SHARE of all paths.
_MAX_SHORTCUTS = 64
_MIN_CONTRACTED_SHARE = 0.02


def compute_hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``hops`` for every node reachable from the distinct ``sources(node)``, with no depth limit.

    ``edges`` has two columns and contains each undirected edge once.
    """
    forward_edges = edges.toDF("node", "end")
    arcs = salted_lookup_join(
        forward_edges.union(forward_edges.select("end", "node")),
        sources,
        ["node"],
        "left_anti",
    )
    paths, removed_by_round = _contract_graph(
        *_compress_chains(materialize_to_parquet(arcs))
    )
    hops = _find_shortest_distances(sources, paths)
    for removed_paths in reversed(removed_by_round):
        hops = materialize_to_parquet(hops)
        paths_with_hops = salted_lookup_join(
            removed_paths, hops.toDF("end", "hops"), ["end"], "inner"
        )
        hops = hops.union(
            paths_with_hops.groupBy("node").agg(F.min(F.col("hops") + F.col("length")))
        )
    return hops


def _contract_graph(
    paths: DataFrame, path_count: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the contracted paths and the paths removed in each round. Distances between remaining nodes are preserved."""
    removed_by_round: list[DataFrame] = []
    while path_count > MAX_PATHS_PER_TASK:
        selected_nodes = materialize_to_parquet(
            _nodes_to_take(paths, len(removed_by_round))
        )
        removed_paths, removed_count = materialize_and_count(
            salted_lookup_join(paths, selected_nodes, ["node"], "semi")
        )
        if removed_count < _MIN_CONTRACTED_SHARE * path_count:
            break
        successors = removed_paths.select(
            F.col("node").alias("end"), F.struct("end", "length").alias("sequel")
        )
        joined_paths = salted_lookup_join(
            salted_lookup_join(paths, selected_nodes, ["node"], "anti"),
            successors,
            ["end"],
            probe=paths,
        )
        rerouted_paths = joined_paths.withColumn(
            "end", F.coalesce("sequel.end", "end")
        ).filter(F.col("node") != F.col("end"))
        min_length = F.min(
            F.col("length") + F.coalesce("sequel.length", F.lit(0))
        ).alias("length")
        paths, path_count = materialize_and_count(
            rerouted_paths.groupBy("node", "end").agg(min_length)
        )
        removed_by_round.append(removed_paths)
    return paths, removed_by_round


def _nodes_to_take(paths: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes to contract.

    A candidate is selected if it precedes all neighbouring candidates in a random order. Source nodes have no outgoing
    paths and are never selected.
    """
    endpoints_by_node = paths.select(
        F.posexplode(F.array("node", "end")).alias("side", "node")
    ).groupBy("node")
    degrees = endpoints_by_node.agg(
        F.count_if(F.col("side") == 0).alias("own"), F.sum("side").alias("ending")
    )
    is_candidate = (F.col("own") > 0) & (
        F.col("ending") <= _MAX_SHORTCUTS / F.greatest("own", F.lit(1))
    )
    rank = F.struct(F.col("ending") > 0, F.xxhash64("node", F.lit(seed)), "node")
    candidates = materialize_to_parquet(
        degrees.filter(is_candidate).select("node", rank.alias("rank"))
    )
    conflicts = salted_lookup_join(paths, candidates, ["node"], "inner")
    conflicts = salted_lookup_join(
        conflicts, candidates.toDF("end", "rival"), ["end"], "inner", probe=paths
    )
    excluded_nodes = conflicts.select(
        F.when(F.col("rank") > F.col("rival"), F.col("node"))
        .otherwise(F.col("end"))
        .alias("node")
    )
    return candidates.select("node").join(excluded_nodes.distinct(), "node", "anti")


def _find_shortest_distances(sources: DataFrame, paths: DataFrame) -> DataFrame:
    spark = paths.sparkSession
    paths = paths.withColumn("best", F.lit(None).cast("long"))
    source_hops = frontier = sources.select("node", F.lit(0).cast("long").alias("hops"))
    scratch_dir = new_scratch_path(spark, "hops")
    reader = spark.read.schema(source_hops.schema)
    iteration = 0
    while True:
        candidate_hops = _with_offers(paths, frontier).filter(F.isnotnull("offer"))
        frontier_stats = Observation()
        iteration = iteration + 1
        improved_hops = candidate_hops.groupBy("node").agg(F.min("offer").alias("hops"))
        improved_hops.observe(
            frontier_stats, F.min("hops").alias("hops")
        ).write.parquet(f"{scratch_dir}/{iteration}")
        frontier = reader.parquet(f"{scratch_dir}/{iteration}")

        # All later candidate distances derive from this frontier, so prune paths that its minimum distance can't improve.
        updated_paths = (
            salted_lookup_join(paths, frontier, ["node"])
            .withColumn("best", F.coalesce("hops", "best"))
            .drop("hops")
        )
        paths, remaining_count = materialize_and_count(
            updated_paths.filter(_is_shorter_path(F.lit(frontier_stats.get["hops"])))
        )
        if remaining_count <= MAX_PATHS_PER_TASK:
            break

    register_pickle_by_value()
    remaining_hops = (
        _with_offers(paths, frontier)
        .groupBy()
        .applyInArrow(_follow_to_the_end, source_hops.schema)
    )
    all_hops = source_hops.union(remaining_hops).union(
        reader.parquet(*[f"{scratch_dir}/*"][:iteration])
    )
    return all_hops.groupBy("node").agg(F.min("hops").alias("hops"))


def _is_shorter_path(hops: Column) -> Column:
    """Return whether a path whose end is at distance ``hops`` improves on its node's best known distance."""
    return hops.isNotNull() & F.coalesce(
        hops + F.col("length") < F.col("best"), F.lit(True)
    )


def _with_offers(paths: DataFrame, frontier: DataFrame) -> DataFrame:
    paths_with_hops = salted_lookup_join(paths, frontier.toDF("end", "hops"), ["end"])
    candidate_distance = F.when(
        _is_shorter_path(F.col("hops")), F.col("hops") + F.col("length")
    )
    return paths_with_hops.select(
        "node", "end", "length", candidate_distance.alias("offer")
    )


def _follow_to_the_end(paths: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on at most ``MAX_PATHS_PER_TASK`` paths, seeded with the distances in ``offer``."""
    adjacency, queue, hops = defaultdict(list), [], {}
    for node, end, length, distance in zip(*paths.to_pydict().values()):
        adjacency[end].append((node, length))
        if distance is not None:
            heapq.heappush(queue, (distance, node))
    while queue:
        distance, end = heapq.heappop(queue)
        hops.setdefault(end, distance)
        for node, length in adjacency.pop(end, ()):
            heapq.heappush(queue, (distance + length, node))
    return pa.table(
        {
            "node": pa.array(hops, paths["node"].type),
            "hops": pa.array(hops.values(), pa.int64()),
        }
    )


def _compress_chains(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Extend each arc through degree-2 nodes until ``end`` is a source, junction or leaf; return the paths and count."""
    neighbours = arcs.groupBy("node").agg(
        F.count("*").alias("arcs"), F.min("end").alias("a"), F.max("end").alias("b")
    )
    chain_nodes = neighbours.filter(F.col("arcs") == 2).select(
        F.col("node").alias("end"), "a", "b"
    )
    next_node = F.when(F.col("a") == F.col("node"), F.col("b")).otherwise(F.col("a"))
    paths = salted_lookup_join(arcs, chain_nodes, ["end"]).select(
        _arc_struct("node", "end").alias("arc"),
        "end",
        F.lit(1).cast("long").alias("length"),
        F.when(next_node.isNotNull(), _arc_struct("end", next_node)).alias("onward"),
    )
    # Paths on a cycle never terminate. Once a jump completes no more paths, only cycles remain open.
    prev_open_count = None
    while True:
        paths, (path_count, open_count) = materialize_and_count(
            paths, F.array(F.count("*"), F.count("onward"))
        )
        if open_count in (0, prev_open_count):
            return (
                paths.filter(F.isnull("onward")).select("arc.node", "end", "length"),
                path_count - open_count,
            )
        paths = _pointer_jump(paths)
        prev_open_count = open_count


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each open path with the path that starts at its ``onward`` arc.

    No two open paths share that arc, and a completed path joins to itself, so the join key is not skewed.
    """
    successors = paths.select(
        F.col("arc").alias("next"), F.struct("end", "length", "onward").alias("sequel")
    )
    prefix_length = F.when(F.isnotnull("onward"), F.col("length")).otherwise(0)
    return (
        paths.withColumn("next", F.coalesce("onward", "arc"))
        .join(successors, "next")
        .select(
            "arc",
            "sequel.end",
            (prefix_length + F.col("sequel.length")).alias("length"),
            "sequel.onward",
        )
    )


def _arc_struct(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.struct(as_column(start).alias("node"), as_column(end).alias("end"))
