"""Tests for the large-scale and skew-handling operators, with thresholds lowered to force their large-data paths."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlassay.operators import graph, ordering, partitioning
from sqlassay.operators.score_reports import compute_schema_distances
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.workspace import new_scratch_path, get_shared_dir
from tests.helpers import assert_same_rows, table


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1] * 300 + [None] * 100 + [9] * 100 + [2, 3]
    facts_df = create_small_df(spark, zip(keys, itertools.count()), "key int, id int")
    lookup_df = create_small_df(
        spark,
        [(1, "hot"), (2, "cold"), (None, "null"), (4, "unused")],
        "key int, label string",
    )
    assert_same_rows(
        partitioning.salted_lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_identical_hot_key_rows(spark, as_if_large):
    facts_df = spark.range(20_000, numPartitions=32).select(
        ((F.col("id") % 2) * F.col("id")).alias("key")
    )
    lookup_df = spark.range(20_000).select(F.col("id").alias("key")).hint("merge")
    joined_df = partitioning.salted_lookup_join(
        facts_df.hint("merge"), lookup_df, ["key"]
    ).withColumn("task", F.spark_partition_id())
    hot_rows_per_task = Counter(row.task for row in joined_df.collect() if row.key == 0)
    assert (
        hot_rows_per_task.total() == 10_000 and max(hot_rows_per_task.values()) < 4000
    )


@pytest.mark.parametrize(
    "ids", [range(500), range(-(2**63), 2**63, 2**55), [*range(300), 2**40, 2**62], [7]]
)
def test_running_aggregates_by_id_match_window_functions(spark, ids):
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice(["hot", "hot", "cold", None]), rng.choice([None, 1, 5, -2]))
        for row_id in ids
    ]
    df = create_small_df(
        spark, rows, "id bigint, kind string, total bigint"
    ).withColumn("least", F.col("total"))
    window = Window.partitionBy("kind").orderBy("id")
    expected_df = df.withColumns(
        {"total": F.sum("total").over(window), "least": F.min("least").over(window)}
    )
    assert_same_rows(
        ordering.with_running_aggregates_by_id(
            df, {"total": F.sum, "least": F.min}, "id", ["kind"]
        ),
        expected_df.collect(),
    )


def test_global_row_number_follows_sort_order_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).withColumn(
        "name", F.md5(F.col("id").cast("string"))
    )
    numbered_df, row_count = ordering.with_global_row_number(df, F.desc("name"))
    actual = numbered_df.collect()
    assert row_count == 5000 and numbered_df.rdd.getNumPartitions() > 1
    assert [row.position for row in actual] == list(range(1, 5001))
    assert [row.name for row in actual] == sorted(
        (row.name for row in actual), reverse=True
    )


def test_range_running_total_matches_window_with_ties_and_special_floats(spark):
    rng = random.Random(5)
    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        *(rng.random() for _ in range(300)),
    ]
    rows = [
        (i, rng.choice([1, 1, 2, None]), rng.choice(amounts[: rng.choice([6, 306])]))
        for i in range(900)
    ]
    df = create_small_df(spark, rows, "id int, kind int, amount double")
    ranked_df = ordering.with_range_running_total(
        df, F.count("*"), "amount", F.desc, ["kind"]
    )
    expected_df = df.select(
        "id", F.count("*").over(Window.partitionBy("kind").orderBy(F.desc("amount")))
    )
    assert_same_rows(ranked_df.select("id", "running_total"), expected_df.collect())


@pytest.mark.parametrize("paths_per_task", [0, 300, 10**6])
def test_hop_distances_match_breadth_first_search(spark, monkeypatch, paths_per_task):
    monkeypatch.setattr(graph, "MAX_PATHS_PER_TASK", paths_per_task)
    rng = random.Random(11)
    chain_edges = list(itertools.pairwise(range(400)))
    shortcut_and_cycle_edges = [(50, 300), (120, 1000), (1000, 1001), (1001, 120)]
    unreachable_edges = list(itertools.pairwise([*range(2000, 2010), 2000]))
    hub_edges = [(399, leaf) for leaf in range(3000, 3200)]
    random_edges = {tuple(sorted(rng.sample(range(3150, 3260), 2))) for _ in range(90)}
    edges = [
        *chain_edges,
        *shortcut_and_cycle_edges,
        *unreachable_edges,
        *hub_edges,
        *random_edges,
    ]

    expected, frontier = {}, {0, 200, 9999}
    for hops in itertools.takewhile(lambda _: frontier, itertools.count()):
        expected |= dict.fromkeys(frontier, hops)
        frontier = {
            node for edge in edges if frontier & set(edge) for node in edge
        } - set(expected)
    sources_df = create_small_df(spark, [(0,), (200,), (9999,)], "node int")
    assert_same_rows(
        graph.compute_hop_distances(
            sources_df, create_small_df(spark, edges, "a int, b int")
        ),
        expected.items(),
    )


@pytest.mark.parametrize("length", [0, 1, 20])
def test_hop_distances_converge_on_short_chain_using_only_joins(
    spark, monkeypatch, length
):
    def return_empty_distances(paths):
        return (
            paths.select(["node", "offer"]).rename_columns(["node", "hops"]).slice(0, 0)
        )

    monkeypatch.setattr(graph, "_follow_to_the_end", return_empty_distances)
    edges_df = create_small_df(
        spark, list(itertools.pairwise(range(length + 1))), "a int, b int"
    )
    distances_df = graph.compute_hop_distances(
        create_small_df(spark, [(0,)], "node int"), edges_df
    )
    assert_same_rows(distances_df, [(node, node) for node in range(length + 1)])


@pytest.mark.parametrize(
    ("width", "stride", "paths_per_task"), [(4, 2, 0), (3, 1, graph.MAX_PATHS_PER_TASK)]
)
def test_long_chain_of_overlapping_schemas_needs_few_spark_jobs(
    spark, monkeypatch, width, stride, paths_per_task
):
    monkeypatch.setattr(graph, "MAX_PATHS_PER_TASK", paths_per_task)
    schemas = [
        "; ".join(f"t{i * stride + offset}(a)" for offset in range(width))
        for i in range(500)
    ]
    records = [
        (i, None, "test" if i else "train", None, None, schema, None)
        for i, schema in enumerate(schemas)
    ]
    sc = spark.sparkContext
    job_group = f"chain-{width}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        actual = compute_schema_distances(
            table(spark, "instruction_records", records)
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.distance for row in actual) == [
        math.ceil(i / ((width - 1) // stride)) for i in range(500)
    ]
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) < 100


def test_sliding_window_schema_chain_needs_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    calls = []
    for name in ("_nodes_to_take", "_with_offers"):
        step = getattr(graph, name)
        monkeypatch.setattr(
            graph, name, lambda *args, step=step: calls.append(step) or step(*args)
        )
    monkeypatch.setattr(graph, "MAX_PATHS_PER_TASK", 0)
    schemas = [
        "; ".join(f"t{i + offset}(a)" for offset in range(3)) for i in range(500)
    ]
    records = [
        (i, None, "test" if i else "train", None, None, schema, None)
        for i, schema in enumerate(schemas)
    ]
    actual = compute_schema_distances(
        table(spark, "instruction_records", records)
    ).collect()
    assert sorted(row.distance for row in actual) == [
        math.ceil(i / 2) for i in range(500)
    ]
    assert len(calls) < 40


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
