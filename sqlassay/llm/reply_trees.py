"""Convert reply trees to conversations: enumerate root-to-leaf paths with self-joins and select the best branches.

Each self-join doubles the distance from a message to its known ancestor (pointer jumping), so a depth of ``d`` takes
``log2(d)`` joins. Only ids and scores are joined, and no row stores a full path, so deep threads and messages with many
replies do not cause skew. The ancestor tables are then applied in reverse to expand the selected leaves into paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.documents import materialise_ids
from sqlassay.operators.ordering import top_per_group, with_global_row_number
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

# Trees with up to this many messages may be shuffled to a single task without pruning unselected branches first.
MAX_UNPRUNED_MESSAGES = 1000

_MESSAGE_KEY = ["conv_id", "message_id"]


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert flat logs (``conv_id``, integer ``turn``, ``role``, ``text``) to messages, each replying to the previous.

    Rows are ordered by turn, role and text, with nulls last. Duplicate rows become separate messages. Turns are used as
    message ids, so only conversations with missing, duplicate or null turns are shuffled for renumbering. Rows with a
    null ``conv_id`` are kept but belong to no path. Texts are not truncated, and empty input returns no rows.
    """
    rows_df = turns_df.select("conv_id", "turn", "role", "text")
    row_count = F.count("*")
    is_regular = (F.count_distinct("turn") == row_count) & F.try_subtract(
        F.max("turn"), F.min("turn")
    ).eqNullSafe(row_count - 1)
    irregular_df, regular_df = _split_by_conversation(
        rows_df,
        rows_df.groupBy("conv_id")
        .agg(is_regular.alias("regular"))
        .filter("NOT regular"),
    )

    # Use the partition id as a tiebreaker so that heavily duplicated rows are spread across range partitions.
    irregular_df = irregular_df.withColumn("partition", F.spark_partition_id())
    renumbered_df, _ = with_global_row_number(
        irregular_df, *map(F.asc_nulls_last, irregular_df.columns), name="message_id"
    )
    messages_df = regular_df.withColumn(
        "message_id", F.col("turn").cast("long")
    ).unionByName(renumbered_df.drop("partition"))
    parent_id = F.try_subtract("message_id", F.lit(1)).alias("parent_id")
    return messages_df.select(
        *_MESSAGE_KEY, parent_id, "role", "text", F.lit(0.0).alias("score")
    )


def select_best_paths(messages_df: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` paths of each tree.

    ``messages_df`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has
    ``conv_id``, ``branch``, ``position``, ``role`` and ``text``. Paths are ranked from 1 by descending mean score, then
    descending length, then leaf id. The root has position 1.

    Null and NaN scores are treated as 0. A message with a null or missing parent is a root. Messages with a null in
    either id, or whose ancestors form a cycle, are excluded. Rows with the same ids are deduplicated by keeping the
    maximum by score, parent, text and role. Empty input returns no rows.
    """
    links_df, texts_df = _split_links_and_texts(messages_df)
    return (
        _best_path_positions(links_df, branches)
        .join(texts_df, _MESSAGE_KEY)
        .select("conv_id", "branch", "position", "said.*")
    )


def select_best_paths_by_tree(messages_df: DataFrame, branches: int = 1) -> DataFrame:
    """Return ``select_best_paths`` rows partitioned by ``conv_id``, so aggregating each path needs no extra shuffle.

    Texts in small trees are shuffled once. Large trees are first pruned to their selected paths across many tasks.
    """
    links_df, texts_df = _split_links_and_texts(messages_df)
    positions_df = materialize_to_parquet(_best_path_positions(links_df, branches))
    large_trees_df, small_trees_df = _split_by_conversation(
        texts_df,
        links_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > MAX_UNPRUNED_MESSAGES),
    )
    texts_df = small_trees_df.unionByName(
        large_trees_df.join(positions_df, _MESSAGE_KEY, "semi")
    )
    # A join would repartition by both key columns; a window can reuse the partitioning by conv_id.
    combined_df = texts_df.unionByName(
        positions_df, allowMissingColumns=True
    ).repartition("conv_id")
    filled_df = combined_df.withColumn(
        "said",
        F.first("said", ignorenulls=True).over(Window.partitionBy(*_MESSAGE_KEY)),
    )
    return filled_df.filter(F.col("branch").isNotNull()).select(
        "conv_id", "branch", "position", "said.*"
    )


def _split_by_conversation(
    df: DataFrame, conversations_df: DataFrame
) -> list[DataFrame]:
    """Split ``df`` into rows matching ``conversations_df`` and the rest.

    A hash collision can only add an extra conversation to the matching side.
    """
    id_hashes_df = materialise_ids(
        conversations_df.select(F.xxhash64("conv_id").alias("listed"))
    )
    return [
        df.join(id_hashes_df, F.xxhash64("conv_id") == F.col("listed"), how)
        for how in ("semi", "anti")
    ]


def _split_links_and_texts(messages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two tables with one row per message: ``parent_id`` and ``score``, and a ``said`` struct (role, text)."""
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    messages_df = messages_df.dropna(subset=_MESSAGE_KEY).select(
        *_MESSAGE_KEY, score.alias("score"), "parent_id", "text", "role"
    )
    links_df, max_copies = materialize_and_count(
        _deduplicate_messages(messages_df.drop("text", "role")), F.max("copies")
    )
    texts_df = messages_df if max_copies == 1 else _deduplicate_messages(messages_df)
    return links_df, texts_df.select(
        *_MESSAGE_KEY, F.struct("role", "text").alias("said")
    )


def _best_path_positions(links_df: DataFrame, branches: int) -> DataFrame:
    """Return the ``branch`` and ``position`` of every message on a selected path."""
    require(branches > 0, "branches must be positive.")
    ancestor_dfs, resolved_df = _build_ancestor_tables(links_df)
    parents_df = links_df.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    order_by = [
        F.desc(F.col("total") / F.col("length")),
        F.desc("length"),
        "message_id",
    ]
    best_leaves_df = top_per_group(
        resolved_df.join(parents_df, _MESSAGE_KEY, "anti"),
        branches,
        ["conv_id"],
        order_by,
        "branch",
    )

    positions_df = best_leaves_df.select(
        *_MESSAGE_KEY, "branch", F.col("length").alias("position")
    )
    for level, ancestor_df in reversed(list(enumerate(ancestor_dfs))):
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        self_and_ancestor = F.inline(
            F.array(F.struct("message_id", "position"), ancestor)
        )
        positions_df = (
            positions_df.join(ancestor_df, _MESSAGE_KEY, "left")
            .select("conv_id", "branch", self_and_ancestor)
            .filter(F.col("position") > 0)
        )
    return positions_df


def _deduplicate_messages(df: DataFrame) -> DataFrame:
    max_row = F.max(F.struct(*df.drop(*_MESSAGE_KEY).columns)).alias("row")
    return (
        df.groupBy(*_MESSAGE_KEY)
        .agg(max_row, F.count("*").alias("copies"))
        .select(*_MESSAGE_KEY, "row.*", "copies")
    )


def _build_ancestor_tables(messages_df: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return one ancestor table per level, and the ``length`` and ``total`` score of each message's path to its root.

    At level ``n``, the ``above`` column holds the ancestor ``2 ** n`` steps up.
    """
    parent_lookup_df = messages_df.select(
        "conv_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("above"),
    )
    initial_df = messages_df.select(
        *_MESSAGE_KEY,
        "parent_id",
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    )
    frontier_df = materialize_to_parquet(
        salted_lookup_join(
            initial_df, parent_lookup_df, ["conv_id", "parent_id"]
        ).select(*_MESSAGE_KEY, "above", "length", "total")
    )

    ancestor_dfs = []
    reached_root = F.col("above").isNull()
    resolved_df = frontier_df.filter(reached_root)
    # If no message reaches a root at this level, none will later: the remaining ones have a cycle in their ancestors.
    while all(frontier_df.agg(F.count_if(reached_root), F.count("above")).first()):
        pending_df = frontier_df.filter(~reached_root)
        ancestor_dfs.append(pending_df.select(*_MESSAGE_KEY, "above"))
        ancestor_lookup_df = pending_df.union(resolved_df).toDF(
            "conv_id", "above", "beyond", "more_length", "more_total"
        )
        frontier_df = materialize_to_parquet(
            salted_lookup_join(
                pending_df, ancestor_lookup_df, ["conv_id", "above"], "inner"
            ).select(
                *_MESSAGE_KEY,
                F.col("beyond").alias("above"),
                (F.col("length") + F.col("more_length")).alias("length"),
                (F.col("total") + F.col("more_total")).alias("total"),
            )
        )
        resolved_df = resolved_df.union(frontier_df.filter(reached_root))
    return ancestor_dfs, resolved_df
