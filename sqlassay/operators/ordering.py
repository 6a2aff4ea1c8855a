"""Row numbers and running totals over whole tables and skewed groups, without a single-task bottleneck.

A plain window sorts each window partition in a single task. These operators split the ordering into blocks instead:
each block is processed independently and starts from the total of the preceding blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import pinned

Aggregates = Mapping[str, Callable[[str], Column]]

BLOCK_BITS = 16
_MIN_BLOCKS_BITS = 6

# Up to these limits Spark applies a top-k in each task before the shuffle, so only k rows per task are shuffled. The
# second is the default of spark.sql.optimizer.windowGroupLimitThreshold. Above them, all rows are numbered in blocks.
MAX_TOP_ROWS = 10_000
MAX_TOP_ROWS_PER_GROUP = 1000


def with_global_row_number(
    rows: DataFrame, *order_by: ColumnOrName, name: str = "position"
) -> tuple[DataFrame, int]:
    """Number all rows from 1 and return them with the row count.

    ``order_by`` must be a total ordering; if omitted, the existing row order is used. The result is partitioned in
    that order. Each partition is one block, so one count per task is collected to the driver.
    """
    ordered_df = (
        rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else rows
    )
    blocks_df = pinned(
        ordered_df.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = sorted(
        blocks_df.groupBy("_block").agg(F.count("*"), F.min("_serial")).collect()
    )

    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    row_count = 0
    for block_id, block_size, min_serial in block_stats:
        offsets[block_id] = row_count + 1 - min_serial
        row_count += block_size
    # Pass the list as a single JSON literal to avoid one JVM call per partition.
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_block")]
    return (
        blocks_df.withColumn(name, F.col("_serial") + offset).drop("_block", "_serial"),
        row_count,
    )


def top_rows(
    rows: DataFrame, limit: int, *order_by: ColumnOrName, name: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows by the total ordering ``order_by``, numbered from 1 and partitioned in order."""
    if limit > MAX_TOP_ROWS:
        numbered_df, _ = with_global_row_number(rows, *order_by, name=name)
        return numbered_df.filter(F.col(name) <= limit)
    top_df = (
        rows.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.withColumn(name, F.monotonically_increasing_id() + 1)


def top_per_group(
    rows: DataFrame,
    limit: int,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by the total ordering ``order_by``, numbered from 1."""
    if limit > MAX_TOP_ROWS_PER_GROUP:
        numbered_df = with_running_aggregates(
            rows.withColumn(name, F.lit(1)), {name: F.sum}, order_by, group
        )
    else:
        numbered_df = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        )
    return numbered_df.filter(F.col(name) <= limit)


def with_running_aggregates(
    rows: DataFrame,
    aggregates: Aggregates,
    order_by: Sequence[ColumnOrName],
    group: Sequence[str] = (),
) -> DataFrame:
    """Replace the columns named in ``aggregates`` with their running sum, min or max within each ``group``.

    ``order_by`` columns may be of any type but must have no ties within a group. Uses one block per shuffle partition.
    """
    blocks_df = pinned(
        rows.repartitionByRange(*group, *order_by).withColumn(
            "_block0", F.spark_partition_id()
        )
    )
    return _prefix_scan(blocks_df, aggregates, order_by, group, ["_block0"]).drop(
        "_block0"
    )


def with_range_running_total(
    rows: DataFrame,
    total: Column,
    order_by: str,
    direction: Callable[[str], Column] = F.asc,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``tie_total``, the aggregate ``total`` over each row's ties, and a ``running_total`` that includes those ties.

    This matches SQL's default RANGE window frame, from which ranks and running sums can be derived. Ties are
    pre-aggregated, so a heavily skewed value is a single row in the prefix scan. Nulls sort lowest and compare equal.
    """
    tie_totals_df = (
        rows.groupBy(*group, order_by)
        .agg(total.alias("tie_total"))
        .withColumn("running_total", F.col("tie_total"))
    )
    running_totals_df = with_running_aggregates(
        tie_totals_df, {"running_total": F.sum}, [direction(order_by)], group
    )
    return _null_safe_join(rows, running_totals_df, [*group, order_by])


def with_dense_rank(
    rows: DataFrame, order_by: str, direction: Callable[[str], Column], name: str
) -> DataFrame:
    """Add each row's dense rank by ``order_by``. Nulls sort lowest and compare equal."""
    ranks_df, _ = with_global_row_number(
        rows.select(order_by).distinct(), direction(order_by), name=name
    )
    return _null_safe_join(rows, ranks_df, [order_by])


def with_running_aggregates_by_id(
    rows: DataFrame, aggregates: Aggregates, row_id: str, group: Sequence[str]
) -> DataFrame:
    """Like ``with_running_aggregates``, but ordered by an integer id that is unique within its group.

    Needs no range shuffle or checkpoint. Blocks are id ranges, nested until one level spans all ids, so no window
    holds more than ``2 ** BLOCK_BITS`` rows plus a carry row, regardless of the id distribution.
    """
    min_id, max_id = rows.agg(F.min(row_id), F.max(row_id)).first()
    span_bits = ((max_id or 0) - (min_id or 0)).bit_length()
    first_shift = min(BLOCK_BITS, max(span_bits - _MIN_BLOCKS_BITS, 0))
    shifts = itertools.chain(
        [first_shift], range(first_shift + BLOCK_BITS, span_bits, BLOCK_BITS)
    )
    block_cols = {
        f"_block{shift}": F.shiftright(F.col(row_id).cast("long"), shift)
        for shift in shifts
    }
    return _prefix_scan(
        rows.withColumns(block_cols), aggregates, [row_id], group, list(block_cols)
    ).drop(*block_cols)


def with_row_number_by_id(
    rows: DataFrame, row_id: str, group: Sequence[str], name: str = "position"
) -> DataFrame:
    """Number each group's rows consecutively from 1, ordered by an integer id that may have gaps."""
    return with_running_aggregates_by_id(
        rows.withColumn(name, F.lit(1)), {name: F.sum}, row_id, group
    )


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join on ``columns``, wrapped in a struct so that null keys match each other."""
    join_key = F.struct(*columns).alias("_tie")
    return salted_lookup_join(
        rows.select("*", join_key),
        lookup_df.select("*", join_key).drop(*columns),
        ["_tie"],
    ).drop("_tie")


def _prefix_scan(
    rows: DataFrame,
    aggregates: Aggregates,
    order_by: Sequence[ColumnOrName],
    group: Sequence[str],
    block_cols: Sequence[str],
    last_row: int = Window.currentRow,
) -> DataFrame:
    """Compute running aggregates up to ``last_row`` within each block of ``block_cols[0]``.

    Each block is seeded with a carry row that holds the aggregate of all preceding blocks.
    """
    if not block_cols:
        window = (
            Window.partitionBy(*group)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return rows.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
        )

    block_totals_df = rows.groupBy(*group, *block_cols).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    carry_df = _prefix_scan(
        block_totals_df, aggregates, block_cols[:1], group, block_cols[1:], last_row=-1
    ).dropna("all", subset=[*aggregates])
    seeded_df = rows.unionByName(
        carry_df.withColumn("_carry", F.lit(True)), allowMissingColumns=True
    )
    scanned_df = _prefix_scan(
        seeded_df,
        aggregates,
        [F.desc("_carry"), *order_by],
        [*group, block_cols[0]],
        [],
        last_row,
    )
    return scanned_df.filter(F.col("_carry").isNull()).drop("_carry")
