"""Balance work across tasks by repartitioning small inputs and salting skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName
from sqlassay.sources.small_tables import create_small_df

# Input bytes per core at or above which ``repartition_if_small`` and ``repartition_if_tiny`` leave partitioning to Spark.
SCAN_TASK_BYTES = 128 << 20
TINY_TASK_BYTES = 2 << 20

# Inputs up to SKEW_FREE_BYTES fit in one task regardless of skew. In larger ones, a key gets one salt per ROWS_PER_SALT rows.
SKEW_FREE_BYTES = 4 << 20
ROWS_PER_SALT = 25_000
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 100


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of all sources of ``rows``, based on file listings. Does not trigger a Spark job."""
    return sum(int(source.stats().sizeInBytes()) for source in _sources(rows))


def repartition_if_small(
    rows: DataFrame, *keys: ColumnOrName, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input too small to guarantee one scan task per core. Use before expensive text processing.

    ``keys`` should be close to unique; later joins on them reuse the partitioning. Large inputs and bucketed tables
    are returned unchanged, as are streams unless the ``sized_like`` table is small.
    """
    return _repartition_below_threshold(
        rows, keys, rows if sized_like is None else sized_like, SCAN_TASK_BYTES
    )


def repartition_if_tiny(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Like ``repartition_if_small``, but with a lower size threshold.

    Use for lightweight work and for shuffle output, which ends up in a single task only when it is very small.
    """
    return _repartition_below_threshold(
        rows, [F.xxhash64(*keys)], rows, TINY_TASK_BYTES
    )


def align_to_buckets(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows``, already grouped by ``key``, to match the buckets of ``table`` if it is bucketed by ``key``.

    When the shuffle partition count differs from the bucket count, Spark might otherwise shuffle the table instead.
    """
    bucket_spec = _get_bucket_spec(table)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skip_repartition = (
        bucket_spec is None
        or bucket_spec[1] != key
        or bucket_spec == (_get_bucket_spec(rows) or (shuffle_partitions, key))
    )
    return rows if skip_repartition else rows.repartition(*bucket_spec)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, at this point in the plan.

    With ``withColumns``, the optimizer would inline the expression into every later filter on the column and push
    that filter down to the scan. It does not do this for the output of a generator expression such as ``inline``.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, within a batch or over the lifetime of a stream.

    Spark only does map-side deduplication for batch queries. Streams are pre-deduplicated here per Arrow batch, so
    that a heavily duplicated row doesn't overload the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    prepared_df = (
        rows.mapInArrow(deduplicate_batches, rows.schema) if rows.isStreaming else rows
    )
    return prepared_df.dropDuplicates([key])


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table with one row per key, salting each hot key across as many tasks as it needs.

    Hot keys are detected by sampling ``fact_df``, or a cheaper ``probe`` with a similar key distribution. The sample
    only affects partitioning: the result always equals that of an unsalted join.
    """
    hot_keys = _find_hot_keys(fact_df if probe is None else probe, keys)
    if not hot_keys:
        return fact_df.join(lookup_df, list(keys), how)

    # Safe to broadcast: at most MAX_HOT_KEYS rows of 12 bytes each.
    salt_counts_df = F.broadcast(
        create_small_df(fact_df.sparkSession, hot_keys, "_key_hash bigint, _salts int")
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = (
            rows.withColumn("_key_hash", F.xxhash64(*keys))
            .join(salt_counts_df, "_key_hash", "left")
            .fillna({"_salts": 1})
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    # Salting by partition id distributes even identical rows and, unlike a random salt, is stable across task retries.
    fact_salt = F.spark_partition_id() % F.col("_salts")
    lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return (
        with_salt(fact_df, fact_salt)
        .join(with_salt(lookup_df, lookup_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _repartition_below_threshold(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    reference_df: DataFrame,
    task_bytes: int,
) -> DataFrame:
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not reference_df.isStreaming
        and get_input_bytes(reference_df) < num_cores * task_bytes
    )
    return (
        rows.repartition(num_cores, *keys)
        if is_small and not _get_bucket_spec(reference_df)
        else rows
    )


def _sources(rows: DataFrame) -> Iterator[Any]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return map(leaves.apply, range(leaves.size()))


def _get_bucket_spec(rows: DataFrame) -> tuple[int, str] | None:
    """Return the bucket count and bucket key if ``rows`` is read from a single bucketed table, otherwise None."""
    source, *other_sources = _sources(rows)
    if (
        other_sources
        or source.nodeName() != "LogicalRelation"
        or source.catalogTable().isEmpty()
    ):
        return None
    bucket_spec = source.catalogTable().get().bucketSpec()
    return (
        None
        if bucket_spec.isEmpty()
        else (
            bucket_spec.get().numBuckets(),
            bucket_spec.get().bucketColumnNames().mkString(","),
        )
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hashes of the most frequent keys, each with the number of salts it needs."""
    if get_input_bytes(rows) <= SKEW_FREE_BYTES:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    samples_per_salt = ROWS_PER_SALT * fraction
    key_counts_df = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_key_counts = (
        key_counts_df.filter(F.col("count") > samples_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [
        (key_hash, min(math.ceil(count / samples_per_salt), max_salts))
        for key_hash, count in hot_key_counts
    ]
