"""Materialize intermediate data in the cluster's shared directory, where it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sqlassay.sources.files import join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sqlassay-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def pinned(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, this does not preserve order, but downstream steps get column pruning and accurate size
    statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, agg_expr: Column | None = None
) -> tuple[DataFrame, int | None]:
    """Materialize ``rows`` to Parquet and also return the row count, or ``agg_expr``, observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, (F.count("*") if agg_expr is None else agg_expr).alias("value")
    )
    return materialize_to_parquet(observed_df), observation.get["value"]


@contextmanager
def batch_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an alternative to ``pinned`` that eagerly caches DataFrames on the executors and unpersists them on exit.

    Suitable for a micro-batch, whose input can be reread if an executor is lost.
    """

    def cache(rows: DataFrame) -> DataFrame:
        exit_stack.callback(rows.persist().unpersist, blocking=True)
        rows.count()
        return rows

    with ExitStack() as exit_stack:
        yield cache
