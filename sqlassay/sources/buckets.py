"""Read and write tables bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

Gold records are joined to predictions for every model, checkpoint and report. If the gold records are bucketed once,
only the predictions are shuffled. If the predictions are bucketed the same way, neither side is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sqlassay.errors import require
from sqlassay.sources.files import qualify_path
from sqlassay.sources.outputs import Run, get_latest_published_run, start_run

_BUCKETS_SUBDIR = "buckets"


def write_bucketed(df: DataFrame, output_dir: str, key: str, num_buckets: int) -> Run:
    """Write one sorted Parquet file per bucket. A task reads a whole bucket, so aim for a few hundred MB each."""
    require(num_buckets > 0, "The number of buckets must be positive.")
    require(
        key in df.columns and key.isidentifier(),
        f"The rows have no plain column {key}.",
    )
    run = start_run(df.sparkSession, output_dir)
    table = f"bucketed_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table, format="parquet", path=qualify_path(run.spark, run.path(_BUCKETS_SUBDIR))
    )
    bucket_spec = {
        "table": table,
        "columns": df.schema.toDDL(),
        "key": key,
        "buckets": num_buckets,
    }
    return run.publish({_BUCKETS_SUBDIR: bucket_spec}, run.spark.table(table))


def read_bucketed(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Read the latest published run in ``output_dir``, or return None if it is not a ``write_bucketed`` output.

    Spark keeps bucketing metadata only in its catalog. If the session lacks the table, it is registered from the run's
    report, so no metastore is needed.
    """
    run = get_latest_published_run(spark, output_dir)
    if run is None or _BUCKETS_SUBDIR not in run.report:
        return None
    bucket_spec = run.report[_BUCKETS_SUBDIR]
    ddl_template = "{table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    location = qualify_path(spark, run.path(_BUCKETS_SUBDIR))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ddl_template.format(**bucket_spec)} LOCATION ?",
        [location],
    )
    return spark.table(bucket_spec["table"])
