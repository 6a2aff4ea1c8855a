"""Streaming jobs that score and monitor predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.functions.expressions import true_rate
from sqlassay.functions.model_output import sql_candidate
from sqlassay.functions.safety import keyword_gate
from sqlassay.functions.sql_text import sql_form
from sqlassay.operators.id_lookup import in_id_order, rows_with_ids
from sqlassay.operators.partitioning import (
    salted_lookup_join,
    repartition_if_tiny,
    deduplicate_by_key,
)
from sqlassay.operators.records import record_rejection_reason
from sqlassay.operators.scoring import METRICS, with_text_metrics
from sqlassay.sources.files import join_path
from sqlassay.sources.workspace import materialize_to_parquet
from sqlassay.streaming.sinks import KeyedTable, StreamJob, start, upsert_stream

_SCORE_KEY_COLUMNS = ("example_id", "variant_name")
_METRICS_SCHEMA = ", ".join(f"{name} boolean" for name in METRICS)
_SCORES_SCHEMA = (
    f"example_id bigint, variant_name string, prediction_id bigint, {_METRICS_SCHEMA}"
)


def score(
    predictions_df: DataFrame,
    records_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert the score of the latest prediction for each valid record and variant into the ``scores`` table.

    The prediction id is the version column, so a late-arriving older prediction is ignored and no streaming state is
    needed. Records are validated and materialized once at startup; each micro-batch looks up only its own gold answers.
    """
    valid_df = records_df.filter(record_rejection_reason().isNull()).select(
        "example_id", F.col("output_text").alias("expected")
    )
    gold_df = materialize_to_parquet(in_id_order(valid_df, "example_id"))
    scores_dir = join_path(output_dir, "scores")
    table = KeyedTable(
        records_df.sparkSession,
        scores_dir,
        StructType.fromDDL(_SCORES_SCHEMA),
        _SCORE_KEY_COLUMNS,
        "prediction_id",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy(*_SCORE_KEY_COLUMNS).agg(
            F.max("prediction_id").alias("prediction_id"),
            F.max_by("actual", "prediction_id").alias("actual"),
        )
        batch_gold_df = rows_with_ids(gold_df, batch_df, "example_id")
        joined_df = repartition_if_tiny(
            salted_lookup_join(
                latest_df, batch_gold_df, ["example_id"], "inner", probe=batch_df
            ),
            *_SCORE_KEY_COLUMNS,
        )
        table.upsert(with_text_metrics(joined_df).select(*table.schema.names), batch_id)

    return StreamJob(
        [
            start(
                predictions_df.writeStream.foreachBatch(upsert_batch),
                output_dir,
                "scores",
                interval,
            )
        ],
        table.read,
    )


def track_hourly_rates(
    predictions_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert invalid and unsafe SQL rates and mean latency per variant and hour into the ``hourly_rates`` table.

    There is no watermark: however late a row arrives, it updates its own hour or is dropped as a duplicate.
    """
    flagged_df = predictions_df.withColumn("candidate", sql_candidate("actual")).select(
        "prediction_id",
        "variant_name",
        _truncate_to_hour("predicted_at").alias("hour_start"),
        "latency_ms",
        (~sql_form("candidate")["well_formed"]).alias("invalid"),
        keyword_gate("candidate").isNotNull().alias("unsafe"),
    )
    hourly_groups = deduplicate_by_key(flagged_df, "prediction_id").groupBy(
        "variant_name", "hour_start"
    )
    rates_df = hourly_groups.agg(
        F.count("*").alias("prediction_count"),
        true_rate("invalid").alias("invalid_rate"),
        true_rate("unsafe").alias("unsafe_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    return upsert_stream(
        rates_df, output_dir, "hourly_rates", ["variant_name", "hour_start"], interval
    )


def _truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour.

    Avoids ``date_trunc``, which converts through the session time zone, where DST skips some wall-clock hours.
    """
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp_col),
        F.col(timestamp_col).cast("date").cast("timestamp_ntz"),
    )
