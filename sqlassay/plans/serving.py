"""Queries that serve generation requests in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.jobs import serving as jobs
from sqlassay.operators import serving
from sqlassay.operators.generation import load_template_generator
from sqlassay.sources.tables import read_table
from sqlassay.sources.workspace import new_scratch_path


def serve_template_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response to each request without a model, using its SQL or the template after SQL and schema checks."""
    return jobs.serve_without_model(
        _read_requests(spark, data_dir), new_scratch_path(spark, "responses")
    ).rows


def serve_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response to each request from its logged model attempts, allowing one repair attempt."""
    attempts = _read_attempts(spark, data_dir)
    return jobs.serve_from_attempts(
        _read_requests(spark, data_dir), attempts, new_scratch_path(spark, "responses")
    ).rows


def serve_generator_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response to each request by calling the template generator, allowing one repair attempt."""
    output_dir = new_scratch_path(spark, "responses")
    return jobs.serve_with_generator(
        _read_requests(spark, data_dir), load_template_generator, output_dir
    ).rows


def explain_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each status 400 response, with a message naming what the schema is missing."""
    inputs = _read_requests(spark, data_dir), _read_attempts(spark, data_dir)
    responses = jobs.serve_from_attempts(
        *inputs, new_scratch_path(spark, "responses"), explain=True
    ).rows
    rejected_df = responses.filter(F.col("status") == serving.BAD_REQUEST)
    return rejected_df.select("request_id", "error", "kind", "offender", "detail")


def correction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repair prompt for each request whose first attempt was rejected."""
    merged_df = serving.merge_request_attempts(
        _read_requests(spark, data_dir), _read_attempts(spark, data_dir)
    )
    return serving.with_repair_prompt(
        serving.validate_first_attempts(merged_df).filter("needs_repair")
    ).select(
        "request_id",
        "first_rejection.reason",
        F.col("first_sql").alias("previous_sql"),
        "message",
        "correction_prompt",
    )


def repair_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repair success rate, grouped by the first attempt's failure reason."""
    return serving.compute_repair_rates(
        serving.answer_from_attempts(
            _read_requests(spark, data_dir), _read_attempts(spark, data_dir)
        )
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sql_requests")


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_attempts")
