"""Queries that validate SQL text: extraction, safety gates, well-formedness and schema grounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.functions.expressions import map_lookup
from sqlassay.functions.grounding import PASSING_VERDICTS, ground, optional_catalog
from sqlassay.functions.model_output import (
    has_continuation,
    has_code_fence,
    sql_candidate,
)
from sqlassay.functions.query_names import query_names
from sqlassay.functions.safety import keyword_gate, strict_gate
from sqlassay.functions.schema_text import SCHEMA_MESSAGES
from sqlassay.functions.sql_text import sql_form
from sqlassay.jobs import corpus
from sqlassay.operators.partitioning import (
    repartition_if_small,
    repartition_if_tiny,
    with_columns_evaluated_once,
)
from sqlassay.operators.serving import deduplicate_requests
from sqlassay.sources.tables import read_table
from sqlassay.sources.workspace import new_scratch_path


def extract_sql_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL candidate from each prediction and flag whether a continuation or code fence was stripped."""
    return _read_predictions(spark, data_dir).select(
        "prediction_id",
        sql_candidate("actual").alias("candidate"),
        has_continuation("actual").alias("had_continuation"),
        has_code_fence("actual").alias("had_fence"),
    )


def safety_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the keyword gate to each request that includes SQL."""
    checked = _read_requests_with_sql(spark, data_dir).withColumn(
        "reason", keyword_gate("model_response")
    )
    return checked.select("request_id", F.isnull("reason").alias("passed"), "reason")


def strict_safety_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict execution gate to each request that includes SQL, and also report the keyword gate's result."""
    checked = _read_requests_with_sql(spark, data_dir).withColumn(
        "reason", strict_gate("model_response")
    )
    keyword_gate_passed = (
        keyword_gate("model_response").isNull().alias("keyword_gate_passed")
    )
    return checked.select(
        "request_id", F.isnull("reason").alias("passed"), "reason", keyword_gate_passed
    )


def check_sql_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source answer's statements and check whether it is well formed and a single read-only query."""
    return (
        _read_source_rows(spark, data_dir)
        .withColumn("form", sql_form("answer"))
        .select("source_id", "form.*")
    )


def parse_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source row's schema text into tables and columns, and write out invalid schemas with a reason."""
    return corpus.catalog_schemas(
        read_table(spark, data_dir, "source_rows"), new_scratch_path(spark, "catalog")
    ).rows


def bad_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows whose schema text can't be parsed, with the reason and user-facing error message."""
    checked = with_columns_evaluated_once(
        _read_source_rows(spark, data_dir),
        reason=optional_catalog("context")["problem"],
    )
    message = map_lookup(SCHEMA_MESSAGES, "reason").alias("message")
    return checked.filter(F.isnotnull("reason")).select("source_id", "reason", message)


def query_table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table references in each source answer, with their aliases and whether they refer to a CTE."""
    return _read_source_rows(spark, data_dir).select(
        "source_id", F.inline(query_names("answer")["tables"])
    )


def query_column_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualified and unqualified column references in each source answer."""
    return _read_source_rows(spark, data_dir).select(
        "source_id", F.inline(query_names("answer")["columns"])
    )


def grounding_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table, qualifier and column that a source answer references but its schema does not define."""
    return _read_source_rows(spark, data_dir).select(
        "source_id", F.inline(ground("answer", "context")["violations"])
    )


def grounding_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source answer is a single read-only query using only the tables and columns in its schema."""
    verdicts = _read_source_rows(spark, data_dir).select(
        "source_id", ground("answer", "context")["verdict"].alias("verdict")
    )
    return verdicts.withColumn("passed", F.col("verdict").isin(*PASSING_VERDICTS))


def _read_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "source_rows"), "source_id")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "predictions").select(
        "prediction_id", "actual"
    )
    return repartition_if_tiny(
        predictions.dropDuplicates(["prediction_id"]), "prediction_id"
    )


def _read_requests_with_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "sql_requests").select(
        "request_id", "model_response"
    )
    return deduplicate_requests(requests.filter(F.isnotnull("model_response")))
