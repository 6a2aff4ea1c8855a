"""Schemas and readers for the input tables of the named queries. Tables are stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sqlassay.sources import files
from sqlassay.sources.buckets import read_bucketed
from sqlassay.sources.quoted_files import read_csv

CELLS_TYPE = "array<struct<int_value bigint, real_value double, text_value string, blob_value binary>>"
SCHEMAS = {
    "source_rows": "source_id bigint, question string, context string, answer string",
    "record_lines": "dataset string, file_name string, line_no bigint, line_text string",
    "instruction_records": (
        "example_id bigint, origin string, split_name string, "
        "instruction string, input_text string, schema_text string, output_text string"
    ),
    "predictions": (
        "prediction_id bigint, example_id bigint, variant_name string, actual string, "
        "predicted_at timestamp_ntz, latency_ms bigint"
    ),
    "bench_questions": "question_id bigint, db_id string, question string, evidence string, gold_sql string",
    "bench_predictions": "question_id bigint, variant_name string, actual string",
    "db_columns": "db_id string, table_name string, ordinal int, column_name string, data_type string",
    "query_runs": "question_id bigint, side string, started_at timestamp_ntz, elapsed_ms bigint, error_text string",
    "result_rows": f"question_id bigint, side string, row_no bigint, cells {CELLS_TYPE}",
    "sql_requests": (
        "request_id bigint, received_at timestamp_ntz, prompt string, schema_text string, model_response string"
    ),
    "model_attempts": "request_id bigint, attempt int, raw_text string, finished_at timestamp_ntz",
    "failure_notes": "failure_id bigint, category string, message string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

_CSV_STREAM_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}


def table_path(data_dir: str, table_name: str) -> str:
    return files.join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, table_name), table_name)


def read_files(
    spark: SparkSession, path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV files with the schema of ``table_name``, or ``write_bucketed`` output."""
    if file_format == "csv":
        return read_csv(spark, path, SCHEMAS[table_name])
    bucketed_df = read_bucketed(spark, path) if files.is_folder(spark, path) else None
    return (
        spark.read.load(path, format=file_format, schema=SCHEMAS[table_name])
        if bucketed_df is None
        else bucketed_df
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, table_name), table_name)


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read a directory or a single file as a stream with the schema of ``table_name``.

    CSV files are splittable across tasks only when ``line_breaks_in_fields`` is False.
    """
    path = str(path)
    if not files.is_folder(spark, path):
        # The file stream source accepts only directories and globs, so wrap a single file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options = (
        {**_CSV_STREAM_OPTIONS, "multiLine": line_breaks_in_fields}
        if file_format == "csv"
        else {}
    )
    return spark.readStream.load(
        path,
        file_format,
        SCHEMAS[table_name],
        maxFilesPerTrigger=files_per_batch,
        **options,
    )
