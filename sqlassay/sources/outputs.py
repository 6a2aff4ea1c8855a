"""Versioned output directories that a rerun replaces atomically.

A job writes several tables that must stay consistent with each other, such as three splits or examples and their
vocabulary. Each run therefore writes to a new ``run-N`` directory and writes ``report.json`` last as a commit marker.
The current output is the latest run with a report: an interrupted run has no effect, and readers never see a mix of
two runs. Nothing is deleted here; use the storage retention policy to clean up superseded runs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sqlassay.errors import DataError
from sqlassay.sources import files
from sqlassay.sources.small_tables import create_small_df

REPORT_FILE = "report.json"

_RUN_GLOB = "run-" + "[0-9]" * 8


@dataclass(frozen=True)
class Run:
    """A single job run: its directory and, once published, its report and main result."""

    spark: SparkSession
    folder: str
    report: dict[str, Any] = field(default_factory=dict)
    rows: DataFrame | None = None

    def path(self, *parts: str) -> str:
        return files.join_path(self.folder, *parts)

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def publish(
        self, report: dict[str, Any], result_df: DataFrame | None = None
    ) -> Run:
        """Write the report, committing this run as the current output."""
        files.write_json(self.spark, self.path(REPORT_FILE), report)
        return replace(self, report=report, rows=result_df)

    def publish_summary(
        self, summary_df: DataFrame, key: str, report: dict[str, Any] | None = None
    ) -> Run:
        """Publish a small summary (e.g. one row per split) as the result, and add its rows to the report by ``key``."""
        rows = sorted(summary_df.collect(), key=lambda row: row[key])
        metrics_by_key = {
            row[key]: {name: row[name] for name in summary_df.columns if name != key}
            for row in rows
        }
        return self.publish(
            {**(report or {}), **metrics_by_key},
            create_small_df(self.spark, rows, summary_df.schema),
        )


def start_run(spark: SparkSession, output_dir: str) -> Run:
    """Create the next run in an output directory. Concurrent writers to the same directory are not supported."""
    existing_runs = files.find(spark, files.join_path(output_dir, _RUN_GLOB))
    run_number = (
        int(re.search(r"\d+$", existing_runs[-1])[0]) + 1 if existing_runs else 1
    )
    run = Run(spark, files.join_path(output_dir, f"run-{run_number:08d}"))
    files.make_folder(spark, run.folder)
    return run


def get_latest_published_run(spark: SparkSession, output_dir: str) -> Run | None:
    """Return the latest published run in an output directory, or None if there is none."""
    report_paths = files.find(
        spark, files.join_path(output_dir, _RUN_GLOB, REPORT_FILE)
    )
    if not report_paths:
        return None
    return Run(
        spark,
        report_paths[-1].removesuffix(f"/{REPORT_FILE}"),
        files.read_json(spark, report_paths[-1]),
    )


def resolve_input(spark: SparkSession, path: str, *tables: str) -> str:
    """Resolve an output or run directory to the first of ``tables`` in that run. Return any other path unchanged.

    This lets a job that consumes another job's output read only the current run, skipping older runs and reports.
    """
    if not files.find(spark, files.join_path(path, f"{{{_RUN_GLOB},{REPORT_FILE}}}")):
        return str(path)
    run = get_latest_published_run(spark, path) or Run(spark, str(path))
    table_paths = [
        run.path(name) for name in tables if files.is_folder(spark, run.path(name))
    ]
    if not table_paths and files.find(spark, files.join_path(path, _RUN_GLOB)):
        raise DataError(f"{path} holds no finished run with {' or '.join(tables)}.")
    return table_paths[0] if table_paths else str(path)
