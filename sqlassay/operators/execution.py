"""Run untrusted queries in the benchmark's dialect: read-only, sandboxed to one database, with time and row limits."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.dialect.respelling import DialectQuery
from sqlassay.dialect.tokens import DialectError
from sqlassay.errors import require
from sqlassay.functions.model_output import sql_candidate
from sqlassay.functions.result_values import row_to_cells
from sqlassay.functions.safety import keyword_gate, strict_gate
from sqlassay.functions.text import SPACE_CHARS
from sqlassay.operators.cancellation import time_limit
from sqlassay.operators.confinement import SandboxedDatabase
from sqlassay.operators.partitioning import with_columns_evaluated_once
from sqlassay.operators.results import (
    DEFAULT_MAX_ROWS,
    as_row_keys,
    rename_columns_by_position,
    result_digests,
)
from sqlassay.sources.databases import Databases
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.tables import CELLS_TYPE
from sqlassay.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

MAX_QUERIES = 60_000

_REAPER_SETTING = "spark.task.reaper.enabled"
_SPARK_FAILURES = (PySparkException, Py4JJavaError)
_QUERY_FAILURES = (
    *_SPARK_FAILURES,
    DialectError,
    PermissionError,
    RecursionError,
    TimeoutError,
)


@dataclass(frozen=True)
class Limits:
    """Per-query time and row limits, and the maximum number of concurrent queries."""

    seconds: float = 3.0
    rows: int = DEFAULT_MAX_ROWS
    concurrent_queries: int = 8

    def __post_init__(self) -> None:
        require(self.seconds > 0, "The time limit must be positive.")
        require(self.rows >= 1, "The row limit must be positive.")
        require(
            self.concurrent_queries >= 1, "At least one query must be allowed to run."
        )


class QueryRun(NamedTuple):
    status: str
    row_count: int | None = None
    column_count: int | None = None
    list_digest: str | None = None
    bag_digest: str | None = None
    folder: str | None = None
    started_at: datetime | None = None
    elapsed_ms: int | None = None
    error_text: str | None = None


_RUNS_SCHEMA = (
    "db_id string, _query string, status string, row_count bigint, column_count int, list_digest string, "
    "bag_digest string, folder string, started_at timestamp_ntz, elapsed_ms bigint, error_text string"
)


def run_queries(
    df: DataFrame, sql_column: str, databases: Databases, limits: Limits = Limits()
) -> DataFrame:
    """Run the SQL candidate in ``sql_column`` against each row's ``db_id`` database, and add the ``QueryRun`` fields.

    The status is ``refused`` (rejected by either safety gate, so it never reaches Spark's parser), ``failed``,
    ``too_many_rows`` or ``ok``; every status except ``ok`` has an ``error_text``. Each distinct query runs as a
    separate Spark job and returns only its digests to the driver, so the number of distinct queries is capped at
    ``MAX_QUERIES`` but the tables can be any size.
    """
    return _execute_queries(df, sql_column, databases, limits, _digest_result)


def fetch_queries(
    df: DataFrame, sql_column: str, databases: Databases, limits: Limits = Limits()
) -> tuple[DataFrame, DataFrame]:
    """Like ``run_queries``, but return the runs without digests, plus the result rows of the successful queries.

    Each result row has its input row's columns, a zero-based ``row_no``, and its values as ``cells``, in the same
    format as saved results.
    """
    runs = _execute_queries(df, sql_column, databases, limits, _materialize_result)
    folders = [
        folder for (folder,) in runs.select("folder").dropna().distinct().collect()
    ]
    fetched = df.sparkSession.read.schema(
        f"folder string, row_no bigint, cells {CELLS_TYPE}"
    ).parquet(*folders)
    rows = runs.join(fetched, "folder").select(*df.columns, "row_no", "cells")
    return runs.drop("list_digest", "bag_digest", "folder"), rows


def results_match(gold: Column, actual: Column, ordered: Column) -> Column:
    """Check that two ``QueryRun`` structs succeeded with equal rows, in the same order if ``ordered``. Never null."""
    digests_match = F.when(
        ordered, gold["list_digest"] == actual["list_digest"]
    ).otherwise(gold["bag_digest"] == actual["bag_digest"])
    return F.coalesce(digests_match, F.lit(False))


def _execute_queries(
    df: DataFrame,
    sql_column: str,
    databases: Databases,
    limits: Limits,
    handle_result: Callable[[DataFrame], QueryRun],
) -> DataFrame:
    spark = df.sparkSession
    if (
        not spark.sparkContext.master.startswith("local")
        and spark.conf.get(_REAPER_SETTING, "false") != "true"
    ):
        log.warning(
            "Set %s and its killTimeout, or a task that ignores its time limit runs on.",
            _REAPER_SETTING,
        )
    rejection_reason = F.coalesce(keyword_gate("_candidate"), strict_gate("_candidate"))
    statement = F.regexp_extract(
        "_candidate", f"(?s)^[;{SPACE_CHARS}]*+(.*[^;{SPACE_CHARS}])", 1
    )
    validated = with_columns_evaluated_once(
        df.withColumn("_candidate", sql_candidate(sql_column)),
        _refusal=rejection_reason,
    )
    validated = validated.withColumn("_query", F.when(F.isnull("_refusal"), statement))
    queries = (
        validated.select("db_id", "_query")
        .dropna()
        .distinct()
        .limit(MAX_QUERIES + 1)
        .collect()
    )
    require(
        len(queries) <= MAX_QUERIES,
        f"At most {MAX_QUERIES} different queries can be run in one call.",
    )

    def create_sandbox(db_id: str) -> SandboxedDatabase:
        """Create a sandbox with only the tables whose names appear in this database's queries."""
        combined_sql = (
            " ".join(query for query_db_id, query in queries if query_db_id == db_id)
            .lower()
            .replace('""', '"')
        )
        tables = {
            name: path
            for name, path in databases.get(db_id, {}).items()
            if name.lower() in combined_sql
        }
        return SandboxedDatabase(spark, tables)

    with ThreadPoolExecutor(limits.concurrent_queries) as pool:
        db_ids = sorted({db_id for db_id, _ in queries})
        sandboxes = dict(zip(db_ids, pool.map(create_sandbox, db_ids)))
        runs = list(
            pool.map(
                lambda row: (
                    *row,
                    *_execute_query(
                        sandboxes[row.db_id], row["_query"], limits, handle_result
                    ),
                ),
                queries,
            )
        )
    refused_defaults = {
        "status": F.lit("refused"),
        "started_at": F.lit(_utc_now().isoformat()).cast("timestamp_ntz"),
        "elapsed_ms": F.lit(0),
        "error_text": F.format_string(
            "The text was refused: %s.", F.coalesce("_refusal", F.lit("no_database"))
        ),
    }
    joined = validated.join(
        create_small_df(spark, runs, _RUNS_SCHEMA), ["db_id", "_query"], "left"
    )
    run_columns = {
        name: F.when(F.isnull("status"), value).otherwise(F.col(name))
        for name, value in refused_defaults.items()
    }
    return joined.withColumns(run_columns).select(*df.columns, *QueryRun._fields)


def _execute_query(
    database: SandboxedDatabase,
    sql: str,
    limits: Limits,
    handle_result: Callable[[DataFrame], QueryRun],
) -> QueryRun:
    def run_with_retry(query: DialectQuery) -> QueryRun:
        spark_sql = query.for_spark(database.session)
        try:
            return handle_result(database.plan(spark_sql).limit(limits.rows + 1))
        except _SPARK_FAILURES as exc:
            if not query.can_retry(exc):
                raise
        return run_with_retry(query)

    started_at, start = _utc_now(), time.monotonic()
    try:
        with time_limit(database.session, limits.seconds) as expired:
            run = run_with_retry(DialectQuery(sql, database.schemas, expired.is_set))
        if run.row_count > limits.rows:
            run = QueryRun(
                "too_many_rows",
                error_text=f"The query returned more than {limits.rows} rows.",
            )
    except _QUERY_FAILURES as exc:
        message = (
            exc.java_exception.getMessage()
            if isinstance(exc, Py4JJavaError)
            else str(exc)
        )
        run = QueryRun(
            "failed",
            error_text=(message or type(exc).__name__).strip().partition("\n")[0],
        )
        log.info("Query failed with %s: %s", run.error_text, sql)
    return run._replace(
        started_at=started_at, elapsed_ms=round(1000 * (time.monotonic() - start))
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _digest_result(result: DataFrame) -> QueryRun:
    aggregated = as_row_keys(result).agg(F.collect_list("row_key").alias("row_keys"))
    ((row_count, *digests),) = aggregated.select(
        F.size("row_keys"), *result_digests("row_keys")
    ).collect()
    return QueryRun("ok", row_count, len(result.columns), *digests)


def _materialize_result(result: DataFrame) -> QueryRun:
    """Number the rows and write them to Parquet. The row limit is already applied, so a single partition is safe."""
    rows = rename_columns_by_position(result).coalesce(1)
    folder = new_scratch_path(result.sparkSession, "result")
    numbered = rows.select(
        F.lit(folder),
        F.monotonically_increasing_id(),
        row_to_cells(rows.schema).cast(CELLS_TYPE),
    )
    numbered.toDF("folder", "row_no", "cells").write.parquet(folder)
    return QueryRun(
        "ok",
        result.sparkSession.read.parquet(folder).count(),
        len(result.columns),
        folder=folder,
    )
