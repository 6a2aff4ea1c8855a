"""Streaming jobs that respond to SQL generation requests.

There are no watermarks: requests and attempts are processed however late they arrive, so an entry is retained for every
request id. Nothing else is kept between micro-batches. With ``explain``, responses also include rejection details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.operators import serving
from sqlassay.operators.generation import GeneratorLoader, CachedGeneratorLoader
from sqlassay.sources.files import join_path
from sqlassay.sources.workspace import batch_cache
from sqlassay.streaming.sinks import KeyedTable, StreamJob, append_stream, start

_RESPONSES_TABLE = "responses"
_RESPONSE_SCHEMA = "status int, error string, sql_text string, attempts_used int"
_EXPLANATION_SCHEMA_SUFFIX = ", kind string, offender string, detail string"


def serve(
    requests_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    explain: bool = False,
) -> StreamJob:
    """Append one response per request to the ``responses`` table, using the caller's SQL or the template."""
    responses_df = serving.answer_from_template(
        serving.deduplicate_requests(requests_df)
    )
    columns = "request_id", "received_at", "status", "error", "sql_text"
    return append_stream(
        serving.select_response_columns(responses_df, columns, explain),
        output_dir,
        _RESPONSES_TABLE,
        interval,
    )


def serve_with_generator(
    requests_df: DataFrame,
    load_generator: GeneratorLoader,
    output_dir: str,
    interval: str | None = None,
    explain: bool = False,
) -> StreamJob:
    """Write one response per request to the ``responses`` table, using a generator with one repair attempt.

    Each micro-batch is anti-joined against the table, so the generator is never called for a request with a stored
    response, even when a batch is replayed after a crash. Each worker loads the generator once for all batches.
    """
    schema = StructType.fromDDL(
        f"request_id bigint, received_at timestamp_ntz, {_RESPONSE_SCHEMA}{_EXPLANATION_SCHEMA_SUFFIX * explain}"
    )
    table = KeyedTable(
        requests_df.sparkSession,
        join_path(output_dir, _RESPONSES_TABLE),
        schema,
        ["request_id"],
    )
    cached_loader = CachedGeneratorLoader.of(load_generator)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        unanswered_df = serving.deduplicate_requests(batch_df).join(
            table.read_ids(batch_df), "request_id", "anti"
        )
        with batch_cache() as cache:
            responses_df = serving.answer_from_generator(
                unanswered_df, cached_loader, cache
            )
            table.upsert(
                serving.select_response_columns(responses_df, schema.names, explain),
                batch_id,
            )

    return StreamJob(
        [
            start(
                requests_df.writeStream.foreachBatch(upsert_batch),
                output_dir,
                _RESPONSES_TABLE,
                interval,
            )
        ],
        table.read,
    )


def serve_with_repair(
    requests_df: DataFrame,
    attempts_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    explain: bool = False,
) -> StreamJob:
    """Upsert each request's row in ``responses`` as the request and its model attempts arrive, in any order.

    The stream is stateless. While the request or a required attempt is missing, the inputs received so far are buffered
    in the row's ``pending`` column. A completed request keeps only its response, and later events for it are ignored.
    """
    events_df = serving.union_requests_and_attempts(requests_df, attempts_df)
    payload = F.struct(*events_df.columns[1:])

    def build_response_rows(inputs_df: DataFrame) -> DataFrame:
        responses_df = serving.build_responses(
            serving.validate_attempts(serving.merge_by_request_id(inputs_df))
        )
        last_required_input = F.array(
            F.when(F.isnotnull("request"), True), "first_came", "second_came"
        )[F.col("attempts_used")]
        responses_df = responses_df.withColumn(
            "pending", F.when(last_required_input.isNull(), payload)
        )
        return serving.select_response_columns(
            responses_df, [*serving.RESPONSE_COLUMNS, "pending"], explain
        )

    response_schema = StructType.fromDDL(
        f"request_id bigint, {_RESPONSE_SCHEMA}{_EXPLANATION_SCHEMA_SUFFIX * explain}"
    )
    schema = StructType(
        [
            *response_schema,
            *events_df.select(payload.alias("pending")).schema.toNullable(),
        ]
    )
    table = KeyedTable(
        requests_df.sparkSession,
        join_path(output_dir, _RESPONSES_TABLE),
        schema,
        ["request_id"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_cache() as cache:
            existing_df = cache(
                table.read_ids(batch_df).select("request_id", "pending")
            )
            new_df = serving.merge_by_request_id(batch_df).join(
                existing_df.filter(F.isnull("pending")), "request_id", "anti"
            )
            pending_df = existing_df.filter(F.isnotnull("pending")).select(
                "request_id", "pending.*"
            )
            table.upsert(
                build_response_rows(
                    new_df.select(*pending_df.columns).union(pending_df)
                ),
                batch_id,
            )

    def read_responses() -> DataFrame:
        return (
            table.read()
            .filter(F.isnull("pending") | F.isnotnull("pending.request"))
            .drop("pending")
        )

    return StreamJob(
        [
            start(
                events_df.writeStream.foreachBatch(upsert_batch),
                output_dir,
                _RESPONSES_TABLE,
                interval,
            )
        ],
        read_responses,
    )
