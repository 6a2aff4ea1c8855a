"""Serve SQL generation requests. SQL is checked for safety and validated against the schema, but never executed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.expressions import built_once
from sqlassay.functions.grounding import rejection
from sqlassay.functions.model_output import sql_candidate
from sqlassay.functions.offences import first_offence, rejection_detail
from sqlassay.functions.prompts import (
    SOURCE_INSTRUCTION,
    correction_prompt,
    rejection_message,
    template_sql,
)
from sqlassay.functions.text import is_blank, null_to_empty, strip
from sqlassay.operators.generation import (
    GeneratorLoader,
    CachedGeneratorLoader,
    with_generated_text,
)
from sqlassay.operators.partitioning import (
    repartition_if_tiny,
    with_columns_evaluated_once,
    deduplicate_by_key,
)
from sqlassay.sources.workspace import pinned

MAX_REQUEST_LENGTH = 4000
OK = 200
BAD_REQUEST = 400
UNPROCESSABLE = 422
INTERNAL_ERROR = 500
RESPONSE_COLUMNS = ("request_id", "status", "error", "sql_text", "attempts_used")

_REQUEST_FIELDS = ("prompt", "schema_text", "model_response")


@built_once
def request_problem() -> Column:
    """Return ``invalid_request`` for a missing prompt or oversized field, ``empty_input`` for a blank prompt, else null."""
    too_long = (
        F.greatest(F.length("prompt"), F.length("schema_text")) > MAX_REQUEST_LENGTH
    )
    return F.when((null_to_empty("prompt") == "") | too_long, "invalid_request").when(
        is_blank("prompt"), "empty_input"
    )


def needs_model() -> Column:
    """Return whether a request is valid and has no caller-supplied SQL."""
    return request_problem().isNull() & F.isnull("model_response")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. Supports both batch and streaming DataFrames."""
    return repartition_if_tiny(deduplicate_by_key(requests, "request_id"), "request_id")


def answer_from_template(requests: DataFrame) -> DataFrame:
    """Validate each request's supplied SQL, or else the template SQL, and add ``status``, ``error`` and ``sql_text``."""
    prepared = requests.withColumn(
        "checked_sql", strip(F.coalesce("model_response", template_sql("prompt")))
    )
    error = F.coalesce(
        request_problem(), rejection("checked_sql", "schema_text")["reason"]
    )
    return _with_response(with_columns_evaluated_once(prepared, error=error))


def union_requests_and_attempts(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Union both logs or streams. Each row holds either a ``request`` struct or an attempt's text and arrival flag."""
    attempt_number = F.col("attempt")
    attempt_events = attempts.filter(attempt_number.isin(1, 2)).select(
        "request_id",
        F.when(attempt_number == 1, F.col("raw_text")).alias("first_text"),
        F.when(attempt_number == 2, F.col("raw_text")).alias("second_text"),
        F.when(attempt_number == 1, True).alias("first_came"),
        F.when(attempt_number == 2, True).alias("second_came"),
    )
    request_events = requests.select(
        "request_id", F.struct(*_REQUEST_FIELDS).alias("request")
    )
    return request_events.unionByName(attempt_events, allowMissingColumns=True)


def merge_by_request_id(events: DataFrame) -> DataFrame:
    """Merge the output of ``union_requests_and_attempts`` into one row per ``request_id`` and expand the request fields.

    Uses an aggregation instead of a join because it drops duplicates before the shuffle.
    """
    merged = events.groupBy("request_id").agg(
        *(F.first(name, True).alias(name) for name in events.columns[1:])
    )
    return repartition_if_tiny(merged.select("*", "request.*"), "request_id")


def merge_request_attempts(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per request with the raw text of its two attempts as ``first_text`` and ``second_text``."""
    return (
        merge_by_request_id(union_requests_and_attempts(requests, attempts))
        .filter(F.isnotnull("request"))
        .drop("request")
    )


def validate_attempts(request_attempts: DataFrame) -> DataFrame:
    """Add each attempt's SQL and rejection, plus ``needs_repair``, to the output of ``merge_request_attempts``.

    Caller-supplied SQL, if present, is used as ``first_sql`` and is never repaired.
    """

    def extract_sql(text_col: str) -> Column:
        return F.when(needs_model() & F.isnotnull(text_col), sql_candidate(text_col))

    supplied_sql = F.when(request_problem().isNull(), strip("model_response"))
    candidates = request_attempts.withColumns(
        {
            "first_sql": F.coalesce(supplied_sql, extract_sql("first_text")),
            "second_sql": extract_sql("second_text"),
        }
    )
    validated = with_columns_evaluated_once(
        candidates, rejections=_rejection_reasons("first_sql", "second_sql")
    )
    first_rejection = F.col("rejections")[0]
    second_rejection = F.col("rejections")[1]
    needs_repair = F.isnull("model_response") & first_rejection.isNotNull()
    return validated.withColumns(
        {
            "first_rejection": first_rejection,
            "second_rejection": second_rejection,
            "needs_repair": needs_repair,
        }
    )


def validate_first_attempts(request_attempts: DataFrame) -> DataFrame:
    """Apply ``validate_attempts`` to the first attempt only, ignoring any repair attempt."""
    return validate_attempts(
        request_attempts.withColumn("second_text", F.lit(None).cast("string"))
    ).drop("second_text")


def answer_from_attempts(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build the response to each request from a log of model attempts."""
    return build_responses(
        validate_attempts(merge_request_attempts(requests, attempts))
    )


def answer_from_generator(
    requests: DataFrame,
    load_generator: GeneratorLoader,
    materialize: Callable[[DataFrame], DataFrame] = pinned,
) -> DataFrame:
    """Generate a response to each of the deduplicated ``requests``, retrying once with a repair prompt if needed.

    Uses the instruction the model was trained on. A generator crash is logged and treated as a missing attempt.
    ``materialize`` computes and stores the first attempts, so each task needs only one model. All requests follow the
    same path, so each gets exactly one response even if its first attempt is lost and recomputed with different output.
    """
    cached_loader = CachedGeneratorLoader.of(load_generator)
    schema_text = strip(null_to_empty("schema_text"))

    def generate_attempt(
        df: DataFrame, should_generate: Column, input_text: Column, output_col: str
    ) -> DataFrame:
        prompt_fields = {
            "instruction": F.lit(SOURCE_INSTRUCTION),
            "input_text": input_text,
            "schema_text": schema_text,
        }
        records = df.withColumns(
            {"wanted": should_generate, "as_given": F.col("schema_text")}
        ).withColumns(prompt_fields)
        generated = with_generated_text(
            records, cached_loader, output_col, F.col("wanted"), survive_crashes=True
        )
        return generated.withColumn("schema_text", F.col("as_given")).select(
            *df.columns, output_col
        )

    first_attempts = generate_attempt(
        requests, needs_model(), strip("prompt"), "first_text"
    )
    validated = materialize(
        validate_first_attempts(first_attempts).drop("second_sql", "second_rejection")
    )
    second_attempts = generate_attempt(
        with_repair_prompt(validated),
        F.col("needs_repair"),
        F.col("correction_prompt"),
        "second_text",
    )
    second_attempts = second_attempts.withColumn(
        "second_sql", F.when(F.isnotnull("second_text"), sql_candidate("second_text"))
    )
    return build_responses(
        with_columns_evaluated_once(
            second_attempts, second_rejection=_rejection_reasons("second_sql")[0]
        )
    )


def build_responses(validated: DataFrame) -> DataFrame:
    """Add response columns to the output of ``validate_attempts``, falling back to the single repair attempt.

    If a required attempt is missing or crashed, the error is ``internal`` with no further detail.
    """
    needs_repair = F.col("needs_repair")
    last_sql = F.when(needs_repair, F.col("second_sql")).otherwise(F.col("first_sql"))
    last_reason = F.when(needs_repair, F.col("second_rejection.reason")).otherwise(
        F.col("first_rejection.reason")
    )
    error = F.coalesce(
        request_problem(), F.when(last_sql.isNull(), "internal"), last_reason
    )
    attempts_used = F.when(needs_repair, 2).when(needs_model(), 1).otherwise(0)
    return _with_response(
        validated.withColumns(
            {"error": error, "checked_sql": last_sql, "attempts_used": attempts_used}
        )
    )


def select_response_columns(
    responses: DataFrame, columns: Sequence[str], explain: bool = False
) -> DataFrame:
    """Select ``columns`` from ``responses``, adding rejection details if ``explain`` is set.

    ``detail`` holds an error message for every response with status 400. For an unknown table or column, ``kind`` and
    ``offender`` identify it.
    """
    if not explain:
        return responses.select(*columns)
    has_unknown_name = F.col("error").isin("unknown_table", "unknown_column")
    annotated = with_columns_evaluated_once(
        responses,
        offence=F.when(has_unknown_name, first_offence("checked_sql", "schema_text")),
    )
    detail = rejection_detail("error", "offence", "schema_text").alias("detail")
    return annotated.select(*columns, "offence.kind", "offence.offender", detail)


def with_repair_prompt(validated: DataFrame) -> DataFrame:
    """Add the error ``message`` for a rejected first attempt and the ``correction_prompt`` used to retry it."""
    with_message = validated.withColumn(
        "message", rejection_message(F.col("first_rejection"))
    )
    return with_message.withColumn(
        "correction_prompt", correction_prompt("prompt", "message", "first_sql")
    )


def compute_repair_rates(responses: DataFrame) -> DataFrame:
    """Compute retry outcome counts and the repair rate per first rejection reason, from ``answer_from_attempts`` output."""
    status_by_outcome = {
        "repaired": OK,
        "failed_again": BAD_REQUEST,
        "crashed": INTERNAL_ERROR,
    }
    retried = responses.filter(F.col("attempts_used") == 2)
    counts = retried.groupBy(F.col("first_rejection.reason").alias("first_reason")).agg(
        F.count("*").alias("retried"),
        *(
            F.count_if(F.col("status") == code).alias(outcome)
            for outcome, code in status_by_outcome.items()
        ),
    )
    return counts.withColumn("repair_rate", F.col("repaired") / F.col("retried"))


@built_once
def _rejection_reasons(*sql_columns: str) -> Column:
    """Return an array with the rejection for each SQL column.

    Applying the large expression once over an array halves planning time compared with one copy per attempt.
    """
    return F.transform(
        F.array(*sql_columns),
        lambda sql: F.when(sql.isNotNull(), rejection(sql, "schema_text")),
    )


def _with_response(validated: DataFrame) -> DataFrame:
    error = F.col("error")
    status = (
        F.when(error.isNull(), OK)
        .when(error == "invalid_request", UNPROCESSABLE)
        .when(error == "internal", INTERNAL_ERROR)
        .otherwise(BAD_REQUEST)
    )
    return validated.withColumns(
        {"status": status, "sql_text": F.when(error.isNull(), F.col("checked_sql"))}
    )
