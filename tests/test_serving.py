"""Tests for request handling with logged attempts and a live generator. All requests and model output are synthetic."""

from __future__ import annotations

from sqlassay.functions.prompts import REJECTION_MESSAGES
from sqlassay.jobs.serving import serve_with_generator, serve_without_model
from sqlassay.plans import serving as plans
from tests.brute_force import names
from tests.brute_force import serving as slow
from tests.helpers import assert_same_rows, table


def test_correction_prompts_explain_each_rejected_first_attempt(spark, data_dir):
    prompts_by_id = {
        row.request_id: row
        for row in plans.correction_prompts(spark, data_dir).collect()
    }
    retried = [
        (request, *attempts[0])
        for request, attempts in slow.build_attempt_logs(data_dir)
        if len(attempts) == 2
    ]
    assert set(prompts_by_id) == {request.request_id for request, _, _ in retried}
    for request, sql, (_, reason, _) in retried:
        row = prompts_by_id[request.request_id]
        violations = names.violations(sql, request.schema_text)
        unknown_names = [
            name
            for kind, name in violations
            if (kind == "table") == (reason == "unknown_table")
        ]
        assert (row.reason, row.previous_sql) == (reason, sql)
        assert row.message in [
            REJECTION_MESSAGES[reason].format(name) for name in unknown_names or [""]
        ]
        assert row.correction_prompt.startswith(
            f"{request.prompt.strip()}\nThe previous SQL failed validation: {row.message} "
        )
        assert row.correction_prompt.endswith(
            f" Previous SQL: {sql}\nReturn only the corrected SQL."
        )


def test_every_rejection_is_explained(spark, data_dir):
    rejections_by_id = {
        row.request_id: row
        for row in plans.explain_rejections(spark, data_dir).collect()
    }
    responses = slow.serve_model_requests(data_dir)
    expected_errors = {
        request_id: error
        for request_id, status, error, *_ in responses
        if status == 400
    }
    assert {
        request_id: row.error for request_id, row in rejections_by_id.items()
    } == expected_errors
    for request, attempts in slow.build_attempt_logs(data_dir):
        if row := rejections_by_id.get(request.request_id):
            sql = attempts[-1][0] if attempts else request.model_response
            assert row.detail and (row.kind is not None) == row.error.startswith(
                "unknown"
            )
            if row.kind:
                assert (row.kind, row.offender.casefold()) in names.violations(
                    sql, request.schema_text
                )
                assert row.offender in sql and f" '{row.offender}'" in row.detail


def test_template_responses_include_error_detail_when_requested(spark, tmp_path):
    queries = ["SELECT S.Keel FROM Ships s", "SELECT id FROM ships", "SELECT 1"]
    requests = [
        (i, None, "Any.", "ships()" if i == 2 else "ships(id)", sql)
        for i, sql in enumerate(queries)
    ]
    responses_df = serve_without_model(
        table(spark, "sql_requests", requests), tmp_path, explain=True
    ).rows
    assert [row.detail for row in responses_df.orderBy("request_id").collect()] == [
        "Generated SQL references unknown column 'Keel' on table 'ships'.",
        None,
        "Each schema table must define at least one column",
    ]


def test_live_generator_retries_once_and_masks_internal_errors(spark, tmp_path):
    def generate(record):
        request, _, feedback = record["input"].partition("\n")
        if request == "crash" or (request == "late crash" and feedback):
            raise RuntimeError("internal detail")
        is_corrected = request == "mend" and "'keel'" in feedback
        return (
            "```sql\nSELECT id FROM ships\n```"
            if request == "good" or is_corrected
            else "SELECT keel FROM ships"
        )

    prompts = [" good ", "mend", "stubborn", "crash", "late crash", " "]
    requests = [
        (i, None, prompt, "ships(id)", None) for i, prompt in enumerate(prompts)
    ] + [(9, None, "crash", None, "SELECT 1")]
    run = serve_with_generator(
        table(spark, "sql_requests", requests * 2), lambda: generate, tmp_path
    )
    expected = [
        (0, 200, None, "SELECT id FROM ships", 1),
        (1, 200, None, "SELECT id FROM ships", 2),
        (2, 400, "unknown_column", None, 2),
        (3, 500, "internal", None, 1),
        (4, 500, "internal", None, 2),
        (5, 400, "empty_input", None, 0),
        (9, 200, None, "SELECT 1", 0),
    ]
    assert_same_rows(run.table("responses"), expected)


def test_template_generator_matches_reference_template_responses(spark, data_dir):
    responses_df = plans.serve_generator_requests(spark, data_dir).drop("attempts_used")
    assert_same_rows(responses_df, slow.serve_template_requests(data_dir))
