"""Reference implementations of request handling. A function named after a query returns its expected rows."""

from __future__ import annotations

from tests.brute_force import names, text
from tests.brute_force.corpus import group_by_key
from tests.brute_force.evaluation import render_template_sql
from tests.helpers import load


def load_distinct_requests(data_dir):
    return {
        request.request_id: request for request in load(data_dir, "sql_requests")
    }.values()


def _build_validated_response(sql, request):
    reason = text.keyword_reason(sql) or names.verdict(sql.strip(), request.schema_text)
    return (
        (200, None, sql.strip()) if reason in ("ok", "skipped") else (400, reason, None)
    )


def _refusal(request):
    if (
        not request.prompt
        or request.prompt[4000:]
        or (request.schema_text or "")[4000:]
    ):
        return 422, "invalid_request", None
    return (400, "empty_input", None) if text.blank(request.prompt) else None


def _respond_without_model(request):
    if _refusal(request):
        return _refusal(request)
    return _build_validated_response(
        (
            render_template_sql(request.prompt)
            if request.model_response is None
            else request.model_response
        ),
        request,
    )


def serve_template_requests(data_dir):
    return [
        (request.request_id, *_respond_without_model(request))
        for request in load_distinct_requests(data_dir)
    ]


def stream_serve_requests(data_dir):
    return [
        (row.request_id, row.received_at, *_respond_without_model(row))
        for row in load_distinct_requests(data_dir)
    ]


def build_attempt_logs(data_dir):
    """Yield each request with a (candidate SQL, response) pair for every model attempt it requires."""
    raw_outputs = {
        (attempt.request_id, attempt.attempt): attempt.raw_text
        for attempt in load(data_dir, "model_attempts")
    }
    for request in load_distinct_requests(data_dir):
        log = []
        needs_model = not _refusal(request) and request.model_response is None
        while (
            needs_model
            and len(log) < 2
            and all(response[0] == 400 for _, response in log)
        ):
            raw_text = raw_outputs.get((request.request_id, len(log) + 1))
            sql = text.candidate(raw_text)
            log.append(
                (
                    sql,
                    (
                        (500, "internal", None)
                        if raw_text is None
                        else _build_validated_response(sql, request)
                    ),
                )
            )
        yield request, log


def serve_model_requests(data_dir):
    for request, log in build_attempt_logs(data_dir):
        yield request.request_id, *(
            log[-1][1] if log else _respond_without_model(request)
        ), len(log)


def repair_yield(data_dir):
    retried_logs = [log for _, log in build_attempt_logs(data_dir) if len(log) == 2]
    for reason, logs in group_by_key(retried_logs, lambda log: log[0][1][1]).items():
        statuses = [log[1][1][0] for log in logs]
        yield reason, len(logs), *map(statuses.count, (200, 400, 500)), statuses.count(
            200
        ) / len(logs)


def stream_generator_requests(data_dir):
    for request in load_distinct_requests(data_dir):
        response = _respond_without_model(request)
        attempts = (
            0
            if _refusal(request) or request.model_response is not None
            else 1 + (response[0] == 400)
        )
        yield request.request_id, request.received_at, *response, attempts
