"""Jobs that process a batch of generation requests and write one response per request.

With ``explain``, responses also include the reason a request was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sqlassay.operators import serving
from sqlassay.operators.generation import GeneratorLoader
from sqlassay.sources.outputs import Run, start_run


def serve_without_model(
    requests: DataFrame, output_dir: str, explain: bool = False
) -> Run:
    """Validate the SQL supplied with each request, falling back to the template if there is none."""
    return _publish_responses(
        serving.answer_from_template(serving.deduplicate_requests(requests)),
        output_dir,
        "template",
        explain,
    )


def serve_from_attempts(
    requests: DataFrame, attempts: DataFrame, output_dir: str, explain: bool = False
) -> Run:
    """Answer each request from its logged generation attempts."""
    return _publish_responses(
        serving.answer_from_attempts(requests, attempts),
        output_dir,
        "attempts",
        explain,
    )


def serve_with_generator(
    requests: DataFrame,
    load_generator: GeneratorLoader,
    output_dir: str,
    explain: bool = False,
) -> Run:
    """Call a generator for each request that needs SQL, retrying once with a repair prompt if the SQL is rejected."""
    answered_df = serving.answer_from_generator(
        serving.deduplicate_requests(requests), load_generator
    )
    return _publish_responses(answered_df, output_dir, "generator", explain)


def _publish_responses(
    answered_df: DataFrame, output_dir: str, answered_by: str, explain: bool
) -> Run:
    columns = [name for name in serving.RESPONSE_COLUMNS if name in answered_df.columns]
    run = start_run(answered_df.sparkSession, output_dir)
    responses = run.write_table(
        "responses", serving.select_response_columns(answered_df, columns, explain)
    )
    return run.publish({"answered_by": answered_by}, responses)
