"""Build model prompts. Training and inference share one template to avoid training-serving skew."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, as_column, map_lookup
from sqlassay.functions.text import escape_quotes, null_to_empty, strip

# Trained adapters and clients depend on this exact wording; {} is a field placeholder.
PROMPT_TEMPLATE = (
    "### Instruction:\n{}\n\n### Request:\n{}\n\n### Schema:\n{}\n\n### SQL:\n"
)
SOURCE_INSTRUCTION = "Generate a read-only SQL query using the request and database schema. Return only SQL."
BENCHMARK_INSTRUCTION = "Generate a read-only SQL query. Return only the SQL query."
EVIDENCE_TEMPLATE = "{}\nEvidence: {}"
TEMPLATE_SQL = "SELECT * FROM example_table WHERE description LIKE '%{}%';"
REPAIR_TEMPLATE = (
    "{}\nThe previous SQL failed validation: {} Correct it using only tables and columns in the supplied schema. "
    "Previous SQL: {}\nReturn only the corrected SQL."
)
REJECTION_MESSAGES = {
    "empty": "Generated SQL is empty.",
    "unsupported": "Generated SQL is unsafe or unsupported for this assistant.",
    "unsafe": "Unsafe SQL action detected.",
    "bad_schema": "The supplied schema could not be read as table definitions.",
    "not_query": "The SQL is not a single well-formed read-only query.",
    "unknown_table": "The schema has no table '{}'.",
    "unknown_column": "The column or qualifier '{}' does not match the schema.",
}


def fill_template(template: str, *fields: ColumnOrName) -> Column:
    """Substitute the fields verbatim into the ``{}`` placeholders. The result is null if any field is null."""
    first, *rest = template.split("{}")
    parts = [
        part
        for field, text in zip(fields, rest, strict=True)
        for part in (field, F.lit(text))
    ]
    return F.concat(F.lit(first), *parts)


def build_prompt(
    instruction: ColumnOrName = "instruction",
    request: ColumnOrName = "input_text",
    schema: ColumnOrName = "schema_text",
) -> Column:
    return fill_template(PROMPT_TEMPLATE, instruction, request, schema)


def question_with_evidence(question: ColumnOrName, evidence: ColumnOrName) -> Column:
    """Return the stripped question, with the evidence appended unless it is null or empty."""
    stripped_question = strip(question)
    return F.when(
        as_column(evidence) != "",
        fill_template(EVIDENCE_TEMPLATE, stripped_question, evidence),
    ).otherwise(stripped_question)


def template_sql(request: ColumnOrName) -> Column:
    """Build the placeholder SQL returned when no model is configured."""
    return fill_template(TEMPLATE_SQL, escape_quotes(strip(request), "'"))


def rejection_message(rejection: Column) -> Column:
    """Format a ``grounding.rejection`` as a message that tells the model what to fix."""
    return F.replace(
        map_lookup(REJECTION_MESSAGES, rejection["reason"]),
        F.lit("{}"),
        null_to_empty(rejection["name"]),
    )


def correction_prompt(
    request: ColumnOrName, message: ColumnOrName, previous_sql: ColumnOrName
) -> Column:
    return fill_template(REPAIR_TEMPLATE, strip(request), message, previous_sql)
