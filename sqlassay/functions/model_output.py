"""Extract SQL from raw model output, which often includes code fences and a hallucinated follow-up prompt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, built_once
from sqlassay.functions.text import SPACE, WORD_END, null_to_empty, strip

# The heading that starts a follow-up prompt, and a Markdown code fence with its body as group 1.
CONTINUATION_PATTERN = f"(?:Human:{SPACE}*+)?###{SPACE}*+Instruction:"
CODE_FENCE_PATTERN = "```(?:sql)?(.*?)```"


@built_once
def sql_candidate(output: ColumnOrName) -> Column:
    """Drop any continuation and return the first complete code fence's body, or else all text; stripped, never null."""
    text = null_to_empty(output)
    extracted = F.regexp_replace(
        _strip_continuation(output), f"(?isu)^.*?{CODE_FENCE_PATTERN}.*", "$1"
    )
    return strip(
        F.when(text.contains("```") | text.contains("###"), extracted).otherwise(text)
    )


def has_continuation(output: ColumnOrName) -> Column:
    return null_to_empty(output).rlike(f"(?iu){CONTINUATION_PATTERN}")


def has_code_fence(output: ColumnOrName) -> Column:
    """Check whether a complete code fence appears before any continuation."""
    return _strip_continuation(output).rlike(f"(?isu){CODE_FENCE_PATTERN}")


def looks_like_sql(answer: ColumnOrName) -> Column:
    """Check whether a gold answer starts with SELECT or WITH, in which case it is scored as SQL rather than prose."""
    return null_to_empty(answer).rlike(f"(?iu)^{SPACE}*+(?:select|with){WORD_END}")


def _strip_continuation(output: ColumnOrName) -> Column:
    text = null_to_empty(output)
    return F.when(
        text.contains("###"),
        F.regexp_replace(text, f"(?isu){CONTINUATION_PATTERN}.*", ""),
    ).otherwise(text)
