"""Lexical SQL helpers that separate code from literals, quoted identifiers and comments, and track nesting depth.

Repeated regex groups are possessive, so matching takes linear time and constant stack space on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import (
    ColumnOrName,
    any_of,
    built_once,
    let,
    let_all,
)
from sqlassay.functions.text import (
    NON_SPACE,
    SPACE,
    SPACE_CHARS,
    WORD_CHARS,
    WORD_END,
    WORD_START,
    casefold,
    contains_any_word,
    find_all_matches,
    contains_any_substring,
    null_to_empty,
)

QUERY_KEYWORDS = ("select", "with")
WRITE_KEYWORDS = ("insert", "update", "delete")
STATEMENT_KEYWORDS = (
    *QUERY_KEYWORDS,
    *WRITE_KEYWORDS,
    "drop",
    "alter",
    "create",
    "show",
    "describe",
    "explain",
)

# An identifier in the output of ``folded_code``. Case folding can add combining marks to an unquoted identifier.
NAME_CHAR = rf"[{WORD_CHARS}\p{{M}}]"
NAME = f'(?:{NAME_CHAR}++|"[0-9A-F]*+")'

# Characters that open a literal or quoted identifier: in generic SQL, and in the dialect that the schema guard parses.
PLAIN_QUOTES = "'\"`"
DIALECT_QUOTES = PLAIN_QUOTES + "["

# Single-quoted text is a literal after these keywords, and an alias after any other word.
_KEYWORDS_BEFORE_LITERALS = """
    all and any b between binary both by case date default distinct e else escape exists for from glob having ilike in
    interval is leading like limit match n not offset on or qualify regexp rlike select table then time timestamp to
    trailing values when where x zone
""".split()
# Matched against reversed code, so the pattern is anchored and only tried at one position.
_ENDS_IN_VALUE = rf"(?i)^{SPACE}*+(?:\)|(?!(?:{'|'.join(_KEYWORDS_BEFORE_LITERALS)[::-1]}){WORD_END}){NAME_CHAR})"
_COMMENT = r"--[^\n]*+|/\*.*?(?:\*/|\z)"


@built_once
def sql_form(sql: ColumnOrName, quotes: str = PLAIN_QUOTES) -> Column:
    """Validate SQL lexically, without a parser, and return ``struct(statements, well_formed, single_query)``.

    Well-formed SQL is one statement with a known leading keyword, no unclosed quotes or comments, balanced
    parentheses, no FORM typo for FROM, and a SELECT after a leading WITH. A single query must also start with
    SELECT or WITH and contain no write keywords.
    """

    def build_result(
        statement_count: Column, is_valid: Column, is_read_only: Column
    ) -> Column:
        well_formed = (statement_count == 1) & is_valid
        single_query = well_formed & is_read_only
        return F.struct(
            statement_count.alias("statements"),
            well_formed.alias("well_formed"),
            single_query.alias("single_query"),
        )

    def validate(code: Column) -> Column:
        segments = F.split(F.replace(code, F.lit("/*")), ";")
        statement_count = F.size(
            F.filter(segments, lambda segment: segment.rlike(NON_SPACE))
        )
        is_valid = (
            _starts_with_keyword(code, *STATEMENT_KEYWORDS)
            & ~any_of(
                code.endswith(f"{unclosed_marker} ")
                for unclosed_marker in ["/*", *(quote * 2 for quote in quotes)]
            )
            & ~contains_any_word(code, ["form"])
            & (
                ~_starts_with_keyword(code, "with")
                | contains_any_word(code, ["select"])
            )
            & has_balanced_parentheses(code)
        )
        return let_all(
            [
                statement_count,
                is_valid,
                _starts_with_keyword(code, *QUERY_KEYWORDS)
                & ~contains_any_word(code, WRITE_KEYWORDS),
            ],
            build_result,
        )

    return let(mask_sql(sql, quotes), validate)


@built_once
def orders_result(sql: ColumnOrName) -> Column:
    """Return whether a query has a top-level ORDER BY, or null if the SQL isn't a single query."""
    top_level_code = truncate_nesting(mask_sql(sql), depth=0)
    order_by_pattern = f"(?i){WORD_START}order[{SPACE_CHARS}]++by{WORD_END}"
    return F.when(
        sql_form(sql)["single_query"],
        contains_any_substring(sql, ["order"]) & top_level_code.rlike(order_by_pattern),
    )


def mask_sql(sql: ColumnOrName, quotes: str = PLAIN_QUOTES) -> Column:
    """Blank out comments and replace each literal or quoted identifier with its opening quote.

    Null is treated as empty. An unclosed quote leaves two quotes at the end, and an unclosed comment leaves ``/*``.
    """
    opening_quotes = re.escape(quotes)
    quoted_pattern = "|".join(
        f"({re.escape(quote)})[^{_closing_quote(quote)}]*+{_closing_quote(quote)}"
        for quote in quotes
    )
    mask_pattern = rf"(?s)(?=[{opening_quotes}/-])(?:{quoted_pattern}|--[^\n]*+|/\*.*?\*/|([{opening_quotes}]).*|(/\*).*)"
    groups = [*range(1, len(quotes) + 2), len(quotes) + 1, len(quotes) + 2]
    return F.regexp_replace(
        null_to_empty(sql),
        mask_pattern,
        " " + "".join(f"${group}" for group in groups) + " ",
    )


@built_once
def folded_code(sql: ColumnOrName, quotes: str = DIALECT_QUOTES) -> Column:
    return mask_sql_keeping_identifiers(casefold(sql), quotes)


def mask_sql_keeping_identifiers(
    sql: ColumnOrName, quotes: str = DIALECT_QUOTES
) -> Column:
    """Mask literals and comments, and hex-encode quoted identifiers so that patterns can't match their content.

    Literals become a single quote, comments a space, and an unclosed quote a backtick.
    Single-quoted text is treated as an identifier when it follows AS or a value.
    """

    def mask_segments(segments: Column) -> Column:
        def mask_segment(segment: Column, index: Column) -> Column:
            first_char = F.substring(segment, 1, 1)
            previous = F.get(segments, index - 1)
            second_previous = F.get(segments, index - 2)
            follows_identifier = ~previous.rlike(NON_SPACE) & F.substring(
                second_previous, 1, 1
            ).isin(*quotes[1:])
            is_alias = F.coalesce(
                F.reverse(previous).rlike(_ENDS_IN_VALUE) | follows_identifier,
                F.lit(False),
            )
            return (
                F.when(segment.startswith("--") | segment.startswith("/*"), " ")
                .when(~first_char.isin(*quotes), segment)
                .when(segment == first_char, "`")
                .when((first_char == "'") & ~is_alias, "'")
                .otherwise(F.concat(F.lit('"'), F.hex(unquote(segment)), F.lit('"')))
            )

        return F.concat_ws("", F.transform(segments, mask_segment))

    return let(split_sql_segments(sql, quotes), mask_segments)


def split_sql_segments(sql: ColumnOrName, quotes: str = PLAIN_QUOTES) -> Column:
    """Split SQL into code segments, literals, quoted identifiers and comments, stopping at an unclosed ``[``."""
    code_pattern = rf"(?:[^{re.escape(quotes)}/-]++|/(?!\*)|-(?!-))++"
    return find_all_matches(
        sql,
        rf"(?s)({code_pattern}|{_quoted_pattern(quotes)}|{_COMMENT}|.)"
        + r"(?:(?<=\G\[).*)?" * ("[" in quotes),
        1,
    )


def tokenize_sql(sql: ColumnOrName) -> Column:
    """Split SQL into verbatim words, literals, quoted identifiers and symbols, dropping comments and semicolons."""
    token_pattern = f"(?s){_COMMENT}|({_quoted_pattern(PLAIN_QUOTES)}|[{WORD_CHARS}]++|[^;{SPACE_CHARS}])"
    return F.array_remove(find_all_matches(sql, token_pattern, 1), "")


def unquote(quoted_text: Column) -> Column:
    """Return the unescaped content of a literal or quoted identifier."""
    closing_quote = F.substring(quoted_text, -1, 1)
    return F.replace(
        F.substring(quoted_text, 2, F.length(quoted_text) - 2),
        F.repeat(closing_quote, 2),
        closing_quote,
    )


def hex_quoted(name: str) -> str:
    """Hex-encode ``name`` the way ``folded_code`` encodes a quoted identifier."""
    return f'"{name.encode().hex().upper()}"'


def plain_name(name: Column) -> Column:
    """Decode an identifier from ``folded_code``, removing any quotes and hex encoding."""
    return F.when(
        name.startswith('"'), F.unhex(F.replace(name, F.lit('"'))).cast("string")
    ).otherwise(name)


def has_balanced_parentheses(code: Column) -> Column:
    """Return whether parentheses are balanced within every statement."""

    def update_depth(depth: Column, char: Column) -> Column:
        return (
            F.when(char == "(", depth + 1)
            .when(char == ")", F.when(depth > 0, depth - 1))
            .when(depth == 0, 0)
        )

    return F.aggregate(
        find_all_matches(code, "[();]"), F.lit(0), update_depth
    ).eqNullSafe(0)


def truncate_nesting(code: Column, depth: int) -> Column:
    """Remove anything nested deeper than ``depth`` from balanced code, keeping only its opening parenthesis."""
    shallow_segments = F.filter(
        _split_with_depth(code), lambda segment: segment["depth"] <= depth
    )
    return F.concat_ws("", F.sort_array(shallow_segments["piece"])["text"])


def rewrite_nested_parts(code: Column, rewrite: Callable[[Column], Column]) -> Column:
    """Apply ``rewrite`` to every segment of balanced code that is inside parentheses."""

    def rewrite_segment(segment: Column) -> Column:
        text = segment["piece"]["text"]
        return F.struct(
            segment["piece"]["index"],
            F.when(segment["depth"] > 0, rewrite(text)).otherwise(text).alias("text"),
        )

    segments = F.sort_array(F.transform(_split_with_depth(code), rewrite_segment))
    return F.regexp_replace(F.concat_ws("", segments["text"]), r"\)\z", "")


def flatten_nesting(code: Column) -> Column:
    """Flatten balanced code by moving each parenthesised part after its parent and terminating it with ``)``.

    ``a (b (c) d) e`` becomes ``a ( e)b ( d)c)``, so one pattern can match every level at any nesting depth.
    """
    return F.concat_ws("", F.sort_array(_split_with_depth(code))["piece"]["text"])


def _split_with_depth(code: Column) -> Column:
    """Split code after each parenthesis into ``struct(depth, piece(index, text))``, appending ``)`` to the last segment.

    A segment's depth is the number of opening minus closing parentheses before it. Both counts follow from its overall
    index and its index among segments that end in the same parenthesis, which avoids a running sum.
    """

    def compute_depths(segments: Column, paren: str, sign: int) -> Column:
        return F.transform(
            F.filter(segments, lambda segment: segment["text"].endswith(paren)),
            lambda segment, paren_index: F.struct(
                ((paren_index * 2 - segment["index"]) * sign).alias("depth"),
                segment.alias("piece"),
            ),
        )

    segment_texts = find_all_matches(F.concat(code, F.lit(")")), "[^()]*+[()]")
    indexed_segments = F.transform(
        segment_texts,
        lambda text, index: F.struct(index.alias("index"), text.alias("text")),
    )
    return let(
        indexed_segments,
        lambda segments: F.concat(
            compute_depths(segments, "(", 1), compute_depths(segments, ")", -1)
        ),
    )


def _starts_with_keyword(code: Column, *keywords: str) -> Column:
    return code.rlike(f"(?i)^[;{SPACE_CHARS}]*+(?:{'|'.join(keywords)}){WORD_END}")


def _closing_quote(quote: str) -> str:
    return r"\]" if quote == "[" else quote


def _quoted_pattern(quotes: str) -> str:
    """Build a regex for quoted text. Quotes are escaped by doubling, but brackets end at the first ``]``."""
    return "|".join(
        (
            r"\[[^\]]*+\]"
            if quote == "["
            else f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        )
        for quote in quotes
    )
