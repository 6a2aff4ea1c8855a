"""Normalise a query into a line of space-separated tokens, so that regexes can determine each identifier's role.

Keywords are upper-cased, identifiers are case-folded, each list of constants becomes ``?``, and syntax that references
no table or column is dropped. ``Select T.a From t Left Join u Using (k) Where d > Date '2020-01-01' Order By 1, 2``
becomes::

    SELECT t.a FROM t JOIN u USING ( k ) WHERE d > ? BY ?
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import ColumnOrName, let, let_all
from sqlassay.functions.sql_text import (
    NAME,
    NAME_CHAR,
    folded_code,
    mask_sql_keeping_identifiers,
)
from sqlassay.functions.text import SPACE, find_all_matches

# Keywords that define query structure, and keywords that are treated as constants.
KEYWORDS = """
    all and as asc between by case collate desc distinct else end escape except for from glob having ilike in
    intersect is join like limit not on or over qualify regexp rlike select then union using values when where with
""".split()
CONSTANT_KEYWORDS = (
    "null true false isnull notnull current_date current_time current_timestamp".split()
)
# These keywords always follow a complete expression. Where an operand is expected, they are identifiers.
_NON_NEGATABLE_KEYWORDS = "asc desc end for over qualify".split()
_TRAILING_KEYWORDS = [*_NON_NEGATABLE_KEYWORDS, *"glob ilike like regexp rlike".split()]
_TOKENS_BEFORE_VALUES = [
    *"(,=<>+-*/%|",
    *"and as between by case distinct else having on or select then when where".split(),
]

# An identifier in the token line: quoted or unquoted, and optionally qualified.
PATH = r'[a-z_"\d\P{ASCII}]\S*+'

_NUMBER = r"0x[0-9a-f]++|(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"
_PARAMETER = rf"[:@$]{NAME_CHAR}++"
_CONSTANT = (
    rf"[benx]?'|(?:{_NUMBER}|{'|'.join(CONSTANT_KEYWORDS)})(?!{NAME_CHAR})|{_PARAMETER}"
)
_DOTTED_NAME = rf"{NAME}(?:{SPACE}*+\.(?!\d){SPACE}*+(?:{NAME}|\*))*+"
# Group 1 captures a name or punctuation, and is empty for constants.
_TOKEN = rf"(?! )(?:(?:{_CONSTANT})(?:, ?(?:{_CONSTANT}))*+|({_DOTTED_NAME}|::|(?!\.)\p{{Punct}}))"
_DOT = rf"{SPACE}*\.{SPACE}*"

_NAME_LIST = rf"\( {PATH}(?: , {PATH})*+ \)"
_TIME_UNIT = (
    "(?:year|quarter|month|week|day|hour|minute|second|millisecond|microsecond)s?"
)
_JOIN_KIND = "(?:natural|inner|cross|left|right|full|outer|semi|anti)"
_FRAME_BOUND = rf"(?:(?:(?:unbounded|interval|{_TIME_UNIT}|[-+*/%()?]) )++(?:preceding|following)|current row)"
_WINDOW_PART = r"(?:(?:partition|order) BY|rows|range|groups|\))"
_TIME_UNIT_FUNCTIONS = (
    "(?:timestampdiff|timestampadd|timediff|datediff|dateadd|date_diff|date_add)"
)

# Phrases made of contextual keywords, so that ``date``, ``rows`` or ``first`` can be column names elsewhere.
# They are removed, except for the single capture group.
_PHRASES = (
    # joins and CTEs
    rf"{_JOIN_KIND}(?=(?: {_JOIN_KIND}){{0,3}} JOIN)|lateral(?= \()|indexed BY {PATH}|NOT indexed",
    rf"(?<=WITH )recursive|(?:NOT )?materialized(?= \()|{_NAME_LIST}(?= AS (?:NOT |materialized |\())",
    # grouping and sorting
    r"[a-z]++(?= BY)|grouping sets|WITH (?:rollup|cube|ties)(?! AS)|within group",
    rf"nulls (?:first|last)|COLLATE {PATH}|(?<=SELECT )top \?",
    # windows
    rf"OVER {PATH}|(?<=(?:OVER|AS) \( ){PATH}(?= {_WINDOW_PART} )|(?:ignore|respect) nulls",
    rf"(?:rows|range|groups) (?:BETWEEN {_FRAME_BOUND} AND )?{_FRAME_BOUND}",
    r"exclude (?:no others|current row|ties|group(?! BY))",
    # casts, dates and times
    rf":: {PATH}(?: \( \? \))?|(?:date|time|timestamp)(?= \?)|(?:WITH|without) time zone|at time zone \?",
    rf"interval(?: -)?( \?)(?: {_TIME_UNIT}(?: to {_TIME_UNIT})?)?",
    rf"{_TIME_UNIT}(?<= {_TIME_UNIT_FUNCTIONS} \( [a-z]{{3,12}}) ,(?! \S++ \))",
    # operators and functions with special keyword syntax
    r"DISTINCT FROM|similar to|match(?= \?)|(?<= extract \( )\S++ FROM|(?<= trim \( )(?:both|leading|trailing)",
)
_PAGING = r"offset \?(?: rows?)?|fetch (?:first|next)(?: \?)? rows?(?: only)?"
_WINDOW_DEFINITION = rf"window {PATH} AS|, {PATH} AS(?= \( (?:BY|\)))"

_REWRITES = (
    (_DOT, "."),
    (f" (?:{'|'.join(_PHRASES)})(?= )", "$1"),
    # Like LIMIT, these only matter because they terminate the preceding clause.
    (f" (?:{_PAGING}|{_WINDOW_DEFINITION})(?= )", " LIMIT"),
    # Drop the column list of a derived table, as in ``(...) AS v (x, y)``.
    (rf"( \)(?: AS)? (?!filter ){PATH}) {_NAME_LIST}", "$1"),
    # ``a IN u`` references the table ``u``, but ``position(a IN b)`` references the column ``b``.
    (rf"( position \((?: (?!IN |FROM |position )\S++)*+) IN(?= {PATH})", "$1 ,"),
    (rf" IN ({PATH})(?! \()", " IN ( JOIN $1 )"),
    # Drop redundant parentheses around tables, as in ``FROM (t, u AS x)``.
    (rf"\((?<=(?:FROM|JOIN) \() ({PATH}(?: {PATH}| AS| ,)*+) \)", "$1"),
)


def token_line(sql: ColumnOrName) -> Column:
    """Return the normalised token line, with a space before and after every token."""

    def normalise_token(token: Column, previous: Column) -> Column:
        is_negated = token.isin(_NON_NEGATABLE_KEYWORDS) & (previous == "not")
        is_keyword = token.isin(KEYWORDS) & ~(
            is_negated
            | token.isin(_TRAILING_KEYWORDS) & previous.isin(_TOKENS_BEFORE_VALUES)
        )
        return (
            F.when(token == "", "?").when(is_keyword, F.upper(token)).otherwise(token)
        )

    def normalise_tokens(tokens: Column) -> Column:
        return F.transform(
            tokens,
            lambda token, index: normalise_token(token, F.get(tokens, index - 1)),
        )

    line = F.concat_ws(
        " ",
        F.lit(""),
        let(find_all_matches(folded_code(sql), _TOKEN, 1), normalise_tokens),
        F.lit(""),
    )
    for pattern, replacement in _REWRITES:
        line = F.regexp_replace(line, pattern, replacement)
    return line


def original_name_at(sql: ColumnOrName, position: Column) -> Column:
    """Return the identifier at ``position`` in the space-split token line, with its original case.

    The token line omits some phrases, so the identifier is located in the query by its occurrence index. If an omitted
    phrase contains the same word, the upper-case occurrence is assumed to be the keyword.
    """

    def find_original_name(
        line_tokens: Column, folded_tokens: Column, original_tokens: Column
    ) -> Column:
        name = F.get(line_tokens, position)
        matches = F.filter(
            original_tokens,
            lambda _, index: F.regexp_replace(F.get(folded_tokens, index), _DOT, ".")
            == name,
        )
        occurrence_count = F.size(F.filter(line_tokens, lambda token: token == name))
        occurrence_index = F.size(
            F.filter(
                line_tokens, lambda token, index: (token == name) & (index < position)
            )
        )
        non_keyword_matches = F.filter(matches, lambda token: token != F.upper(token))
        original_name = F.get(
            F.when(
                F.size(non_keyword_matches) == occurrence_count, non_keyword_matches
            ).otherwise(matches),
            occurrence_index,
        )
        return F.regexp_replace(F.coalesce(original_name, name), _DOT, ".")

    token_arrays = (
        find_all_matches(code, f"(?i){_TOKEN}", 1)
        for code in (folded_code(sql), mask_sql_keeping_identifiers(sql))
    )
    return let_all([F.split(token_line(sql), " "), *token_arrays], find_original_name)
