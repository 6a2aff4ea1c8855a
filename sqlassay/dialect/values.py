"""Translate the dialect's type coercions between numbers, strings and booleans to Spark SQL.

The dialect coerces any operand implicitly, and a result column may hold both numbers and strings. Spark has one type
per column, so such a column is a ``MIXED`` struct, which sorts and groups as the dialect does: numbers before strings.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from sqlassay.dialect.tokens import DialectError

NULL, NUMBER, TRUTH, TEXT, TIME, BLOB, MIXED = (
    "null number truth text time blob mixed".split()
)

# A conversion may repeat its operand, so the generated SQL can grow exponentially with nesting depth.
MAX_EXPRESSION_LENGTH = 500_000

COLLATIONS = {
    "collate binary": "{}",
    "collate nocase": f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')",
    "collate rtrim": "rtrim({})",
}

# Maps Spark type name prefixes to value kinds. Any other type is treated as a number.
_SPARK_TYPE_TO_KIND = {
    "boolean": TRUTH,
    "string": TEXT,
    "date": TIME,
    "timestamp": TIME,
    "binary": BLOB,
    "struct": MIXED,
}
_LEADING_INTEGER = r"^\s*([+-]?\d+)"
_LEADING_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
_LEADING_REAL = r"^\s*[+-]?(?:\d+\.|\.\d|\d+[eE][+-]?\d|0*[1-9]\d{19})"
_NUMERIC_TEXT = _LEADING_NUMBER + r"\s*$"
_ALWAYS, _NEVER = "true", "false"


class Value(NamedTuple):
    """A SQL expression that is safe to use as an operand of any operator. ``kind`` is None until it is inferred."""

    sql: str
    kind: str | None = None
    constant: int | float | str | None = None
    # Columns and casts have type affinity: they coerce the other side of a comparison to their kind.
    has_affinity: bool = False
    # Strings are parsed as integers unless known to hold fractions. This expression raises the error that signals one.
    on_fraction: str | None = None
    # A cheaper form of a boolean expression, for contexts that treat false and null alike.
    condition: str | None = None
    # The SQL condition under which the value is an integer, if its Spark type doesn't determine that.
    integer_if: str | None = None


NULL_VALUE = Value("NULL", NULL)


def kind_from_spark_type(spark_type: str) -> str:
    return next(
        (
            kind
            for prefix, kind in _SPARK_TYPE_TO_KIND.items()
            if spark_type.lower().startswith(prefix)
        ),
        NUMBER,
    )


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_expression_length(sql: str) -> str:
    if len(sql) > MAX_EXPRESSION_LENGTH:
        raise DialectError("An expression is nested too deeply.")
    return sql


def constant(value: float | str) -> Value:
    if isinstance(value, str):
        return Value(quote_literal(value), TEXT, value)
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return Value(f"{value}L", NUMBER, value)
    return Value(f"{float(value)!r}D", NUMBER, float(value))


def parse_leading_number(text: str) -> int | float:
    """Parse the numeric prefix of a string, or return 0 if it has none."""
    if not (match := re.match(_LEADING_NUMBER, text, re.ASCII)):
        return 0
    return (
        float(match[1])
        if re.match(_LEADING_REAL, text, re.ASCII)
        else int(Decimal(match[1]))
    )


def as_text(value: Value) -> str:
    """Convert a value to a string. Reals are formatted with 15 significant digits and always have a decimal point."""
    sql = value.sql
    if value.kind == TEXT:
        return sql
    if value.kind == MIXED:
        integer_sql = (
            f"if({value.integer_if}, {sql}.whole, NULL)"
            if value.integer_if
            else f"{sql}.whole"
        )
        return f"coalesce({sql}.text, string({integer_sql}), {as_text(Value(f'{sql}.number', NUMBER))})"
    if value.kind != NUMBER or isinstance(value.constant, int):
        return f"string({as_number(value) if value.kind == TRUTH else sql})"
    formatted = f"replace(nullif(format_string('%.15g', double({sql}) + 0D), 'null'), 'Infinity', 'Inf')"
    real_text = rf"regexp_replace(regexp_replace({formatted}, r'(\.\d+?)0+(e|$)', '$1$2'), r'^-?\d+$', '$0.0')"
    if value.integer_if:
        return f"if({value.integer_if}, string(bigint({sql})), {real_text})"
    return f"if(typeof({sql}) = 'double', {real_text}, string({sql}))"


def as_number(value: Value) -> str:
    """Convert a value to a 64-bit integer or a real."""
    if isinstance(value.constant, str):
        return constant(parse_leading_number(value.constant)).sql
    if value.kind == NUMBER:
        return f"({value.sql} * 1L)" if value.constant is None else value.sql
    if value.kind in (NULL, TRUTH):
        return f"bigint({value.sql})"
    if value.on_fraction is None:
        return as_real(value)
    return f"if({as_text(value)} RLIKE {quote_literal(_LEADING_REAL)}, {value.on_fraction}, {as_integer(value)})"


def as_ordinal(value: Value) -> str:
    """Render a column or row position. Spark only accepts 32-bit integer literals as positions."""
    return str(value.constant) if isinstance(value.constant, int) else value.sql


def as_integer(value: Value) -> str:
    if value.kind == MIXED:
        return f"coalesce({value.sql}.whole, bigint({value.sql}.number), {as_integer(_text_part(value))})"
    return f"bigint({_extract_numeric_prefix(value, _LEADING_INTEGER)})"


def as_real(value: Value) -> str:
    if value.kind == MIXED:
        return f"coalesce({value.sql}.number, {as_real(_text_part(value))})"
    return f"double({_extract_numeric_prefix(value, _LEADING_NUMBER)})"


def is_numeric_text(value: Value) -> str:
    return f"{as_text(value)} RLIKE {quote_literal(_NUMERIC_TEXT)}"


def is_integer(value: Value) -> str:
    """Return a SQL condition that is true if the value coerces to an integer rather than a real."""
    if value.constant is not None:
        number = (
            parse_leading_number(value.constant)
            if isinstance(value.constant, str)
            else value.constant
        )
        return _ALWAYS if isinstance(number, int) else _NEVER
    if value.integer_if or value.kind in (NULL, TRUTH):
        return value.integer_if or _ALWAYS
    if value.kind == NUMBER:
        return f"(typeof({value.sql}) <> 'double')"
    return f"({as_text(value)} NOT RLIKE {quote_literal(_LEADING_REAL)})"


def all_integers(operands: Sequence[Value]) -> str | None:
    """Return the ``integer_if`` condition for a result that is an integer when all its operands are."""

    def has_dynamic_type(value: Value) -> bool:
        has_fractions = (
            value.kind not in (NULL, NUMBER, TRUTH) and value.on_fraction is None
        )
        return value.constant is None and (
            has_fractions or value.integer_if is not None
        )

    if not any(map(has_dynamic_type, operands)) or _NEVER in (
        integer_checks := [*map(is_integer, operands)]
    ):
        return None
    return check_expression_length(f"({' AND '.join(integer_checks)})")


def conditional_value(
    sql: str, kind: str, conditions: Sequence[str], results: Sequence[Value]
) -> Value:
    """Build the ``Value`` for ``sql``, which yields the result of the first true condition, or a trailing default."""
    integer_checks = [*map(is_integer, results)]
    checks_differ = (
        len(
            {
                check
                for check, result in zip(integer_checks, results)
                if result.kind != NULL
            }
        )
        > 1
    )
    if kind != MIXED and not (
        kind == NUMBER
        and (checks_differ or any(result.integer_if for result in results))
    ):
        return Value(sql, kind)
    return Value(
        sql,
        kind,
        integer_if=check_expression_length(build_case_when(conditions, integer_checks)),
    )


def build_case_when(conditions: Sequence[str], results: Sequence[str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {result}"
        for condition, result in zip(conditions, results)
    )
    return f"(CASE {branches} ELSE {[*results, 'NULL'][len(conditions)]} END)"


def as_sum_operand(value: Value) -> Value:
    """Coerce a value for SUM, which treats any string other than a plain integer as a real."""
    if value.kind != TEXT:
        return Value(as_number(value), NUMBER, integer_if=all_integers([value]))
    is_plain_integer = rf"({value.sql} RLIKE r'{_LEADING_INTEGER}\s*$')"
    if value.on_fraction is None:
        return Value(as_real(value), NUMBER, integer_if=is_plain_integer)
    return Value(
        f"if(NOT {is_plain_integer}, {value.on_fraction}, {as_integer(value)})", NUMBER
    )


def as_boolean(value: Value) -> str:
    return (
        (value.condition or value.sql)
        if value.kind == TRUTH
        else f"({as_real(value)} <> 0)"
    )


def convert_ascii_case(sql: str, upper: bool = False) -> str:
    alphabets = [string.ascii_uppercase, string.ascii_lowercase]
    return f"translate({sql}, '{alphabets[upper]}', '{alphabets[not upper]}')"


def apply_collation(value: Value, collation: str | None) -> Value:
    """Normalize a string for comparison under one of the ``COLLATIONS``."""
    if collation is None or value.kind != TEXT:
        return value
    return value._replace(sql=COLLATIONS[collation].format(value.sql))


def unify_types(values: Sequence[Value]) -> tuple[list[str], str]:
    """Cast values to a common type that keeps numbers and strings distinct. Return the expressions and their kind."""
    kinds = {value.kind for value in values} - {NULL}
    if len(kinds) <= 1:
        return [value.sql for value in values], min(kinds, default=NULL)
    if BLOB in kinds:
        raise DialectError("A blob can't stand beside values of another kind.")
    for kind, compatible_kind, convert in (
        (NUMBER, TRUTH, as_number),
        (TEXT, TIME, as_text),
    ):
        if kinds == {kind, compatible_kind}:
            return [*map(convert, values)], kind
    return [*map(_as_mixed, values)], MIXED


def coerce_for_comparison(values: Sequence[Value]) -> list[str]:
    """Coerce comparison operands. A string never equals a number unless a column or cast applies its type affinity."""
    kinds = {value.kind for value in values} - {NULL}
    affinities = {value.kind for value in values if value.has_affinity}
    if (
        len(kinds) <= 1
        or kinds == {TIME, TEXT}
        and all(_may_be_time(value) for value in values)
    ):
        return [value.sql for value in values]
    if affinities & {NUMBER, TRUTH, MIXED}:
        return unify_types([*map(_apply_numeric_affinity, values)])[0]
    return (
        [*map(as_text, values)] if affinities & {TEXT, TIME} else unify_types(values)[0]
    )


def _text_part(mixed: Value) -> Value:
    return Value(f"{mixed.sql}.text", TEXT)


def _extract_numeric_prefix(value: Value, pattern: str) -> str:
    if value.kind in (NULL, NUMBER, TRUTH):
        return value.sql
    return f"regexp_replace(regexp_extract({as_text(value)}, {quote_literal(pattern)}), '^$', '0')"


def _as_mixed(value: Value) -> str:
    if value.kind in (NULL, MIXED):
        return value.sql
    text, number = (
        ("NULL", as_number(value))
        if value.kind in (NUMBER, TRUTH)
        else (as_text(value), "bigint(NULL)")
    )
    integer_sql = f"if({number} % 1 = 0, try_cast({number} AS BIGINT), NULL)"
    fields = (
        f"'text', string({text}), 'number', double({number}), 'whole', {integer_sql}"
    )
    return f"if({value.sql} IS NULL, NULL, named_struct({fields}))"


def _apply_numeric_affinity(value: Value) -> Value:
    if value.kind != TEXT:
        return value
    if value.constant is not None:
        return (
            constant(parse_leading_number(value.constant))
            if re.match(_NUMERIC_TEXT, value.constant, re.ASCII)
            else value
        )
    number = _as_mixed(Value(as_real(value), NUMBER))
    return Value(f"if({is_numeric_text(value)}, {number}, {_as_mixed(value)})", MIXED)


def _may_be_time(value: Value) -> bool:
    """Return whether a value can be compared as a datetime. String columns and non-date literals compare as strings."""
    if value.constant is None:
        return value.kind != TEXT or not value.has_affinity
    try:
        return bool(datetime.fromisoformat(value.constant)) and value.constant[4] == "-"
    except ValueError:
        return False
