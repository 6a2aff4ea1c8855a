"""Translate SQLite's numeric operators and functions to Spark SQL.

SQLite returns null where Spark returns NaN. It also distinguishes integers from reals per row: ``IIF(c, 7, 0.5) / 2``
is 3 or 0.25. Spark stores both in a floating-point column, so values carry a predicate (``integer_if``) that is true
for the integer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from sqlassay.dialect.values import (
    MIXED,
    NULL,
    NUMBER,
    TRUTH,
    Value,
    all_integers,
    as_integer,
    as_number,
    as_real,
    check_expression_length,
    constant,
    is_numeric_text,
    parse_leading_number,
)

# Operator precedence levels, from lowest to highest. All operators are left-associative.
BITWISE, SUMS, PRODUCTS = LEVELS = ("&", "|", "<<", ">>"), ("+", "-"), ("*", "/", "%")

# SQL templates for floating-point functions, keyed by (name, argument count).
REAL_FUNCTIONS = {
    **{
        (f"{arc}{name}", 1): f"{arc}{name}({{}})"
        for arc in ("", "a")
        for name in "sin cos tan sinh cosh tanh".split()
    },
    **{
        (name, 1): name + "({})"
        for name in "degrees exp ln log10 log2 radians sqrt".split()
    },
    **{(name, 2): name + "({}, {})" for name in ("atan2", "pow", "power")},
    ("log", 1): "log10({})",
    ("log", 2): "log(if({0} > 1, {0}, NULL), {1})",
    ("mod", 2): "try_mod({}, {})",
    ("pi", 0): "pi()",
}
# Rounding functions that preserve the input type (integer or real).
ROUNDING_FUNCTIONS = {
    "ceil": "ceil",
    "ceiling": "ceil",
    "floor": "floor",
    "trunc": "bigint",
}

_MAX_DIGITS = 30


def apply_operators(first: Value, operations: Sequence[tuple[str, Value]]) -> Value:
    """Apply operators of equal precedence. Division by zero returns null; modulo truncates its operands to integers."""
    if operations[0][0] in BITWISE:
        return _apply_bitwise_operators(first, operations)
    sql, operands = as_number(first), [first]
    for operator, operand in operations:
        operands.append(operand)
        number = as_number(operand)
        if operator in ("+", "-", "*"):
            sql = f"{sql} {operator} {number}"
        elif operator == "%":
            sql = check_expression_length(
                f"(bigint({sql}) % nullif(bigint({number}), 0) + 0 * ({sql}) * {number})"
            )
        elif operator == "/" and (is_int_division := all_integers(operands)):
            divisor = f"nullif({number}, 0)"
            sql = check_expression_length(
                f"if({is_int_division}, bigint({sql}) DIV bigint({divisor}), {sql} / {divisor})"
            )
        else:
            sql = f"{sql} {operator} nullif({number}, 0)"
    return Value(f"({sql})", NUMBER, integer_if=all_integers(operands))


def negate(value: Value) -> Value:
    if isinstance(value.constant, int | float):
        return constant(-value.constant)
    return Value(f"(- {as_number(value)})", NUMBER, integer_if=all_integers([value]))


def real_function(layout: str, *arguments: Value) -> Value:
    real_args = (
        _null_unless_numeric(argument, as_real(argument)) for argument in arguments
    )
    return Value(f"nanvl({layout.format(*real_args)}, double(NULL))", NUMBER)


def rounding(function: str, value: Value) -> Value:
    number = _null_unless_numeric(value, as_number(value))
    return Value(
        f"({function}({number}) + 0 * {number})",
        NUMBER,
        integer_if=all_integers([value]),
    )


def rounded(value: Value, digits: Value = constant(0)) -> Value:
    """Translate ROUND. Spark requires a constant scale, so a computed one expands to a CASE over all valid scales."""
    if isinstance(digits.constant, int):
        return Value(
            f"round({as_real(value)}, {min(max(digits.constant, 0), _MAX_DIGITS)})",
            NUMBER,
        )
    scale, real = as_integer(digits), as_real(value)
    cases = " ".join(
        f"WHEN {scale} >= {count} THEN round({real}, {count})"
        for count in range(_MAX_DIGITS, 0, -1)
    )
    return Value(f"(CASE {cases} WHEN {scale} <= 0 THEN round({real}) END)", NUMBER)


def absolute(value: Value) -> Value:
    convert = as_number if value.kind in (NULL, NUMBER, TRUTH, MIXED) else as_real
    return Value(f"abs({convert(value)})", NUMBER, integer_if=value.integer_if)


def sign(value: Value) -> Value:
    return Value(f"bigint(sign({_null_unless_numeric(value, as_real(value))}))", NUMBER)


def cast_to_numeric(value: Value) -> Value:
    """Cast to NUMERIC. Numbers are unchanged, and text becomes an integer when the conversion is lossless."""
    if isinstance(value.constant, str):
        number = parse_leading_number(value.constant)
        return constant(int(number) if number % 1 == 0 else number)
    sql = as_number(value)
    integer_if = all_integers([value])
    if integer_if and not value.integer_if:
        integer_if = f"({sql} % 1 = 0 AND abs({sql}) < {2**51})"
    return Value(sql, NUMBER, integer_if=integer_if)


def _null_unless_numeric(value: Value, number_sql: str) -> str:
    """Map non-numeric values to null. Unlike operators, math functions accept text only if it is entirely numeric."""
    return (
        number_sql
        if value.kind in (NULL, NUMBER, TRUTH)
        else f"if({is_numeric_text(value)}, {number_sql}, NULL)"
    )


def _apply_bitwise_operators(
    first: Value, operations: Sequence[tuple[str, Value]]
) -> Value:
    """Apply bitwise operators. Negative shifts reverse direction, and shifts of 64 bits or more don't wrap around."""
    sql = as_integer(first)
    for operator, operand in operations:
        if operator in ("&", "|"):
            sql = f"({sql} {operator} {as_integer(operand)})"
            continue
        shift = f"({'-' * (operator == '>>')} {as_integer(operand)})"
        sql = check_expression_length(
            f"(CASE WHEN {shift} > 63 THEN {sql} * 0 WHEN {shift} >= 0 THEN shiftleft({sql}, int({shift}))"
            f" WHEN {shift} < 0 THEN shiftright({sql}, int(least(- {shift}, 63))) END)"
        )
    return Value(sql, NUMBER)
