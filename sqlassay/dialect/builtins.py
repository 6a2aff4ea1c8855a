"""Spark SQL translations of SQLite functions and comparisons that Spark lacks or implements differently.

They are inlined at each call site because Spark does not allow session-scoped functions in ORDER BY or VALUES.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from sqlassay.dialect import arithmetic, dates, json_values
from sqlassay.dialect.tokens import DialectError
from sqlassay.dialect.values import (
    BLOB,
    MIXED,
    NULL_VALUE,
    NUMBER,
    TEXT,
    TRUTH,
    Value,
    as_integer,
    as_real,
    as_sum_operand,
    as_text,
    as_boolean,
    convert_ascii_case,
    build_case_when,
    coerce_for_comparison,
    constant,
    is_integer,
    conditional_value,
    quote_literal,
    unify_types,
)


class Builtin(NamedTuple):
    """A function's translator and typical argument kinds. The last kind applies to all remaining arguments."""

    write: Callable[..., Value]
    usual_kinds: Sequence[str]


# Spark SQL template for each comparison operator, assuming operands of the same type.
COMPARISONS = {
    **{op: f"{{0}} {op} {{1}}" for op in ("=", "==", "!=", "<>", "<", "<=", ">", ">=")},
    **dict.fromkeys(["is", "is not distinct from"], "{0} <=> {1}"),
    **dict.fromkeys(["is not", "is distinct from"], "NOT {0} <=> {1}"),
}
# Per aggregate: the first argument's converter, a SQL template with a placeholder for OVER, and the result kind.
AGGREGATES = {
    ("avg", 1): (as_real, "avg({0}) {window}", NUMBER),
    ("sum", 1): (lambda value: as_sum_operand(value).sql, "sum({0}) {window}", NUMBER),
    ("total", 1): (as_real, "coalesce(sum({0}) {window}, 0D)", NUMBER),
    ("group_concat", 1): (as_text, "listagg({0}, ',') {window}", TEXT),
    ("group_concat", 2): (as_text, "listagg({0}, {1}) {window}", TEXT),
    ("string_agg", 2): (as_text, "listagg({0}, {1}) {window}", TEXT),
}
# Window functions with the same semantics in Spark.
WINDOW_FUNCTIONS = "row_number rank dense_rank percent_rank cume_dist ntile lag lead first_value last_value nth_value"

_PRINTF_FIELD = r"(%[-+ 0,]*\d*(?:\.\d+)?)l*(.?)"
# Per printf specifier: the Spark equivalent, the argument converter, and the default for null arguments.
_PRINTF_FIELDS = {
    **{
        specifier: (specifier.replace("i", "d"), as_integer, "0")
        for specifier in "dioxX"
    },
    **{specifier: (specifier, as_real, "0") for specifier in "feE"},
    "s": ("s", as_text, "''"),
    "c": ("s", lambda value: f"left({as_text(value)}, 1)", "''"),
}


def compare(operator: str, operands: Sequence[Value]) -> str:
    if operator in COMPARISONS:
        return COMPARISONS[operator].format(*coerce_for_comparison(operands))
    if operator != "in":
        raise DialectError(f"{operator.upper()} has the wrong number of operands.")
    left, *in_list = coerce_for_comparison(
        [operands[0], *(value._replace(has_affinity=False) for value in operands[1:])]
    )
    return f"{left} IN ({', '.join(in_list)})" if in_list else "false"


def translate_like(text: Value, pattern: Value, *escapes: Value) -> str:
    """Translate LIKE, which is case-insensitive for ASCII letters and has no default escape character."""
    if not escapes:
        return rf"{convert_ascii_case(as_text(text))} LIKE replace({convert_ascii_case(as_text(pattern))}, '\\', '\\\\')"
    if (
        len(escapes) > 1
        or not isinstance(escapes[0].constant, str)
        or len(escapes[0].constant) != 1
    ):
        raise DialectError("ESCAPE takes a string literal of one character.")
    # Spark only allows its escape character before a wildcard or itself. A pattern with a dangling escape never matches.
    escape_regex = rf"\x{{{ord(escapes[0].constant):x}}}"
    pattern_sql = as_text(pattern)
    backslash_escaped = (
        rf"regexp_replace({pattern_sql}, r'(?s){escape_regex}(.)|(\\)', r'\\$1$2')"
    )
    spark_pattern = (
        rf"regexp_replace({backslash_escaped}, r'(?s)(\\[%_\\])|\\(.)', '$1$2')"
    )
    is_well_formed = (
        rf"{pattern_sql} RLIKE r'(?s)\A(?:[^{escape_regex}]++|{escape_regex}.)*+\z'"
    )
    return f"({convert_ascii_case(as_text(text))} LIKE {convert_ascii_case(spark_pattern)} AND ({is_well_formed} OR {text.sql} IS NULL))"


def glob(text: Value, pattern: Value) -> str:
    """Translate GLOB to RLIKE. Character classes are only supported in literal patterns."""

    def to_regex(match: re.Match) -> str:
        if match[2] is None:
            return {"*": ".*", "?": ".", "[": "(?!)"}.get(match[0], re.escape(match[0]))
        char_ranges = re.findall("(?s)(.)(?:-(.))?", match[2])
        regex_ranges = (
            rf"\x{{{ord(low):x}}}-\x{{{ord(max(low, high)):x}}}"
            for low, high in char_ranges
        )
        return f"[{match[1]}{''.join(regex_ranges)}]"

    if isinstance(pattern.constant, str):
        regex_sql = quote_literal(
            re.sub(r"(?s)\[(\^?+)(.[^\]]*)\]|.", to_regex, pattern.constant)
        )
    else:
        error_sql = "raise_error('A computed pattern of GLOB must not have a set.')"
        pattern_sql = as_text(pattern)
        escaped = rf"regexp_replace(if(contains({pattern_sql}, '['), {error_sql}, {pattern_sql}), r'[\p{{Punct}}&&[^*?]]', r'\\$0')"
        regex_sql = f"replace(replace({escaped}, '?', '.'), '*', '.*')"
    return rf"{as_text(text)} RLIKE concat(r'(?s)\A', {regex_sql}, r'\z')"


def cast(value: Value, type_name: str) -> Value:
    """Translate CAST, matching the type name by substring. Unrecognized types, including DATE, cast to NUMERIC."""
    if "int" in type_name:
        return Value(as_integer(value), NUMBER)
    if re.search("char|clob|text", type_name):
        return Value(as_text(value), TEXT)
    if "blob" in type_name:
        return Value(f"binary({_as_text_or_blob(value)})", BLOB)
    return (
        Value(as_real(value), NUMBER)
        if re.search("real|floa|doub", type_name)
        else arithmetic.cast_to_numeric(value)
    )


def translate_case(conditions: Sequence[str], results: Sequence[Value]) -> Value:
    """Build a CASE returning the result of the first true condition. An extra trailing result is the ELSE branch."""
    branches, kind = unify_types(results)
    return conditional_value(
        build_case_when(conditions, branches), kind, conditions, results
    )


def translate_aggregate(
    name: str, arguments: Sequence[Value], distinct: bool, window: str
) -> Value:
    """Translate a call to one of the ``AGGREGATES``. A sum is an integer if all its non-null inputs are integers."""
    (convert, template, kind), (first, *rest) = (
        AGGREGATES[name, len(arguments)],
        arguments,
    )
    sql = template.format(
        "DISTINCT " * distinct + convert(first), *map(as_text, rest), window=window
    )
    if name == "sum" and (integer_if := as_sum_operand(first).integer_if):
        return Value(
            sql,
            kind,
            integer_if=f"(every({first.sql} IS NULL OR {integer_if}) {window})",
        )
    return Value(sql, kind)


def _as_text_or_blob(value: Value) -> str:
    return value.sql if value.kind == BLOB else as_text(value)


def _make_template_builtin(
    layout: str, kind: str, *converters: Callable[[Value], str]
) -> Builtin:
    def translate(*arguments: Value) -> Value:
        return Value(
            layout.format(
                *(convert(value) for convert, value in zip(converters, arguments))
            ),
            kind,
        )

    return Builtin(
        translate,
        [
            TEXT if convert in (as_text, _as_text_or_blob) else NUMBER
            for convert in converters
        ],
    )


def _coalesce(*values: Value) -> Value:
    operands, kind = unify_types(values)
    return conditional_value(
        f"coalesce({', '.join(operands)})",
        kind,
        [f"{value.sql} IS NOT NULL" for value in values],
        values,
    )


def _min_or_max(function: str, *values: Value) -> Value:
    operands, kind = unify_types(values)
    any_null = " OR ".join(f"{value.sql} IS NULL" for value in values)
    extremum = f"{function}({', '.join(operands)})"
    # On ties, max returns the first argument and min returns the last.
    order = slice(None, None, 1 if function == "greatest" else -1)
    is_extremum = [f"{operand} = {extremum}" for operand in operands]
    return conditional_value(
        f"if({any_null}, NULL, {extremum})", kind, is_extremum[order], values[order]
    )


def _nullif(value: Value, other: Value) -> Value:
    is_equal = " = ".join(unify_types([value, other])[0])
    return Value(
        f"if({is_equal}, NULL, {value.sql})", value.kind, integer_if=value.integer_if
    )


def _substr(text: Value, start: Value, length: Value = constant(10**9)) -> Value:
    """Translate SUBSTR. Position 0 is just before the text; a negative length selects characters before ``start``."""
    content = _as_text_or_blob(text)
    start_sql = as_integer(start)
    length_sql = as_integer(length)
    if not all(
        isinstance(number.constant, int) and number.constant > 0
        for number in (start, length)
    ):
        position = (
            f"if({start_sql} < 0, length({content}) + 1 + {start_sql}, {start_sql})"
        )
        start_sql = f"greatest({position} + least({length_sql}, 0), 1)"
        length_sql = f"{position} + if({length_sql} < 0, 0, {length_sql}) - {start_sql}"
    return Value(
        f"substr({content}, {start_sql}, {length_sql})",
        BLOB if text.kind == BLOB else TEXT,
    )


def _printf(layout: Value = NULL_VALUE, *values: Value) -> Value:
    """Translate PRINTF to ``format_string``. Missing arguments are treated as null."""
    remaining_values, arguments = iter(values), []

    def translate_specifier(match: re.Match) -> str:
        if match[2] == "%":
            return match[0]
        if match[2] not in _PRINTF_FIELDS:
            raise DialectError(f"printf has no field {match[0]}.")
        specifier, convert, default = _PRINTF_FIELDS[match[2]]
        arguments.append(
            f"coalesce({convert(next(remaining_values, NULL_VALUE))}, {default})"
        )
        return match[1] + specifier

    if not isinstance(layout.constant, str):
        raise DialectError("The layout of printf must be a string literal.")
    format_sql = quote_literal(
        re.sub(_PRINTF_FIELD, translate_specifier, layout.constant)
    )
    return Value(f"format_string({', '.join([format_sql, *arguments])})", TEXT)


def _char(*codes: Value) -> Value:
    hex_codes = (
        f"lpad(hex(coalesce({as_integer(code)}, 0)), 8, '0')" for code in codes
    )
    return Value(f"decode(unhex(concat({', '.join(hex_codes)})), 'UTF-32')", TEXT)


def _concat_ws(*texts: Value) -> Value:
    return Value(f"concat_ws({', '.join(map(as_text, texts))})", TEXT)


def _quote(value: Value) -> Value:
    quote, text = quote_literal("'"), as_text(value)
    quoted_text = (
        f"concat({quote}, replace({text}, {quote}, repeat({quote}, 2)), {quote})"
    )
    non_text_literal = (
        f"concat('X', {quote}, hex({value.sql}), {quote})"
        if value.kind == BLOB
        else text
    )
    return Value(
        f"coalesce(if({_typeof(value).sql} = 'text', {quoted_text}, {non_text_literal}), 'NULL')",
        TEXT,
    )


def _typeof(value: Value) -> Value:
    type_names = {
        NUMBER: f"if({is_integer(value)}, 'integer', 'real')",
        MIXED: f"nvl2({value.sql}.text, 'text', if({is_integer(value)}, 'integer', 'real'))",
        TRUTH: "'integer'",
        BLOB: "'blob'",
    }
    return Value(
        f"if({value.sql} IS NULL, 'null', {type_names.get(value.kind, quote_literal('text'))})",
        TEXT,
    )


def _make_date_builtin(layout: str) -> Builtin:
    return Builtin(functools.partial(dates.strftime, constant(layout)), [TEXT])


# Keyed by (name, argument count). A count of None means the function is variadic.
BUILTINS = {
    **{
        signature: Builtin(
            functools.partial(arithmetic.real_function, template), [NUMBER]
        )
        for signature, template in arithmetic.REAL_FUNCTIONS.items()
    },
    **{
        (name, 1): Builtin(functools.partial(arithmetic.rounding, function), [NUMBER])
        for name, function in arithmetic.ROUNDING_FUNCTIONS.items()
    },
    ("abs", 1): Builtin(arithmetic.absolute, [NUMBER]),
    **dict.fromkeys(
        [("round", 1), ("round", 2)], Builtin(arithmetic.rounded, [NUMBER])
    ),
    ("sign", 1): Builtin(arithmetic.sign, [NUMBER]),
    ("char", None): Builtin(_char, [NUMBER]),
    ("hex", 1): _make_template_builtin("coalesce(hex({}), '')", TEXT, _as_text_or_blob),
    ("instr", 2): _make_template_builtin("instr({}, {})", NUMBER, as_text, as_text),
    ("length", 1): _make_template_builtin("length({})", NUMBER, _as_text_or_blob),
    ("octet_length", 1): _make_template_builtin(
        "octet_length({})", NUMBER, _as_text_or_blob
    ),
    ("lower", 1): _make_template_builtin(convert_ascii_case("{}"), TEXT, as_text),
    ("upper", 1): _make_template_builtin(
        convert_ascii_case("{}", upper=True), TEXT, as_text
    ),
    ("replace", 3): _make_template_builtin(
        "replace({0}, {1}, if({1} = '', '', {2}))", TEXT, as_text, as_text, as_text
    ),
    **{
        (name, 1): _make_template_builtin(name + "({})", TEXT, as_text)
        for name in ("trim", "ltrim", "rtrim")
    },
    ("trim", 2): _make_template_builtin(
        "trim(BOTH {1} FROM {0})", TEXT, as_text, as_text
    ),
    ("ltrim", 2): _make_template_builtin(
        "trim(LEADING {1} FROM {0})", TEXT, as_text, as_text
    ),
    ("rtrim", 2): _make_template_builtin(
        "trim(TRAILING {1} FROM {0})", TEXT, as_text, as_text
    ),
    ("unicode", 1): _make_template_builtin("nullif(ascii({}), 0)", NUMBER, as_text),
    **{
        (name, arity): Builtin(_substr, [TEXT, NUMBER])
        for name in ("substr", "substring")
        for arity in (2, 3)
    },
    ("concat", None): Builtin(functools.partial(_concat_ws, constant("")), [TEXT]),
    ("concat_ws", None): Builtin(_concat_ws, [TEXT]),
    **dict.fromkeys(
        [("printf", None), ("format", None)], Builtin(_printf, [TEXT, NUMBER])
    ),
    ("like", 2): Builtin(
        lambda pattern, text: Value(f"({translate_like(text, pattern)})", TRUTH), [TEXT]
    ),
    ("glob", 2): Builtin(
        lambda pattern, text: Value(f"({glob(text, pattern)})", TRUTH), [TEXT]
    ),
    ("quote", 1): Builtin(_quote, [TEXT]),
    ("random", 0): _make_template_builtin("xxhash64(rand())", NUMBER),
    ("typeof", 1): Builtin(_typeof, [NUMBER]),
    **dict.fromkeys([("coalesce", None), ("ifnull", 2)], Builtin(_coalesce, [])),
    ("iif", 3): Builtin(
        lambda condition, *results: translate_case([as_boolean(condition)], results),
        [TRUTH, NUMBER],
    ),
    ("nullif", 2): Builtin(_nullif, []),
    ("max", None): Builtin(functools.partial(_min_or_max, "greatest"), []),
    ("min", None): Builtin(functools.partial(_min_or_max, "least"), []),
    **dict.fromkeys(
        [("likely", 1), ("unlikely", 1), ("likelihood", 2)],
        Builtin(lambda value, *_: value._replace(has_affinity=False), [NUMBER]),
    ),
    ("json_extract", 2): Builtin(json_values.extract, [TEXT]),
    ("json_valid", 1): Builtin(json_values.is_valid, [TEXT]),
    **{
        ("json_type", arity): Builtin(json_values.type_name, [TEXT]) for arity in (1, 2)
    },
    **{
        ("json_array_length", arity): Builtin(json_values.array_length, [TEXT])
        for arity in (1, 2)
    },
    ("date", None): _make_date_builtin("%F"),
    ("time", None): _make_date_builtin("%T"),
    ("datetime", None): _make_date_builtin("%F %T"),
    ("strftime", None): Builtin(dates.strftime, [TEXT]),
    ("julianday", None): Builtin(dates.julianday, [TEXT]),
    ("unixepoch", None): Builtin(dates.unixepoch, [TEXT]),
}
