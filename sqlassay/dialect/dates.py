"""Translate the dialect's date and time functions to Spark SQL. They are timezone-naive, so the session must use UTC."""

from __future__ import annotations

import re

from sqlassay.dialect.tokens import DialectError
from sqlassay.dialect.values import (
    NULL_VALUE,
    NUMBER,
    TEXT,
    TIME,
    Value,
    as_real,
    as_text,
    check_expression_length,
    constant,
    is_numeric_text,
    quote_literal,
)

_JULIAN_DAY_OF_1970 = "2440587.5D"
_JULIAN_DAY_OF_10000 = "5373484.5D"

# strftime format specifiers: first those that map to a Spark datetime pattern, then those that need an expression.
_DATE_PATTERNS = {
    "Y": "yyyy",
    "m": "MM",
    "d": "dd",
    "j": "DDD",
    "H": "HH",
    "I": "hh",
    "M": "mm",
    "S": "ss",
    "f": "ss.SSS",
    "F": "yyyy-MM-dd",
    "R": "HH:mm",
    "T": "HH:mm:ss",
}
_STRFTIME_FIELDS = {
    **{
        f"%{specifier}": f"date_format({{0}}, '{pattern}')"
        for specifier, pattern in _DATE_PATTERNS.items()
    },
    "%s": "string(unix_seconds({0}))",
    "%u": "string(weekday({0}) + 1)",
    "%w": "string(dayofweek({0}) - 1)",
    "%W": "lpad((dayofyear({0}) + 6 - weekday({0})) DIV 7, 2, '0')",
    "%%": "'%'",
}

# A date with optional time and zone. Days up to 31 and hour 24 are always accepted; overflow rolls into the next month or day.
_ISO_DATETIME_PATTERN = (
    r"^(\d{4}-(?:0[1-9]|1[0-2]))-(0[1-9]|[12]\d|3[01])[\sT]*+"
    r"(?:([01]\d|2[0-4])(:[0-5]\d)(:[0-5]\d(?:\.\d+)?)?\s*([Zz]|[+-]\d\d:\d\d)?)?\s*$"
)
_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}
_MONTHS_PER_UNIT = {"month": 1, "year": 12}
_DAYS_PER_FRACTIONAL_UNIT = {"month": 30, "year": 365}
_OFFSET_MODIFIER_PATTERN = (
    rf"^([+-]?\d+) +({'|'.join([*_SECONDS_PER_UNIT, *_MONTHS_PER_UNIT])})s?$"
)
# Valid modifiers that are unsupported here, or supported only as literals. Unrecognized modifiers yield null.
_UNSUPPORTED_MODIFIER_PATTERN = (
    r"auto|ceiling|floor|julianday|subsec(?:ond)?|[+-]?\d+(?:-\d\d-|\.?\d*e)[+-]?\d.*"
)
_LITERAL_ONLY_MODIFIER_PATTERN = rf"^(?:{_UNSUPPORTED_MODIFIER_PATTERN}|start of .*|weekday .*|localtime|utc|unixepoch|[+-]?\d*[.:].*)$"
_NOW = constant("now")


def strftime(layout: Value = NULL_VALUE, *when: Value) -> Value:
    if not isinstance(layout.constant, str):
        raise DialectError("The layout of strftime must be a string literal.")
    timestamp = _to_timestamp(*when)
    parts = re.findall("%.?|[^%]+", layout.constant)
    if unknown_specifiers := [
        part for part in parts if part[0] == "%" and part not in _STRFTIME_FIELDS
    ]:
        raise DialectError(f"strftime has no field {unknown_specifiers[0]}.")
    part_exprs = (
        (
            _STRFTIME_FIELDS[part].format(timestamp)
            if part[0] == "%"
            else quote_literal(part)
        )
        for part in parts
    )
    return Value(f"concat({', '.join(part_exprs)})", TEXT)


def julianday(*when: Value) -> Value:
    return Value(
        f"(unix_millis({_to_timestamp(*when)}) / 864e5 + {_JULIAN_DAY_OF_1970})", NUMBER
    )


def unixepoch(*when: Value) -> Value:
    return Value(f"unix_seconds({_to_timestamp(*when)})", NUMBER)


def _to_timestamp(time_value: Value = _NOW, *modifiers: Value) -> str:
    """Convert a datetime, ISO string or Julian day to a timestamp and apply the modifiers. Invalid input yields null."""
    if modifiers and str(modifiers[0].constant).lower() == "unixepoch":
        timestamp = f"timestamp_seconds({as_real(time_value)})"
        modifiers = modifiers[1:]
    elif str(time_value.constant).lower() == "now":
        timestamp = "now()"
    elif time_value.kind == TIME:
        timestamp = f"timestamp({time_value.sql})"
    elif time_value.kind == NUMBER:
        timestamp = _julian_day_to_timestamp(time_value.sql)
    else:
        julian_timestamp = _julian_day_to_timestamp(
            f"if({is_numeric_text(time_value)}, {as_real(time_value)}, NULL)"
        )
        timestamp = (
            f"coalesce({_text_to_timestamp(as_text(time_value))}, {julian_timestamp})"
        )
    for modifier in modifiers:
        is_literal = isinstance(modifier.constant, str)
        timestamp = check_expression_length(
            _apply_modifier(timestamp, modifier.constant.lower())
            if is_literal
            else _apply_dynamic_modifier(timestamp, modifier)
        )
    return timestamp


def _text_to_timestamp(text: str) -> str:
    """Cast a string to a timestamp, falling back to building it from its components if Spark can't parse it."""
    text_with_date = rf"regexp_replace({text}, r'^(?=\d\d:)', '2000-01-01 ')"
    full_match, month, day, hour, minute, second, zone = (
        f"regexp_extract({text_with_date}, {quote_literal(_ISO_DATETIME_PATTERN)}, {group})"
        for group in range(7)
    )
    time_suffix = f"rpad({minute} || {second}, greatest(6, 3 + length({second})), ':00'), upper({zone})"
    offset_hours = f"24 * (int('0' || {day}) - 1) + int('0' || {hour})"
    fallback = f"timestampadd(HOUR, {offset_hours}, try_cast(concat(nullif({month}, ''), '-01 00', {time_suffix}) AS TIMESTAMP))"
    return f"coalesce(try_cast({full_match} AS TIMESTAMP), {fallback})"


def _julian_day_to_timestamp(day: str) -> str:
    valid_day = f"if({day} >= 0 AND {day} < {_JULIAN_DAY_OF_10000}, {day}, NULL)"
    return f"timestamp_millis(bigint(round(({valid_day} - {_JULIAN_DAY_OF_1970}) * 864e5)))"


def _add_seconds(timestamp: str, seconds: str) -> str:
    return (
        f"timestamp_millis(unix_millis({timestamp}) + bigint(round({seconds} * 1e3)))"
    )


def _add_months(timestamp: str, months: str) -> str:
    """Add months, rolling days past the end of the target month over into the next month."""
    month_start = f"date_trunc('month', {timestamp})"
    return f"(timestampadd(MONTH, {months}, {month_start}) + ({timestamp} - {month_start}))"


def _apply_dynamic_modifier(timestamp: str, modifier: Value) -> str:
    """Apply a non-literal modifier, which must evaluate to an integer followed by a unit."""
    text = f"lower({as_text(modifier)})"
    amount, unit = (
        f"regexp_extract({text}, {quote_literal(_OFFSET_MODIFIER_PATTERN)}, {group})"
        for group in (1, 2)
    )
    error_expr = f"raise_error('The date modifier ' || {text} || ' is not supported.')"
    amount = f"bigint(if({text} RLIKE {quote_literal(_LITERAL_ONLY_MODIFIER_PATTERN)}, {error_expr}, nullif({amount}, '')))"

    def scale_amount(unit_factors: dict[str, int]) -> str:
        return f"{amount} * decode({unit}, {', '.join(f'{name!r}, {factor}' for name, factor in unit_factors.items())}, 0)"

    return _add_seconds(
        _add_months(timestamp, scale_amount(_MONTHS_PER_UNIT)),
        scale_amount(_SECONDS_PER_UNIT),
    )


def _apply_modifier(timestamp: str, modifier: str) -> str:
    if match := re.fullmatch(
        rf"([+-]?\d+\.?\d*) +({'|'.join(_SECONDS_PER_UNIT)})s?", modifier
    ):
        return _add_seconds(timestamp, f"{match[1]}D * {_SECONDS_PER_UNIT[match[2]]}")
    if match := re.fullmatch(
        rf"([+-]?)(\d+)(\.\d*)? +({'|'.join(_MONTHS_PER_UNIT)})s?", modifier
    ):
        timestamp = _add_months(
            timestamp, f"{match[1]}{match[2]} * {_MONTHS_PER_UNIT[match[4]]}"
        )
        days = f"{match[1]}0{match[3]}D * {_DAYS_PER_FRACTIONAL_UNIT[match[4]]}"
        return (
            _add_seconds(timestamp, f"{days} * {_SECONDS_PER_UNIT['day']}")
            if match[3]
            else timestamp
        )
    if match := re.fullmatch(
        r"([+-]?)([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d(?:\.\d+)?))?", modifier
    ):
        return _add_seconds(
            timestamp,
            f"{match[1]}({match[2]} * 3600 + {match[3]} * 60 + {match[4] or 0}D)",
        )
    if match := re.fullmatch("start of (year|month|day)", modifier):
        return f"date_trunc('{match[1]}', {timestamp})"
    if match := re.fullmatch("weekday ([0-6])", modifier):
        return f"timestampadd(DAY, pmod({match[1]} + 1 - dayofweek({timestamp}), 7), {timestamp})"
    if modifier in ("localtime", "utc"):
        return timestamp
    if re.fullmatch(_UNSUPPORTED_MODIFIER_PATTERN, modifier):
        raise DialectError(f"The date modifier '{modifier}' is not supported.")
    return "timestamp(NULL)"
