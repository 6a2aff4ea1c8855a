"""Translate the dialect's JSON functions to Spark VARIANT expressions. Malformed JSON is an error in both engines."""

from __future__ import annotations

from sqlassay.dialect.values import (
    MIXED,
    NUMBER,
    TEXT,
    TRUTH,
    Value,
    as_text,
    build_case_when,
    constant,
    conditional_value,
    unify_types,
)

_ROOT_PATH = constant("$")
# Maps each variant type except BOOLEAN to the dialect's JSON type name.
_TYPE_NAMES = {
    "VOID": "null",
    "BIGINT": "integer",
    "DECIMAL": "real",
    "DOUBLE": "real",
    "STRING": "text",
    "ARRAY": "array",
    "OBJECT": "object",
}


def extract(document: Value, path: Value) -> Value:
    """Extract the value at ``path``: a number, an unquoted string, 1 or 0 for a boolean, or JSON for an array or object."""
    variant = _extract_variant(document, path)
    variant_type = _variant_type(variant)
    text = Value(f"string({variant})", TEXT)
    results_by_type = {
        "'BIGINT', 'BOOLEAN'": Value(f"bigint({variant})", NUMBER),
        "'DECIMAL', 'DOUBLE'": Value(f"double({variant})", NUMBER),
        # Variants don't preserve key order or number formatting.
        "'ARRAY', 'OBJECT'": Value(
            f"get_json_object({as_text(document)}, {as_text(path)})", TEXT
        ),
    }
    conditions = [f"{variant_type} IN ({type_names})" for type_names in results_by_type]
    results = [*results_by_type.values(), text]
    return conditional_value(
        build_case_when(conditions, unify_types(results)[0]), MIXED, conditions, results
    )


def type_name(document: Value, path: Value = _ROOT_PATH) -> Value:
    variant = _extract_variant(document, path)
    decode_args = ", ".join(
        f"'{spark_type}', '{json_type}'"
        for spark_type, json_type in _TYPE_NAMES.items()
    )
    return Value(
        f"decode({_variant_type(variant)}, {decode_args}, string({variant}))", TEXT
    )


def array_length(document: Value, path: Value = _ROOT_PATH) -> Value:
    """Return the length of the array at ``path``, or 0 if the value is not an array."""
    variant = _extract_variant(document, path)
    length = f"coalesce(array_size(try_cast({variant} AS ARRAY<VARIANT>)), 0)"
    return Value(f"if({variant} IS NULL, NULL, {length})", NUMBER)


def is_valid(document: Value) -> Value:
    return Value(f"(try_parse_json({as_text(document)}) IS NOT NULL)", TRUTH)


def _extract_variant(document: Value, path: Value) -> str:
    return f"variant_get(parse_json({as_text(document)}), {as_text(path)})"


def _variant_type(variant: str) -> str:
    return f"regexp_extract(schema_of_variant({variant}), '^[A-Z]+', 0)"
