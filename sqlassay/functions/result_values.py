"""Canonical string keys for result rows: two rows are equal if and only if their keys are equal.

Numbers of any type compare by value at eight decimal places and never equal a string. Binary values compare as
lower-case hex strings, and NaN as NULL. Strings are length-prefixed, so their content can't be mistaken for a delimiter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from sqlassay.functions.expressions import ColumnOrName, built_once

DECIMAL_PLACES = 8

# The type of a live result column that contains both numbers and strings.
_MIXED_TYPE = "struct<text:string,number:double,whole:bigint>"
_NULL_KEY = "_"
_DECIMAL_SCALE_FACTOR = 10**DECIMAL_PLACES
_LONG_RANGE = float(2**63)
_COMPILED_CELLS = 4


@built_once
def saved_row_key(cells: ColumnOrName) -> Column:
    """Build the key of a saved row, whose cells are ``struct(int_value, real_value, text_value, blob_value)``.

    Spark interprets array lambdas. Most rows are narrow, so the first few cells are unrolled to benefit from codegen.
    """
    num_cells = F.array_size(cells)
    unrolled_keys = (
        F.when(num_cells > index, _cell_key(F.get(cells, index)))
        for index in range(_COMPILED_CELLS)
    )
    remaining_keys = F.when(
        num_cells > _COMPILED_CELLS,
        F.transform(F.slice(cells, _COMPILED_CELLS + 1, num_cells), _cell_key),
    )
    return F.concat_ws(",", *unrolled_keys, remaining_keys)


def typed_row_key(schema: StructType) -> Column:
    """Build the row key for any DataFrame whose column names are unique and need no quoting."""
    keys = (_typed_key(F.col(field.name), field.dataType) for field in schema.fields)
    return F.concat_ws(",", *(F.coalesce(key, F.lit(_NULL_KEY)) for key in keys))


def cell_keys(cells: ColumnOrName) -> Column:
    """Return an array with the key of each cell in a saved row."""
    return F.coalesce(F.transform(cells, _cell_key), F.array())


def row_to_cells(schema: StructType) -> Column:
    """Convert a DataFrame row to the saved cell format, storing each value as an integer, real, text or blob."""

    def field_to_cell(field: StructField) -> Column:
        if field.dataType.simpleString() == _MIXED_TYPE:
            return _mixed_value_to_cell(F.col(field.name))
        source_types = {
            "long": IntegralType | BooleanType,
            "double": FractionalType,
            "binary": BinaryType,
        }
        target_type = next(
            (
                name
                for name, types in source_types.items()
                if isinstance(field.dataType, types)
            ),
            "string",
        )
        return _make_cell(**{target_type: F.col(field.name)})

    return F.array(*map(field_to_cell, schema.fields))


def cell_to_mixed_value(cell: Column) -> Column:
    """Convert a cell to a value of a mixed number/string column. Blobs become lower-case hex strings."""
    text = F.coalesce(cell["text_value"], _hex(cell["blob_value"]))
    real = cell["real_value"]
    number = F.coalesce(cell["int_value"].cast("double"), real)
    integer = F.coalesce(
        cell["int_value"], F.when(real % 1 == 0, real.try_cast("long"))
    )
    value = F.struct(text.alias("text"), number.alias("number"), integer.alias("whole"))
    return F.when(text.isNotNull() | number.isNotNull(), value)


def _make_cell(**values: Column) -> Column:
    field_by_type = {
        "long": "int_value",
        "double": "real_value",
        "string": "text_value",
        "binary": "blob_value",
    }
    return F.struct(
        *(
            values.get(type_name, F.lit(None)).cast(type_name).alias(name)
            for type_name, name in field_by_type.items()
        )
    )


def _mixed_value_to_cell(value: Column) -> Column:
    return _make_cell(
        long=value["whole"],
        double=F.when(value["whole"].isNull(), value["number"]),
        string=value["text"],
    )


def _cell_key(cell: Column) -> Column:
    real = cell["real_value"]
    return F.coalesce(
        cell["int_value"].cast("string"),
        F.when(real.isNotNull(), _real_key(real)),
        _text_key(F.coalesce(cell["text_value"], _hex(cell["blob_value"]))),
        F.lit(_NULL_KEY),
    )


def _typed_key(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType | BooleanType):
        return value.cast("long").cast("string")
    if isinstance(data_type, DecimalType):
        integer = value.try_cast("long")
        return F.when(integer == value, integer.cast("string")).otherwise(
            _real_key(value.cast("double"))
        )
    if isinstance(data_type, FractionalType):
        return _real_key(value.cast("double"))
    if isinstance(data_type, BinaryType):
        return _text_key(_hex(value))
    if data_type.simpleString() == _MIXED_TYPE:
        return _cell_key(_mixed_value_to_cell(value))
    if isinstance(data_type, ArrayType | MapType | StructType):
        return _text_key(F.to_json(value))
    return _text_key(value.cast("string"))


def _real_key(real: Column) -> Column:
    """Encode a double as its floor plus a fraction in units of 1e-8. Whole numbers get the same key as integers."""
    floor = F.floor(real)
    scaled_fraction = F.rint((real - floor) * _DECIMAL_SCALE_FACTOR).cast("long")
    rounded = (
        F.when(scaled_fraction == 0, floor.cast("string"))
        .when(scaled_fraction == _DECIMAL_SCALE_FACTOR, (floor + 1).cast("string"))
        .otherwise(F.concat_ws("+", floor, scaled_fraction))
    )
    in_long_range = (real >= -_LONG_RANGE) & (real < _LONG_RANGE)
    return (
        F.when(in_long_range, rounded)
        .when(F.isnan(real), _NULL_KEY)
        .otherwise(real.cast("string"))
    )


def _text_key(text: Column) -> Column:
    return F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)


def _hex(blob: Column) -> Column:
    return F.lower(F.hex(blob))
