"""Helpers for composing column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark doesn't eliminate common subexpressions across the branches of a ``when`` or inside array lambdas.
    """
    return F.transform(F.array(value), body)[0]


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Bind several values in a single ``let``. Spark's analyzer needs extra passes for every level of nested lambdas."""
    fields = {f"value{index}": value for index, value in enumerate(values)}
    bindings = F.struct(*(value.alias(name) for name, value in fields.items()))
    return let(bindings, lambda bound: body(*(bound[name] for name in fields)))


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by column names; a large expression takes hundreds of JVM calls to build."""
    cached_builder = functools.lru_cache(maxsize=32)(builder)

    @functools.wraps(builder)
    def wrapper(*columns: ColumnOrName) -> Column:
        return (
            cached_builder(*columns)
            if all(isinstance(column, str) for column in columns)
            else builder(*columns)
        )

    return wrapper


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def array_has(array: Column, value: Column | str) -> Column:
    """Check whether ``array`` contains ``value``. Several times faster than ``array_contains`` inside an array lambda."""
    return F.exists(array, lambda element: element == value)


def map_lookup(mapping: Mapping[str, str], key: ColumnOrName) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.create_map(*(F.lit(text) for entry in mapping.items() for text in entry))[
        as_column(key)
    ]


def value_where(value: ColumnOrName, **row_filter: str) -> Column:
    """Aggregate to ``value`` from the group's single row matching the filter, e.g. ``value_where("rows", side="gold")``."""
    ((column, expected),) = row_filter.items()
    return F.max(F.when(F.col(column) == expected, as_column(value)))


def true_rate(flag: ColumnOrName) -> Column:
    """Aggregate to the fraction of non-null flags that are true, or null if there are no non-null flags."""
    return F.avg(as_column(flag).cast("int"))
