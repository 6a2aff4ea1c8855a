"""Plan untrusted queries in a sandbox that restricts them to one database and keeps them cancellable.

A crafted query may bypass the text-based safety gates. As defense in depth, each of their restrictions is enforced
again here on the query as Spark parsed it.
"""

from __future__ import annotations

import functools
import logging
import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from sqlassay.dialect.tokens import quoted_name
from sqlassay.functions.safety import REFLECTION_FUNCTIONS
from sqlassay.operators import cancellation
from sqlassay.operators.cancellation import (
    JOIN_SETTINGS,
    seq_to_list,
    estimate_unchecked_rows,
)
from sqlassay.sources.databases import Tables, read_location

log = logging.getLogger(__name__)

_SANDBOX_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    # Fail on overflows and on casts the dialect wouldn't perform, instead of returning a wrong value.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.lateralColumnAlias.enableImplicitResolution": "false",
}
_INHERITED_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.catalog.")
_PLAN_LEAVES_WITHOUT_DATA = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}


class SandboxedDatabase:
    """An isolated ``session`` with only one database's tables registered as temp views, described by ``schemas``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        join_settings: Sequence[Mapping[str, str]] = JOIN_SETTINGS,
    ) -> None:
        self.session = spark.newSession()
        self._locations = tables
        self._safer_settings = join_settings[1:]
        inherited = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_INHERITED_SETTINGS)
        }
        for name, value in {
            **inherited,
            **_SANDBOX_SETTINGS,
            **join_settings[0],
        }.items():
            self.session.conf.set(name, value)
        for name in REFLECTION_FUNCTIONS:
            # Shadow the built-in with a zero-argument stub so that every call fails.
            self.session.udf.register(name, F.udf(lambda: None))

        self.schemas: dict[str, StructType] = {}
        self._tables: dict[str, DataFrame] = {}
        self._counted: dict[tuple[str, ...], int] = {}
        for name, location in tables.items():
            try:
                table = read_location(self.session, location)
                table.select(*map(_widen_numeric_type, table.schema)).createTempView(
                    quoted_name(name)
                )
            except AnalysisException as exc:
                log.warning("Queries on the table %s will fail: %s", name, exc)
            else:
                self._tables[name], self.schemas[name] = table, table.schema

    def plan(self, query: str) -> DataFrame:
        """Return the fastest cancellable plan. ``query`` must not be a command, since Spark runs commands eagerly."""
        df = self.session.sql(query)
        _validate_data_sources(df._jdf.queryExecution().analyzed())
        if (
            self._safer_settings
            and estimate_unchecked_rows(df, self._repeats)
            > cancellation.MAX_UNCHECKED_ROWS
        ):
            return self._safer.plan(query)
        return df

    @functools.cached_property
    def _safer(self) -> SandboxedDatabase:
        return SandboxedDatabase(self.session, self._locations, self._safer_settings)

    def _repeats(self, relation: Any, columns: tuple[str, ...]) -> float:
        """Return the maximum number of rows per join key, cached per table and key columns.

        Only called for tables that Spark estimates are small enough to broadcast.
        """
        for name, table in self._tables.items():
            if relation.sameResult(table._jdf.queryExecution().optimizedPlan()):
                if (name, *columns) not in self._counted:
                    keys = table.select(
                        *(
                            F.col(quoted_name(column)).alias(f"key{index}")
                            for index, column in enumerate(columns)
                        )
                    )
                    key_counts = keys.groupBy(keys.columns).count().dropna()
                    self._counted[name, *columns] = (
                        key_counts.agg(F.max("count")).first()[0] or 1
                    )
                return self._counted[name, *columns]
        return math.inf


def _widen_numeric_type(field: StructField) -> Column:
    """Cast a numeric column to ``bigint`` or ``double``, since the dialect only has 64-bit integers and reals."""
    column = F.col(quoted_name(field.name))
    if isinstance(field.dataType, IntegralType | FractionalType):
        column = column.cast(
            "bigint" if isinstance(field.dataType, IntegralType) else "double"
        )
    return column.alias(field.name)


def _validate_data_sources(node: Any) -> None:
    """Raise ``PermissionError`` if the plan runs a script or reads anything but this session's temp views.

    Catalogs, global views and table functions are shared across sessions, so they must be blocked. A registered view
    may read its underlying source, but a query cannot read that source directly.
    """
    name = node.nodeName()
    children = seq_to_list(node.children())
    if (
        name == "View"
        and node.isTempView()
        and node.desc().identifier().database().isEmpty()
    ):
        return
    if name == "ScriptTransformation":
        raise PermissionError("The query runs a script.")
    if not children and name not in _PLAN_LEAVES_WITHOUT_DATA:
        raise PermissionError("The query reads something outside its database.")
    for subplan in [*children, *seq_to_list(node.subqueries())]:
        _validate_data_sources(subplan)
