"""Cancel queries on timeout, and check before execution whether a plan is cancellable.

A task checks for cancellation when it reads a file batch, a shuffled row or a sorted row, but not while a join
iterates over matches buffered on the heap. A few such joins on a constant key can keep a task running for days.
"""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# A task processes this many rows in a few seconds at most.
MAX_UNCHECKED_ROWS = 1 << 28

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
# On-heap row limit per shuffle join type. Above it, rows go to a spillable buffer that checks for cancellation per row.
_IN_MEMORY_THRESHOLD_KEYS = {
    "SortMergeJoin": "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold",
    "CartesianProduct": "spark.sql.cartesianProductExec.buffer.in.memory.threshold",
}
_FASTEST_JOIN_SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    _IN_MEMORY_THRESHOLD_KEYS["SortMergeJoin"]: "1024",
    _IN_MEMORY_THRESHOLD_KEYS["CartesianProduct"]: "4",
}
# Planner settings, ordered from fastest to safest. The last entry makes every join cancellable.
JOIN_SETTINGS = (
    _FASTEST_JOIN_SETTINGS,
    {**_FASTEST_JOIN_SETTINGS, _BROADCAST_THRESHOLD_KEY: "-1"},
    {
        **_FASTEST_JOIN_SETTINGS,
        _BROADCAST_THRESHOLD_KEY: "-1",
        **dict.fromkeys(_IN_MEMORY_THRESHOLD_KEYS.values(), "1"),
    },
)

# Takes a logical plan relation and its key columns, and returns an upper bound on the number of rows per key.
KeyMultiplicityFn = Callable[[Any, tuple[str, ...]], float]


def estimate_unchecked_rows(
    df: DataFrame, key_multiplicity: KeyMultiplicityFn
) -> float:
    """Return an upper bound on the number of rows a task's joins produce between cancellation checks."""
    conf, plan, max_rows = (
        df.sparkSession.conf,
        df._jdf.queryExecution().executedPlan(),
        1.0,
    )

    def estimate_rows(node: Any) -> float:
        nonlocal max_rows
        name = node.nodeName()
        for subquery in seq_to_list(node.subqueries()):
            estimate_rows(subquery)
        child_rows = [
            *map(
                estimate_rows,
                (
                    [node.initialPlan()]
                    if name == "AdaptiveSparkPlan"
                    else seq_to_list(node.children())
                ),
            )
        ]
        if name.startswith("Broadcast") and name.endswith("Join"):
            build_index = int(node.buildSide().toString() == "BuildRight")
            keys = seq_to_list(node.buildKeys()) if name == "BroadcastHashJoin" else []
            rows = child_rows[1 - build_index] * _max_rows_per_key(
                node.children().apply(build_index), keys, key_multiplicity
            )
        elif name in _IN_MEMORY_THRESHOLD_KEYS:
            rows = max(child_rows) * int(conf.get(_IN_MEMORY_THRESHOLD_KEYS[name]))
        else:
            rows = (
                1
                if name in ("Exchange", "Sort")
                else max(child_rows or [int(conf.get(_READER_BATCH_SIZE_KEY))])
            )
        max_rows = max(max_rows, rows)
        return rows

    if any(name in plan.toString() for name in ("Join", "CartesianProduct")):
        estimate_rows(plan)
    return max_rows


def seq_to_list(seq: Any) -> list[Any]:
    """Convert a Scala ``Seq`` to a Python list."""
    return [seq.apply(index) for index in range(seq.size())]


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[threading.Event]:
    """Cancel this thread's Spark jobs after ``seconds``, repeatedly because one query can submit several jobs."""
    sc = spark.sparkContext
    tag = f"guarded-query-{uuid.uuid4().hex}"
    finished = threading.Event()
    expired = threading.Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(0.1 if expired.is_set() else seconds):
            expired.set()
            sc.cancelJobsWithTag(tag)

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    sc.setInterruptOnCancel(True)
    watchdog.start()
    try:
        yield expired
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)
        if expired.is_set():
            raise TimeoutError(f"The query took more than {seconds} seconds.")


def _max_rows_per_key(
    node: Any, keys: list[Any], key_multiplicity: KeyMultiplicityFn
) -> float:
    """Return an upper bound on a plan node's rows per key. Only plain or upcast key columns tighten the bound."""
    keys, children = [*map(_strip_aliases_and_upcasts, keys)], seq_to_list(
        node.children()
    )

    def is_key(column: Any) -> bool:
        return any(map(column.toAttribute().semanticEquals, keys))

    if node.nodeName() == "Project":
        keys = [*filter(is_key, seq_to_list(node.projectList()))]
    if children:
        return math.prod(
            _max_rows_per_key(child, keys, key_multiplicity) for child in children
        )
    logical_plan = node.logicalLink()
    columns = tuple(
        column.name() for column in filter(is_key, seq_to_list(node.output()))
    )
    return (
        key_multiplicity(logical_plan.get().collectLeaves().head(), columns)
        if logical_plan.isDefined()
        else math.inf
    )


def _strip_aliases_and_upcasts(key: Any) -> Any:
    """Remove enclosing aliases and widening integer casts from an expression."""
    is_cast_from_int = (
        key.nodeName() == "Cast"
        and key.child().dataType().simpleString().endswith("int")
    )
    if (
        key.nodeName() == "Alias"
        or is_cast_from_int
        and key.dataType().simpleString() == "bigint"
    ):
        return _strip_aliases_and_upcasts(key.child())
    return key
