"""Pickle the library's executor-side Python code by value, so executors don't need the library installed."""

from __future__ import annotations

from pyspark import cloudpickle

import sqlassay


def register_pickle_by_value() -> None:
    cloudpickle.register_pickle_by_value(sqlassay)
