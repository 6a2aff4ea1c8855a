"""File helpers built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def glob_recursive(spark: SparkSession, folder: str, name_pattern: str) -> list[str]:
    """Recursively find the paths under a folder whose base name matches a glob pattern."""
    file_system, _ = _resolve_hadoop_path(spark, folder)
    matches = []
    while file_system.globStatus(
        _resolve_hadoop_path(spark, join_path(folder, "*"))[1]
    ):
        matches += find(spark, join_path(folder, name_pattern))
        folder = join_path(folder, "[^_.]*")
    return matches


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path that may be relative or lack a scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small JSON document to a new file.

    Writes to a temporary file and then renames it, because a report file acts as its run's commit marker.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".partial")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not finish writing {location}.")


def read_json(spark: SparkSession, location: str) -> Any:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
