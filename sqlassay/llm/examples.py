"""Labelled training examples for models that are fitted from aggregates alone and so scale to any number of rows."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.llm.arrays import owners, runs
from sqlassay.llm.tasks import Columns, to_binary_array, map_batches, utf8_buffers
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

# Up to this many rows, a Spark job per aggregation or a second task isn't worth the overhead. Results are unaffected.
MAX_LOCAL_ROWS = 50_000

_PACKED_SCHEMA = "features binary, outcome double, weight double, log_odds double"


class Examples(NamedTuple):
    """In-memory training examples, each with a frequency weight and the model's current ``log_odds``."""

    features: np.ndarray
    outcomes: np.ndarray
    weights: np.ndarray
    log_odds: np.ndarray

    @property
    def width(self) -> int:
        return self.features.shape[1]

    def total(self, func: Callable[[Examples], np.ndarray]) -> np.ndarray:
        """Apply ``func``, which must sum over rows, to all examples and return the sums as a flat array."""
        return np.asarray(func(self), float).ravel()

    def mapped(self, func: Callable[[Examples], Examples]) -> Examples:
        """Return the examples transformed by ``func``, which must treat each row independently."""
        return func(self)

    def quantiles(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the exact quantiles of each feature's distinct values."""
        distinct = map(np.unique, self.features.T)
        return np.array(
            [
                _interpolate_quantiles(probabilities, np.arange(len(values)), values)
                for values in distinct
            ]
        )


class StoredExamples(NamedTuple):
    """DataFrame-backed ``Examples``. Every method runs a Spark job over all rows without collecting them."""

    rows: DataFrame
    width: int
    kind: np.dtype

    def total(self, func: Callable[[Examples], np.ndarray]) -> np.ndarray:
        def sum_partition(parts: Iterator[Examples]) -> Iterator[Columns]:
            yield [
                [np.asarray(sum(part.total(func) for part in parts), float).tobytes()]
            ]

        return sum(
            np.frombuffer(row.sums)
            for row in self._map(sum_partition, "sums binary").collect()
        )

    def mapped(self, func: Callable[[Examples], Examples]) -> StoredExamples:
        empty_output = func(_empty_examples(self.width, self.kind))
        rows = materialize_to_parquet(
            self._map(
                lambda parts: map(_serialize_examples, map(func, parts)), _PACKED_SCHEMA
            )
        )
        return StoredExamples(
            rows.coalesce(len(rows.inputFiles())),
            empty_output.width,
            empty_output.features.dtype,
        )

    def quantiles(self, probabilities: np.ndarray) -> np.ndarray:
        def get_distinct_values(part: Examples) -> Columns:
            values = list(map(np.unique, part.features.T))
            return owners(list(map(len, values))), np.concatenate(values, dtype=float)

        values = self._map(
            lambda parts: map(get_distinct_values, parts), "feature long, value double"
        ).distinct()
        window = Window.partitionBy("feature")
        rank = F.row_number().over(window.orderBy("value")) - 1
        max_rank = F.count("*").over(window) - 1
        is_near_quantile = F.exists(
            F.lit(probabilities.tolist()),
            lambda p: F.abs(p * F.col("last") - F.col("rank")) <= 1,
        )
        nearest = (
            values.withColumns({"rank": rank, "last": max_rank})
            .filter(is_near_quantile)
            .select("feature", "rank", "value")
        )
        feature_ids, ranks, nearest_values = np.array(sorted(nearest.collect())).T
        return np.array(
            [
                _interpolate_quantiles(
                    probabilities, ranks[group], nearest_values[group]
                )
                for group in runs(feature_ids)
            ]
        )

    def _map(
        self, func: Callable[[Iterator[Examples]], Iterator[Columns]], schema: str
    ) -> DataFrame:
        deserialize = functools.partial(
            _deserialize_examples, width=self.width, kind=self.kind
        )
        return map_batches(
            self.rows, lambda batches: func(map(deserialize, batches)), schema
        )


def examples_from_arrays(
    features: np.ndarray, outcomes: np.ndarray, weights: np.ndarray | None = None
) -> Examples:
    return Examples(
        features,
        outcomes,
        np.ones(len(features)) if weights is None else weights,
        np.zeros(len(features)),
    )


def examples_from_table(rows: DataFrame, width: int) -> Examples | StoredExamples:
    """Build examples from ``rows`` with a ``features`` array of length ``width`` and a binary ``outcome``.

    Duplicate rows are merged into one example, weighted by their count.
    """

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, width)
            yield _serialize_examples(
                examples_from_arrays(
                    features, batch["outcome"].to_numpy(), batch["weight"].to_numpy()
                )
            )

    rows = rows.select(
        F.col("features").cast("array<double>"), F.col("outcome").cast("double")
    )
    weighted = rows.groupBy("features", "outcome").agg(
        F.count("*").cast("double").alias("weight")
    )
    serialized, count = materialize_and_count(
        map_batches(weighted, serialize_batches, _PACKED_SCHEMA)
    )
    kind = np.dtype(float)
    if count > MAX_LOCAL_ROWS:
        n_partitions = min(
            math.ceil(count / MAX_LOCAL_ROWS),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        return StoredExamples(serialized.coalesce(n_partitions), width, kind)
    table = (
        serialized.toArrow()
        .sort_by([("features", "ascending"), ("outcome", "ascending")])
        .combine_chunks()
    )
    return (
        _deserialize_examples(table.to_batches()[0], width, kind)
        if count
        else _empty_examples(width, kind)
    )


def _empty_examples(width: int, kind: np.dtype) -> Examples:
    return examples_from_arrays(np.zeros((0, width), kind), np.zeros(0))


def _serialize_examples(part: Examples) -> Columns:
    return (
        to_binary_array(
            part.features.ravel(), np.arange(len(part.features) + 1) * part.width
        ),
        *part[1:],
    )


def _deserialize_examples(
    batch: pa.RecordBatch, width: int, kind: np.dtype
) -> Examples:
    features, *other_cols = batch.columns
    return Examples(
        utf8_buffers(features)[0].view(kind).reshape(-1, width),
        *(column.to_numpy() for column in other_cols),
    )


def _interpolate_quantiles(
    probabilities: np.ndarray, ranks: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.interp(probabilities * ranks[-1], ranks, values)
