"""Run vectorized NumPy and Arrow code on DataFrame partitions, in chunks sized independently of the partition."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sqlassay.llm.arrays import sizes_to_offsets, run_bounds
from sqlassay.operators.task_code import register_pickle_by_value

# One array or list per output column.
Columns = Sequence[Any]

# Sized so that the arrays derived from a chunk fit in a core's CPU cache. Longer texts are not split.
CHUNK_BYTES = 1 << 18
_ROW_BYTES = 64
# Each batch is copied several times during transfer to Python, and all copies are outside the executor heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"
_KEYS_PER_COUNT_BATCH = 1 << 22


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns instead of record batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, and Arrow's memory pool would otherwise retain this task's peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``CHUNK_BYTES`` in the ``text`` column."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts. The input must not contain nulls."""
    _prepare_session(SparkSession.active())

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[chunk_slice])
                for chunk_slice in _chunk_slices(texts, CHUNK_BYTES)
            )

    return F.arrow_udf(apply_in_chunks, return_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``. Group size must be bounded.

    Unlike ``applyInArrow``, this processes thousands of small groups per call.
    """
    return flat_map_groups(df, key, lambda groups: [func(groups)], schema)


def flat_map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_groups``, but ``func`` may yield any number of batches."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending_batches, batch])
            last_group_start = run_bounds(batch[key].to_numpy())[-2]
            pending_batches = [batch.slice(last_group_start)]
            if last_group_start:
                yield from func(batch.slice(0, last_group_start))
        for batch in pending_batches:
            yield from func(batch)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in _chunk_slices(batch["text"], size)
        )


def partial_counts(key_arrays: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Yield distinct keys and their partial counts, a few million keys at a time, for Spark to sum."""
    buffer, num_buffered = [], 0
    for keys in key_arrays:
        buffer.append(keys)
        num_buffered += len(keys)
        if num_buffered >= _KEYS_PER_COUNT_BATCH:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def transposed(rows: Sequence[Sequence[Any]], width: int) -> Columns:
    return [[row[col_idx] for row in rows] for col_idx in range(width)]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values are the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(offsets: np.ndarray, **fields: Any) -> pa.Array:
    return lists(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def flatten_list_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list. Null lists have length 0."""
    return column.flatten(), column.value_lengths().fill_null(0).to_numpy()


def _chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split an array without nulls into slices of about ``size`` bytes."""
    start_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    return itertools.starmap(
        slice, itertools.pairwise(run_bounds(start_offsets // size).tolist())
    )


def _prepare_session(spark: SparkSession) -> None:
    """Register task code for pickling by value, and set a small Arrow batch size unless one is already configured."""
    register_pickle_by_value()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
