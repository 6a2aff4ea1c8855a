"""Read large multiline CSV files and large JSON arrays in parallel.

Spark treats these files as non-splittable, because a task starting mid-file can't tell whether it is inside quotes.
This module first scans each chunk (file split) under both assumptions. The results, a few numbers per chunk, determine
the parser state at the start of each chunk. Each task then assembles its own records, and only records at chunk
boundaries are shuffled.
"""

from __future__ import annotations

import csv
import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.errors import DataError
from sqlassay.functions.expressions import let
from sqlassay.operators.task_code import register_pickle_by_value
from sqlassay.sources.workspace import pinned, materialize_to_parquet

_CSV_OPTIONS = {"escape": '"'}
_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_UNCLOSED_CSV_LINE = rf'^(?:(?:{_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD}\z'
# Matches a JSON string. If it is unterminated, group 1 captures its opening quote.
_JSON_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"|(").*'
_EMPTY_JSON_RECORD = r"^(?:\s*+\[?\s*+\]\s*+\})?\z"

# Parts of a chunk: the text through its first record boundary, a complete record, and the text after its last boundary.
_HEAD, _WHOLE, _TAIL = range(3)

_ChunkKey = tuple[str, int]


class _RecordSyntax(NamedTuple):
    """Rules for splitting a file into records.

    The file is split into fragments after each ``separator``. A separator ends a record if it is outside quotes and
    leaves no nesting level open. For a fragment that starts outside quotes, ``effect`` returns the state transition:
    whether it ends inside quotes, and the change in nesting depth.
    """

    separator: str
    effect: Callable[[Column], Column]
    final_depth: int


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from CSV files with identical headers. Columns missing from the header are null.

    Quoted fields may contain commas, line breaks and doubled quotes. Blank lines are skipped, and values of the wrong
    type become null. A file that ends inside quotes raises an error.
    """

    def state_transition(line: Column) -> Column:
        return F.array(line.rlike(_UNCLOSED_CSV_LINE).cast("int"), F.lit(0))

    records_df = _read_records(spark, path, _RecordSyntax("\n", state_transition, 0))
    records_df = records_df.withColumn("text", F.regexp_replace("text", r"\r?\n\z", ""))
    headers = [
        row.text
        for row in records_df.filter("is_first")
        .select("text")
        .distinct()
        .limit(2)
        .collect()
    ]
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    header_names = [name.lower() for name in next(csv.reader(headers), types)]
    if len(headers) > 1 or types.keys().isdisjoint(header_names):
        raise DataError(
            f"{path}: every file must start with the same header, with columns among {', '.join(types)}."
        )

    csv_schema = ", ".join(
        f"_{index} {types.get(name, 'string')}"
        for index, name in enumerate(header_names)
    )
    data_df = records_df.filter(~F.col("is_first") & (F.col("text") != ""))
    parsed_df = data_df.select(
        F.inline(F.array(F.from_csv("text", csv_schema, _CSV_OPTIONS)))
    )
    columns = {name: F.col(f"_{index}") for index, name in enumerate(header_names)}
    return parsed_df.select(
        *(
            columns.get(name, F.lit(None).cast(dtype)).alias(name)
            for name, dtype in types.items()
        )
    )


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read objects from files that each contain one JSON array, single-line or multiline. Fail on malformed input."""

    def state_transition(fragment: Column) -> Column:
        def transition_from_stripped(stripped: Column) -> Column:
            in_quotes, closes_object = (
                stripped.endswith(char).cast("int") for char in '"}'
            )
            return F.array(
                in_quotes, F.regexp_count(stripped, F.lit(r"\{")) - closes_object
            )

        return let(
            F.regexp_replace(fragment, _JSON_STRING, "$1"), transition_from_stripped
        )

    # A separator is also appended to the text after the last object, so the final depth is -1.
    objects_df = _read_records(
        spark, path, _RecordSyntax("}", state_transition, -1)
    ).filter(~F.col("text").rlike(_EMPTY_JSON_RECORD))
    parsed = F.from_json(
        F.regexp_replace("text", r"^\s*+[\[,]", ""), schema, {"mode": "FAILFAST"}
    )
    return objects_df.select(F.inline(F.array(parsed)))


def _read_records(spark: SparkSession, path: str, syntax: _RecordSyntax) -> DataFrame:
    """Return each record's ``text``, including its separator, with ``is_first`` marking the first record of a file."""
    text = F.concat("value", F.lit(syntax.separator))
    transitions = F.concat(
        syntax.effect(text), syntax.effect(F.concat(F.lit('"'), text))
    )
    fragments_df = spark.read.text(str(path), lineSep=syntax.separator)
    fragments_df = fragments_df.select(
        "_metadata.file_path", "_metadata.file_block_start", text, transitions
    )
    # Checkpoint, because a second scan could split the files at different offsets.
    fragments_df = pinned(fragments_df.toDF("file", "start", "text", "effects"))
    register_pickle_by_value()
    start_states = _compute_chunk_start_states(fragments_df, syntax)
    schema = "file string, start long, part long, text string"
    parts_df = materialize_to_parquet(
        fragments_df.mapInArrow(
            lambda batches: _assemble_records(batches, start_states), schema
        )
    )

    file_window = (
        Window.partitionBy("file")
        .orderBy("start", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_df = parts_df.filter(F.col("part") != _WHOLE).withColumn(
        "record", F.count_if(F.col("part") == _HEAD).over(file_window)
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct("start", "part", "text")))[
        "text"
    ]
    merged_df = boundary_df.groupBy("file", "record").agg(
        F.array_join(ordered_texts, "").alias("text")
    )
    complete_df = parts_df.filter(F.col("part") == _WHOLE).select(
        "text", F.lit(False).alias("is_first")
    )
    return complete_df.union(
        materialize_to_parquet(
            merged_df.select("text", (F.col("record") == 0).alias("is_first"))
        )
    )


def _compute_chunk_start_states(
    fragments_df: DataFrame, syntax: _RecordSyntax
) -> dict[_ChunkKey, tuple[int, int]]:
    """Return the quote state and nesting depth at the start of each chunk.

    The result is held on the driver, like Spark's own list of file splits.
    """

    def compute_end_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), chunk_batches in _group_batches_by_chunk(batches):
            end_states = [(0, 0), (1, 0)]
            for batch in chunk_batches:
                end_states = [
                    _compute_parser_states(batch, *state)[:, -1].tolist()
                    for state in end_states
                ]
            yield pa.record_batch(
                {"file": [file], "start": [start], "ends": [end_states]}
            )

    end_states_df = fragments_df.drop("text").mapInArrow(
        compute_end_states, "file string, start long, ends array<array<long>>"
    )
    start_states = {}
    for file, chunks in itertools.groupby(
        sorted(end_states_df.collect()), lambda chunk: chunk.file
    ):
        in_quotes = depth = 0
        for chunk in chunks:
            start_states[file, chunk.start] = in_quotes, depth
            in_quotes, depth = (
                chunk.ends[in_quotes][0],
                depth + chunk.ends[in_quotes][1],
            )
        if in_quotes or depth != syntax.final_depth:
            raise DataError(f"{file} ends before its quotes or brackets do.")
    return start_states


def _assemble_records(
    batches: Iterable[pa.RecordBatch], start_states: dict[_ChunkKey, tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        chunk_key: _ChunkKey, part_type: int, texts: pa.Array
    ) -> pa.RecordBatch:
        constant_columns = (
            pa.repeat(value, len(texts)) for value in (*chunk_key, part_type)
        )
        return pa.record_batch(
            [*constant_columns, texts], ["file", "start", "part", "text"]
        )

    for chunk_key, chunk_batches in _group_batches_by_chunk(batches):
        state = start_states[chunk_key]
        partial_record = pa.array([""])
        head_count = 1
        for batch in chunk_batches:
            in_quotes, depth = _compute_parser_states(batch, *state)
            texts = pa.concat_arrays([partial_record, batch["text"]])
            offsets = np.concatenate(
                [[0], np.flatnonzero((in_quotes == 0) & (depth <= 0)) + 2, [len(texts)]]
            )
            records = pc.binary_join(
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), ""
            )
            state, records, partial_record = (
                (in_quotes[-1], depth[-1]),
                records[:-1],
                records[-1:],
            )
            if len(records):
                yield from (
                    build_batch(chunk_key, _HEAD, records[:head_count]),
                    build_batch(chunk_key, _WHOLE, records[head_count:]),
                )
                head_count = 0
        yield build_batch(chunk_key, _TAIL, partial_record)


def _group_batches_by_chunk(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_ChunkKey, Iterator[pa.RecordBatch]]]:
    def split_by_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = {
            end
            for key in ("file", "start")
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        return (
            batch[start:end]
            for start, end in itertools.pairwise([0, *sorted(run_ends)])
        )

    split_batches = itertools.chain.from_iterable(map(split_by_chunk, batches))
    return itertools.groupby(
        split_batches,
        lambda batch: (batch["file"][0].as_py(), batch["start"][0].as_py()),
    )


def _compute_parser_states(
    fragments: pa.RecordBatch, in_quotes: int, depth: int
) -> np.ndarray:
    """Return the quote state and nesting depth after each fragment.

    A fragment either preserves the quote state, toggles it, or resets it to a fixed value.
    """
    quote_states, depth_deltas = (
        fragments["effects"].flatten().to_numpy().reshape(-1, 2, 2).T
    )
    indices = np.arange(len(fragments))
    toggle_counts = np.cumsum(quote_states[0] > quote_states[1])
    last_reset = np.maximum.accumulate(
        np.where(quote_states[0] == quote_states[1], indices, -1)
    )
    in_quotes_after = (
        toggle_counts
        + np.where(
            last_reset < 0, in_quotes, (quote_states[0] - toggle_counts)[last_reset]
        )
    ) % 2
    return np.array(
        [
            in_quotes_after,
            depth
            + np.cumsum(
                depth_deltas[np.append(in_quotes, in_quotes_after[:-1]), indices]
            ),
        ]
    )
