"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into shards, so no single source or long document can cause skew. Each shard is streamed
through a packer whose only state is its open sequences. Pieces arrive in waves sorted by descending length: long
pieces open sequences and short ones fill them, which approximates best-fit decreasing over the whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlassay.errors import DataError, require
from sqlassay.llm.tasks import Columns, map_batches, transposed
from sqlassay.sources.workspace import materialize_to_parquet

_SEQUENCE_BITS = 32


class BestFitPacker:
    """Assign each piece to the best-fitting open sequence, closing the fullest one when ``open_bins`` is exceeded.

    Bit ``n`` of the bitset is set while some open sequence has exactly ``n`` free slots, so both the best fit and
    the fullest sequence can be found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, open_bins: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._max_open = open_bins
        self._next_id = first_id
        self._by_free_space: dict[int, list[int]] = {}
        self._bitset = 0
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place the next piece and return its sequence id and offset."""
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence_id = self._take(free_space)
        else:
            free_space = self._capacity
            sequence_id = self._next_id
            self._next_id += 1
        if free_space > length:
            if self._open == self._max_open:
                self._take(_lowest_set_bit(self._bitset))
            self._put(free_space - length, sequence_id)
        return sequence_id, self._capacity - free_space

    def _put(self, free_space: int, sequence_id: int) -> None:
        self._by_free_space.setdefault(free_space, []).append(sequence_id)
        self._bitset |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        sequence_ids = self._by_free_space[free_space]
        if len(sequence_ids) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return sequence_ids.pop()


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 8192,
    shard_size: int = 32_768,
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns or replacing existing ones.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as produced by ``tokenize_into_pieces``. Other columns
    are passed through. Pieces in a sequence are contiguous from offset 0. Ties in length are broken by id, so the
    result is independent of the cluster and the input row order. Raises ``DataError`` if a length is null or not
    between 1 and ``capacity``. Empty input returns no rows.
    """
    require(
        min(capacity, open_bins, shard_size) > 0,
        "capacity, open_bins and shard_size must be positive.",
    )
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    total_count, valid_count = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise DataError(
            f"{total_count - valid_count} pieces don't have a length from 1 to {capacity}."
        )
    num_shards = max(1, math.ceil(total_count / shard_size))
    num_waves = max(1, math.ceil(total_count / num_shards / open_bins))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer, current_shard = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    packer = BestFitPacker(capacity, open_bins, shard << _SEQUENCE_BITS)
                    current_shard = shard
                placements.append(packer.place(length))
            yield *batch["row"].flatten(), *transposed(placements, 2)

    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards * num_waves))
    sharded = pieces.select(
        (bucket % num_shards).alias("shard"),
        bucket.alias("wave"),
        F.struct("*").alias("row"),
    )
    sort_keys = ["shard", "wave", F.desc("row.length"), "row.doc_id", "row.piece"]
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return map_batches(
        sharded.repartition("shard").sortWithinPartitions(*sort_keys),
        pack_partition,
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
