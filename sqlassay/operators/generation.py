"""Run a user-supplied text generator, usually a language model, over records."""

from __future__ import annotations

import logging
import sys
import types
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.prompts import TEMPLATE_SQL
from sqlassay.operators.scoring import VARIANTS
from sqlassay.operators.task_code import register_pickle_by_value
from sqlassay.sources.workspace import materialize_to_parquet

# A record has the keys instruction, input and schema.
Record = Mapping[str, str]

# Library code is deserialized again for every task, so state shared across tasks must live in a separate module.
_WORKER_STATE = "sqlassay_worker_state"


@dataclass(frozen=True)
class BatchGenerator:
    """A generator that takes up to ``batch_size`` records per call and returns one text per record, in input order."""

    generate: Callable[[Sequence[Record]], Sequence[str | None]]
    batch_size: int = 32

    def __post_init__(self) -> None:
        require(self.batch_size > 0, "The batch size must be positive.")


# A generator maps a record to a text, or a batch of records to texts; a loader initializes a generator.
TextGenerator = Callable[[Record], str | None] | BatchGenerator
GeneratorLoader = Callable[[], TextGenerator]


class CachedGeneratorLoader:
    """Load a generator once per Python worker and reuse it across tasks, retries and micro-batches using this loader.

    Each worker caches one generator at a time and evicts it before loading another.
    """

    def __init__(self, load_generator: GeneratorLoader) -> None:
        self._load = load_generator
        self._identity = uuid.uuid4()

    @classmethod
    def of(cls, load_generator: GeneratorLoader) -> CachedGeneratorLoader:
        return (
            load_generator if isinstance(load_generator, cls) else cls(load_generator)
        )

    def __call__(self) -> BatchGenerator:
        cache = vars(
            sys.modules.setdefault(_WORKER_STATE, types.ModuleType(_WORKER_STATE))
        ).setdefault("generators", {})
        if self._identity not in cache:
            cache.clear()
            cache[self._identity] = _as_batch_generator(self._load())
        return cache[self._identity]


def with_generated_text(
    records: DataFrame,
    load_generator: GeneratorLoader,
    output_col: str = "actual",
    wanted: Column | bool = True,
    survive_crashes: bool = False,
) -> DataFrame:
    """Add generated text for each record where ``wanted`` is true. Workers with no such records skip loading the model.

    Records are batched by similar length to minimize padding. With ``survive_crashes``, a record on which the
    generator fails is logged on the executor and gets null, while the rest of its batch still gets generated text.
    """
    loader = CachedGeneratorLoader.of(load_generator)
    run_batch = _generate_with_bisection if survive_crashes else _generate_batch

    def generate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in map(pa.Array.to_pylist, batches):
            lengths = {
                i: sum(len(field or "") for field in row.values())
                for i, row in enumerate(rows)
                if row
            }
            sorted_indices = sorted(lengths, key=lengths.get)
            texts = {}
            while len(texts) < len(sorted_indices):
                generator = loader()
                batch_indices = sorted_indices[
                    len(texts) : len(texts) + generator.batch_size
                ]
                texts.update(
                    zip(
                        batch_indices,
                        run_batch(generator, [rows[i] for i in batch_indices]),
                    )
                )
            yield pa.array(map(texts.get, range(len(rows))), pa.string())

    register_pickle_by_value()
    record = F.struct(
        "instruction",
        F.col("input_text").alias("input"),
        F.col("schema_text").alias("schema"),
    )
    # Mark the UDF nondeterministic so the optimizer never calls the model twice for the same row.
    return records.withColumn(
        output_col,
        F.arrow_udf(generate, "string").asNondeterministic()(
            F.when(F.lit(wanted), record)
        ),
    )


def generate_variants(
    records: DataFrame,
    key: str,
    load_base: GeneratorLoader,
    load_adapter: GeneratorLoader,
) -> DataFrame:
    """Return the base and adapter predictions as ``key``, ``variant_name`` and ``actual``.

    The generators run sequentially so a worker holds only one model at a time. Their output is materialized so every
    downstream step sees the same texts.
    """
    base_df, adapter_df = (
        materialize_to_parquet(
            with_generated_text(records, loader).select(
                key, F.lit(variant).alias("variant_name"), "actual"
            )
        )
        for variant, loader in zip(VARIANTS, (load_base, load_adapter))
    )
    return base_df.union(adapter_df)


def load_template_generator() -> TextGenerator:
    """Return a model-free generator that produces the placeholder query for every record."""
    return lambda record: TEMPLATE_SQL.format(
        record["input"].strip().replace("'", "''")
    )


def load_correcting_generator() -> TextGenerator:
    """Return a model-free batch generator that echoes each input with FORM corrected to FROM.

    It appends a prompt header to mimic a model generating past the end of its answer.
    """

    def generate(records: Sequence[Record]) -> list[str]:
        return [
            record["input"].replace("FORM", "FROM") + "\n### Instruction:"
            for record in records
        ]

    return BatchGenerator(generate)


def _as_batch_generator(generator: TextGenerator) -> BatchGenerator:
    """Wrap a per-record generator in a ``BatchGenerator``; return a batch generator unchanged.

    Uses ``callable`` rather than ``isinstance``, since a caller's module may ship its own copy of the class to workers.
    """
    return (
        BatchGenerator(lambda records: [*map(generator, records)], 1)
        if callable(generator)
        else generator
    )


def _generate_batch(
    generator: BatchGenerator, records: Sequence[Record]
) -> Sequence[str | None]:
    texts = list(generator.generate(records))
    require(
        len(texts) == len(records),
        f"The generator gave {len(texts)} texts for {len(records)} records.",
    )
    return texts


def _generate_with_bisection(
    generator: BatchGenerator, records: Sequence[Record]
) -> Sequence[str | None]:
    """Generate texts, retrying a failed batch in halves to isolate bad records and recover from out-of-memory errors."""
    try:
        return [
            text if isinstance(text, str) else None
            for text in _generate_batch(generator, records)
        ]
    except Exception:
        if len(records) == 1:
            logging.getLogger(__name__).exception("The generator failed on a record")
            return [None]
    midpoint = len(records) // 2
    return [
        *_generate_with_bisection(generator, records[:midpoint]),
        *_generate_with_bisection(generator, records[midpoint:]),
    ]
