"""Persist a search index across sessions, and add or remove documents without re-reading the indexed texts.

Term posting lists store term frequencies rather than scores, so they remain valid as the corpus grows. Only the maximum
joint impacts (``peak``) of pair lists depend on the whole corpus.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.errors import DataError
from sqlassay.llm.arrays import sizes_to_offsets, owners, runs
from sqlassay.llm.documents import filter_by_ids, materialise_ids
from sqlassay.llm.inverted_index import NO_TERM, Bm25, InvertedIndex, build_index
from sqlassay.llm.tasks import Columns, flat_map_groups, flatten_list_column, lists
from sqlassay.sources.outputs import get_latest_published_run, start_run
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

_POSTINGS_TABLE = "lists"


def save_index(index: InvertedIndex, folder: str) -> InvertedIndex:
    """Publish the index, including pair lists, as a new run in ``folder`` and return an index backed by that run.

    Searches against earlier runs are unaffected, and an interrupted save leaves the published index unchanged.
    """
    run = start_run(index.lists.sparkSession, folder)
    saved_postings = run.write_table(_POSTINGS_TABLE, index.lists)
    run.publish(
        {
            "documents": index.documents,
            "terms": index.terms,
            "scoring": dataclasses.asdict(index.scoring),
        }
    )
    return dataclasses.replace(index, lists=saved_postings)


def open_index(spark: SparkSession, folder: str) -> InvertedIndex:
    """Load the latest index saved in ``folder``. Raises ``DataError`` if there is none."""
    run = get_latest_published_run(spark, folder)
    if run is None or "scoring" not in run.report:
        raise DataError(f"{folder} holds no saved index.")
    return InvertedIndex(
        run.table(_POSTINGS_TABLE),
        run.report["documents"],
        run.report["terms"],
        Bm25(**run.report["scoring"]),
    )


def add_documents(index: InvertedIndex, docs: DataFrame) -> InvertedIndex:
    """Return the index with new shards appended for ``docs``. Rankings match those of a full rebuild.

    Documents whose ID is already indexed keep their existing text, so adding a batch is idempotent. Other rows are
    handled as in ``build_index``. If any document is added, pair lists are dropped because their ``peak`` values would
    no longer be upper bounds; rebuild them with ``with_pair_lists``.
    """
    indexed_ids = index.lists.filter(F.col("term") == NO_TERM).select(
        F.explode("doc_ids").alias("doc_id")
    )
    existing_ids = indexed_ids.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    delta_index = build_index(filter_by_ids(docs, existing_ids, "anti"), index.scoring)
    if not delta_index.documents:
        return index
    merged_postings = index.lists.filter(F.col("partner") == NO_TERM).unionByName(
        delta_index.lists
    )
    return InvertedIndex(
        merged_postings,
        index.documents + delta_index.documents,
        index.terms + delta_index.terms,
        index.scoring,
    )


def remove_documents(index: InvertedIndex, ids: DataFrame) -> InvertedIndex:
    """Return the index without the documents whose ``doc_id`` is in ``ids``. Rankings match those of a full rebuild.

    Only shards containing a removed document are rewritten, and its data is fully purged from them. Null, duplicate and
    unknown IDs are harmless. If any document is removed, pair lists are dropped. To update a text, remove its document
    and add it again.
    """
    postings = index.lists.filter(F.col("partner") == NO_TERM)
    headers = postings.filter(F.col("term") == NO_TERM).withColumnsRenamed(
        {"doc_ids": "doc_id", "counts": "length"}
    )
    doc_positions = headers.select(
        "shard", F.posexplode(F.arrays_zip("doc_id", "length"))
    ).select("shard", "pos", "col.*")
    removed_docs = doc_positions.join(ids.select("doc_id").distinct(), "doc_id", "semi")
    removed_docs, (num_removed_docs, num_removed_tokens) = materialize_and_count(
        removed_docs, F.array(F.count("*"), F.sum("length"))
    )
    if not num_removed_docs:
        return index

    affected_shard_ids = materialise_ids(removed_docs.select("shard").distinct())
    shard_rows = postings.drop("partner", "peak")
    tombstones = removed_docs.groupBy("shard").agg(
        F.collect_list("pos").alias("places")
    )
    shards = shard_rows.join(affected_shard_ids, "shard", "semi").unionByName(
        tombstones, allowMissingColumns=True
    )
    rewritten = materialize_to_parquet(
        flat_map_groups(shards, "shard", _remove_from_shards, shard_rows.schema)
    )
    rewritten = rewritten.withColumns({"partner": F.lit(NO_TERM), "peak": F.lit(0)})
    remaining_postings = postings.join(affected_shard_ids, "shard", "anti").unionByName(
        rewritten
    )
    return InvertedIndex(
        remaining_postings,
        index.documents - num_removed_docs,
        index.terms - num_removed_tokens,
        index.scoring,
    )


def _remove_from_shards(shards: pa.RecordBatch) -> Iterator[Columns]:
    """Rewrite each shard without its removed documents, using its first remaining document ID as the new shard ID.

    Each input shard includes a tombstone row with a null term and the document positions to remove.
    """
    for shard_slice in runs(shards["shard"].to_numpy()):
        rows = shards[shard_slice].sort_by("term")
        header, term_lists, tombstone = rows[:1], rows[1:-1], rows[-1:]
        doc_mask = np.ones(header["size"][0].as_py(), bool)
        doc_mask[tombstone["places"].flatten().to_numpy()] = False
        doc_ids, lengths = (
            header[name].flatten().to_numpy()[doc_mask]
            for name in ("doc_ids", "counts")
        )
        if not len(doc_ids):
            continue
        yield doc_ids[:1], [NO_TERM], [len(doc_ids)], [None], [lengths], [doc_ids]

        positions, sizes = flatten_list_column(term_lists["places"])
        posting_mask, new_positions = (
            doc_mask[positions.to_numpy()],
            (np.cumsum(doc_mask, dtype=np.int32) - 1)[positions.to_numpy()],
        )
        term_idx, sizes = np.unique(owners(sizes)[posting_mask], return_counts=True)
        term_freqs = term_lists["counts"].flatten().to_numpy()
        postings = (
            lists(sizes_to_offsets(sizes), values[posting_mask])
            for values in (new_positions, term_freqs)
        )
        terms, null_doc_ids = (
            term_lists[name].take(term_idx) for name in ("term", "doc_ids")
        )
        yield np.full(len(term_idx), doc_ids[0]), terms, sizes.astype(
            np.int32
        ), *postings, null_doc_ids
