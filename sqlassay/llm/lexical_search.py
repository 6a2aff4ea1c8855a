"""Exact top-k retrieval for batches of queries, using MaxScore with upper bounds on term pairs.

MaxScore (Turtle and Flood, 1995) maintains a score threshold for the top k. The most frequent terms of a query, whose
combined upper bound is below it, are non-essential: they generate no candidates, and their posting lists are only
probed while a candidate can still reach the threshold.

The sum of each term's maximum impact is a loose bound, since few documents score highest on several terms. The index
therefore also stores intersection lists for term pairs, with their maximum joint impact. A query's upper bound is the
minimum-cost cover of its terms by pairs and single terms, and the top documents of the pair lists seed its threshold.

Queries are processed in blocks. Spark selects the posting lists that a block needs and groups them by shard.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import (
    batch_slices,
    find_sorted,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    runs,
)
from sqlassay.llm.inverted_index import NO_TERM, Bm25, InvertedIndex, extract_terms
from sqlassay.llm.tasks import Columns, flat_map_groups, flatten_list_column, lists
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

# Target number of query terms per block. Each block is sent to every task.
BLOCK_TERMS = 200_000

_HITS_SCHEMA = "item_id long, doc_id long, score long"
_PAIR_LISTS_SCHEMA = (
    "shard long, term string, partner string, size int, places array<int>, peak long"
)
_PROBE_BATCH_SIZE = 1 << 20
_MERGE_PARTITIONS = 64
_NONE = -1


def with_pair_lists(
    index: InvertedIndex, query_log: DataFrame, block_terms: int = BLOCK_TERMS
) -> InvertedIndex:
    """Return the index with materialized intersection lists for the term pairs in ``query_log``.

    Terms are paired when they are adjacent after sorting a query by term rarity. Existing pair lists are replaced.
    Pair lists are only an optimization: queries that aren't in the log get the same results.
    """
    term_lists = index.lists.filter(F.col("partner") == NO_TERM)
    blocks = _iter_query_blocks(index, query_log, block_terms)
    pair_lists = [
        materialize_to_parquet(
            _map_shards(term_lists, block, _build_pair_lists, _PAIR_LISTS_SCHEMA)
        )
        for block in blocks
    ]
    union = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return dataclasses.replace(
        index, lists=functools.reduce(union, pair_lists, term_lists)
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``queries`` must have ``item_id`` and ``text`` columns. A score is the sum of the impacts of the query's distinct
    terms and must be positive. Ties are broken by ascending ``doc_id``. Queries with a null id, null text or no
    indexed terms produce no rows. Duplicate ids are resolved by keeping the lexicographically greatest text. A query
    longer than a block is not split.
    """
    require(k > 0, "k must be positive.")
    is_pair = F.col("partner") != NO_TERM
    pruned_lists = index.lists.withColumn(
        "places", F.when(is_pair, F.slice("places", 1, k)).otherwise(F.col("places"))
    )
    hits = create_small_df(queries.sparkSession, [], _HITS_SCHEMA)
    for block in _iter_query_blocks(index, queries, block_terms):
        block_hits = _map_shards(
            pruned_lists, block, _ShardRanker(k), _HITS_SCHEMA
        ).withColumn("merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        hits = hits.union(
            materialize_to_parquet(_best(block_hits, k, "merger").select(*hits.columns))
        )
    return _best(hits, k).select("item_id", "rank", "doc_id", "score")


def prefix_upper_bounds(
    max_impacts: Sequence[int], max_joint_impacts: Sequence[int | None]
) -> list[int]:
    """Return score upper bounds for the first 0, 1, 2... terms, using joint impacts of adjacent terms where known."""
    bounds = [0, *max_impacts[:1]]
    for previous, current, joint in zip(
        max_impacts, max_impacts[1:], max_joint_impacts
    ):
        unpaired_bound = bounds[-1] + current
        bounds.append(
            unpaired_bound
            if joint is None
            else min(unpaired_bound, bounds[-2] + max(joint, previous, current))
        )
    return bounds


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries encoded as sorted indices into ``terms``, which is ordered from most to least frequent."""

    terms: pa.Array
    weights: np.ndarray
    queries: dict[int, list[int]]
    pairs: np.ndarray
    scoring: Bm25
    corpus_size: tuple[int, int]


class _Shard:
    """One shard's posting lists for a query block, with term lists concatenated into document indices and impacts."""

    def __init__(self, rows: pa.RecordBatch, block: _QueryBlock) -> None:
        rows = rows.sort_by([("second", "ascending"), ("first", "ascending")])
        pairs_start = np.searchsorted(rows["second"].to_numpy(), 0)
        header = rows[:1]
        term_rows = rows[1:pairs_start]
        self._pairs = rows[pairs_start:]
        self.block = block
        self.name = header["shard"][0].as_py()
        self.doc_ids = header["doc_ids"].flatten().to_numpy()

        doc_indices, sizes = flatten_list_column(term_rows["places"])
        self.terms = np.repeat(term_rows["first"].to_numpy().astype(np.int64), sizes)
        self.starts = np.searchsorted(self.terms, np.arange(len(block.terms) + 1))
        self.places = doc_indices.to_numpy().astype(np.int64)
        norms = block.scoring.length_norms(
            header["counts"].flatten().to_numpy(), *block.corpus_size
        )
        term_freqs = term_rows["counts"].flatten().to_numpy().astype(np.int64)
        self.impacts = block.scoring.impacts(
            block.weights[self.terms], term_freqs, norms[self.places]
        )

    def term_lists(self) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
        """Return the document indices, impacts and maximum impact of each term in the shard."""
        return {
            int(self.terms[run.start]): (
                self.places[run],
                self.impacts[run],
                int(self.impacts[run].max()),
            )
            for run in runs(self.terms)
        }

    def pair_lists(self) -> dict[tuple[int, int], tuple[list[int], int]]:
        first, second, doc_indices, max_impacts = (
            self._pairs[name].to_pylist()
            for name in ("first", "second", "places", "peak")
        )
        return dict(zip(zip(first, second), zip(doc_indices, max_impacts)))


class _ShardRanker:
    """Search shards sequentially. Each task gets its own copy, which tracks the top scores across its shards."""

    def __init__(self, k: int) -> None:
        self._k = k
        self._best: dict[int, list[int]] = {}

    def __call__(self, shard: _Shard) -> Iterator[Columns]:
        term_lists = shard.term_lists()
        pair_lists = shard.pair_lists()
        hits = []
        for item_id, query in shard.block.queries.items():
            matched_terms = [term for term in query if term in term_lists]
            pairs = [
                pair_lists.get(pair, ([], None))
                for pair in itertools.pairwise(matched_terms)
            ]
            bounds = prefix_upper_bounds(
                [term_lists[term][2] for term in matched_terms],
                [impact for _, impact in pairs],
            )
            top_scores = self._best.get(item_id, [1] * self._k)
            if bounds[-1] < top_scores[-1]:
                continue
            postings = [term_lists[term][:2] for term in matched_terms]
            seeds = np.array(
                sorted({idx for doc_indices, _ in pairs for idx in doc_indices}),
                np.int64,
            )
            _, seed_scores = _score_candidates(
                postings, bounds, seeds, np.zeros_like(seeds), top_scores[-1]
            )
            threshold = self._top(top_scores, seed_scores)[-1]
            doc_indices, scores = _max_score_search(
                postings, bounds, threshold, len(shard.doc_ids)
            )
            top = np.lexsort((shard.doc_ids[doc_indices], -scores))[: self._k]
            self._best[item_id] = self._top(top_scores, scores[top])
            hits.append(
                (
                    np.full(len(top), item_id),
                    shard.doc_ids[doc_indices[top]],
                    scores[top],
                )
            )
        if hits:
            yield [np.concatenate(column) for column in zip(*hits)]

    def _top(self, top_scores: list[int], scores: np.ndarray) -> list[int]:
        return sorted(top_scores + scores.tolist(), reverse=True)[: self._k]


_Postings = Sequence[tuple[np.ndarray, np.ndarray]]


def _max_score_search(
    postings: _Postings, bounds: list[int], threshold: int, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of documents that reach ``threshold``. Each must contain an essential term."""
    num_nonessential = sum(bound < threshold for bound in bounds[1:])
    scores = np.zeros(num_docs, np.int64)
    for doc_indices, impacts in postings[num_nonessential:]:
        scores[doc_indices] += impacts
    candidates = np.flatnonzero(scores + bounds[num_nonessential] >= threshold)
    return _score_candidates(
        postings[:num_nonessential], bounds, candidates, scores[candidates], threshold
    )


def _score_candidates(
    postings: _Postings,
    bounds: list[int],
    candidates: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add the remaining impacts, rarest term first, pruning candidates that can no longer reach ``threshold``."""
    for (doc_indices, impacts), remaining_bound in reversed(
        list(zip(postings, bounds))
    ):
        if not len(candidates):
            break
        found, positions = find_sorted(doc_indices, candidates)
        scores[found] += impacts[positions]
        is_competitive = scores >= threshold - remaining_bound
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    return candidates, scores


def _build_pair_lists(shard: _Shard) -> Iterator[Columns]:
    """Intersect posting lists by probing with the rarer term. Empty lists are kept, as they give the tightest bound."""
    sizes = np.diff(shard.starts)
    num_docs = len(shard.doc_ids)
    keys = shard.terms * num_docs + shard.places
    pairs = shard.block.pairs[sizes[shard.block.pairs].all(axis=1)]
    for batch_slice in batch_slices(sizes[pairs[:, 1]], _PROBE_BATCH_SIZE):
        common, rare = pairs[batch_slice].T
        pair_idx = owners(sizes[rare])
        probes = concat_ranges(shard.starts[rare], sizes[rare])
        found, positions = find_sorted(
            keys, common[pair_idx] * num_docs + shard.places[probes]
        )
        pair_idx = pair_idx[found]
        joint_impacts = shard.impacts[probes[found]] + shard.impacts[positions]
        order = np.lexsort((-joint_impacts, pair_idx))
        group_starts = run_bounds(pair_idx)[:-1]
        pair_sizes = np.bincount(pair_idx, minlength=len(rare)).astype(np.int32)
        max_impacts = np.zeros(len(rare), np.int64)
        max_impacts[pair_idx[group_starts]] = joint_impacts[order[group_starts]]
        doc_indices = lists(
            sizes_to_offsets(pair_sizes),
            shard.places[positions[order]].astype(np.int32),
        )
        yield np.full(len(rare), shard.name), *map(
            shard.block.terms.take, (common, rare)
        ), pair_sizes, doc_indices, max_impacts


def _iter_query_blocks(
    index: InvertedIndex, queries: DataFrame, block_terms: int
) -> Iterator[_QueryBlock]:
    """Yield blocks of about ``block_terms`` query terms, together with the corpus weights of those terms."""
    require(block_terms > 0, "The size of a block must be positive.")
    texts = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.max("text").alias("text")
    )
    query_terms, num_terms = materialize_and_count(
        texts.dropna().select("item_id", F.explode(extract_terms("text")).alias("term"))
    )
    vocabulary = query_terms.select("term").distinct()
    term_lists = index.lists.filter(F.col("partner") == NO_TERM)
    if num_terms <= block_terms:
        term_lists = term_lists.join(F.broadcast(vocabulary), "term", "semi")
    weights = term_lists.groupBy("term").agg(
        index.scoring.weight(F.sum("size"), index.documents).alias("weight")
    )
    weighted_terms = materialize_to_parquet(
        salted_lookup_join(query_terms, weights.filter("weight > 0"), ["term"], "inner")
    )

    num_blocks = math.ceil(num_terms / block_terms)
    for block_id in range(num_blocks):
        rows = weighted_terms.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
        ).toArrow()
        rows = rows.sort_by([("weight", "ascending"), ("term", "ascending")])
        if not len(rows):
            continue
        terms, encoded_queries = rows["term"].combine_chunks().dictionary_encode(), {}
        for item_id, term in zip(
            rows["item_id"].to_pylist(), terms.indices.to_pylist()
        ):
            encoded_queries.setdefault(item_id, []).append(term)
        term_weights = rows["weight"].to_numpy()[
            run_bounds(terms.indices.to_numpy())[:-1]
        ]
        pairs = np.array(
            sorted(
                {
                    pair
                    for query in encoded_queries.values()
                    for pair in itertools.pairwise(query)
                }
            ),
            np.int64,
        )
        corpus_size = index.documents, index.terms
        yield _QueryBlock(
            terms.dictionary,
            term_weights,
            encoded_queries,
            pairs.reshape(-1, 2),
            index.scoring,
            corpus_size,
        )


def _map_shards(
    index_lists: DataFrame,
    block: _QueryBlock,
    func: Callable[[_Shard], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's header row and the lists that the block references, at most two per term."""
    terms = [*block.terms.to_pylist(), NO_TERM]
    term_id_pairs = [
        *((term, _NONE) for term in range(_NONE, len(block.terms))),
        *block.pairs.tolist(),
    ]
    keys = [
        (terms[first], terms[second], first, second) for first, second in term_id_pairs
    ]
    keys_df = create_small_df(
        index_lists.sparkSession,
        keys,
        "term string, partner string, first int, second int",
    )
    rows = index_lists.join(F.broadcast(keys_df), ["term", "partner"]).drop(
        "term", "partner", "size"
    )

    def process_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard_slice in runs(batch["shard"].to_numpy()):
            yield from func(_Shard(batch[shard_slice], block))

    return flat_map_groups(rows, "shard", process_shards, schema)


def _best(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("item_id", *partition_cols).orderBy(
        F.desc("score"), "doc_id"
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
