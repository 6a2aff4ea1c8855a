"""Detect copied or paraphrased benchmark items in documents using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the items by cosine similarity. Candidates
are verified by the longest common subsequence of words and by checking for the item's answer nearby. The corpus is
scanned but never shuffled: the benchmark is shipped to the tasks in bounded-size blocks, each with its own latent
space. Each space is fitted on all passages, whose vectors are materialised once. A single scan covers as many blocks
as fit in a worker's memory.

The same scan also matches verbatim n-grams, which catches short items and excerpts that retrieval would miss.

Instructions shared by many items do not identify any of them, so such templates are stripped before searching.
"""

from __future__ import annotations

import functools
import itertools
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import owners, concat_ranges, top_bits
from sqlassay.llm.documents import deduplicate_by_id, text_or_empty, select_texts
from sqlassay.llm.latent import (
    NO_TERM,
    PASSAGE_WORDS,
    TERM_BITS,
    Passages,
    PassageVectors,
    split_into_passages,
    randomised_svd,
    build_term_index,
    compute_idf_weights,
)
from sqlassay.llm.tasks import (
    Columns,
    flatten_list_column,
    map_batches,
    map_texts,
    matrix_to_list_array,
    transposed,
)
from sqlassay.llm.verbatim_runs import RunIndex, TextUnits
from sqlassay.llm.words import Words, letters_and_digits
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

# Detection methods, reported in a leak's ``route`` field.
RETRIEVAL, VERBATIM = "retrieval", "verbatim"

_QUERY_WORDS = 2 * PASSAGE_WORDS
_PASSAGES_PER_BATCH = 256
# Smaller corpora are down-weighted proportionally, so that no single passage carries the weight of a benchmark item.
_FULL_WEIGHT_PASSAGES = 20_000

_QUERY_SCHEMA = (
    "item_id long, words array<long>, answer array<long>, terms array<int>,"
    " units array<long>, runs array<long>, widths array<long>, only_whole boolean"
)
_MATCH_SCHEMA = "doc_id long, item_id long, overlap double, answer_found boolean, cosine double, start long, end long, route string"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and index size limits.

    An item, or a passage of a long item, is a candidate if its cosine similarity is at least ``min_cosine``. It counts
    as leaked if a fraction ``min_overlap`` of its words occur nearby in order. That threshold drops to
    ``min_overlap_with_answer`` if ``min_answer_share`` of the answer, by IDF weight, is also present. Both cases
    require at least ``min_words`` words in common.

    Regardless of similarity and overlap, an item also counts as leaked if ``min_run`` consecutive words match. A
    shorter item must match in full and have at least ``min_letters`` letters and digits, since shorter phrases would
    match by chance. Scripts without spaces are measured in characters: an ideograph is three letters, or half a word.

    An n-gram shared by more than ``max_sharing`` distinct items is a template. An item with templates counts as leaked
    if its remaining text has leaked, or if it matches in full. ``routes`` selects the detection methods to run.

    A block is limited to about ``block_size`` item passages and ``block_terms`` terms. Its latent space is fitted on
    those passages and on every corpus passage. Blocks share a scan until their indexes reach ``scan_bytes``, which by
    default is roughly 25,000 items of 40 words.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_answer_share: float = 0.8
    min_words: int = 8
    rank: int = 160
    block_size: int = 5000
    min_run: int = 13
    min_letters: int = 20
    max_sharing: int = 20
    routes: tuple[str, ...] = (RETRIEVAL, VERBATIM)
    block_terms: int = 100_000
    scan_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        require(
            min(self.min_words, self.rank, self.block_size) > 0,
            "Sizes must be positive.",
        )
        require(
            min(self.min_run, self.min_letters) > 0,
            "The lengths of verbatim runs must be positive.",
        )
        require(
            min(self.max_sharing, self.block_terms, self.scan_bytes) > 0,
            "Bounds must be positive.",
        )


class _BenchmarkIndex(NamedTuple):
    """Search index for one benchmark block.

    Holds each term's weight and row in ``vectors``, and each query's latent direction and verification data.
    """

    weights: np.ndarray
    columns: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    queries: pa.RecordBatch
    runs: RunIndex

    def query(self, query_idx: int, *fields: str) -> list:
        return [self.queries[field][query_idx].as_py() for field in fields]

    def size(self) -> int:
        """Return the size in bytes, excluding the weights, which are shared by all indexes."""
        return sum(component.nbytes for component in self[1:])


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and its ``leaks`` sorted by ``item_id``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Each leak describes an item's best match:
    ``overlap``, ``answer_found``, ``cosine``, and the passage's ``start`` and ``end`` in code points. Null texts and
    answers are treated as empty and match nothing. Items with the same id, including null, count as one item. Null and
    duplicate document ids are handled by ``deduplicate_by_id``. An empty benchmark marks all documents clean, and an
    empty corpus returns no rows.

    ``route`` is the detection method. For a verbatim match, ``start`` and ``end`` delimit the matched text and
    ``cosine`` is null. The number of items too short to match is logged. Texts are never truncated: each is searched
    in a single task, using time and memory proportional to its length.
    """
    texts = select_texts(deduplicate_by_id(docs))
    answer = text_or_empty("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    queries = map_texts(
        _with_template_hashes(items, search),
        functools.partial(_build_queries, search=search),
        _QUERY_SCHEMA,
    )
    queries = materialize_to_parquet(
        queries.filter(
            (F.size("words") >= search.min_words) | (F.size("runs") > 0)
        ).distinct()
    )
    if (
        n_too_short := items.select("item_id")
        .subtract(queries.select("item_id"))
        .count()
    ):
        log.warning(
            "%d benchmark items are too short to be told from chance, and match nothing.",
            n_too_short,
        )

    matches = create_small_df(docs.sparkSession, [], _MATCH_SCHEMA)
    for indexes in _iter_index_batches(texts, queries, search):
        scan_matches = map_texts(
            texts,
            functools.partial(_search_chunk, indexes=indexes, search=search),
            _MATCH_SCHEMA,
        )
        matches = matches.union(materialize_to_parquet(scan_matches))
        indexes.clear()

    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.max(F.struct(*matches.columns[1:])).alias("leak")
    )
    leaks = best_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
    result_cols = F.col("leaks").isNotNull().alias("contaminated"), F.coalesce(
        "leaks", F.array()
    ).alias("leaks")
    return (
        texts.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select("doc_id", *result_cols)
    )


def lcs_length(first: Sequence[int], second: Iterable[int]) -> int:
    """Return the length of the longest common subsequence.

    Uses the bit-parallel recurrence of Hyyrö (2004), storing one row of the DP table in an integer.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(position_masks.get, second)):
        match_mask &= row
        row = ((row + match_mask) | (row - match_mask)) & full_mask
    return len(first) - row.bit_count()


def _with_template_hashes(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Add a ``template`` column with the hashes of the item's n-grams that occur in more than ``max_sharing`` items."""

    def hash_ngrams(chunk: pa.RecordBatch) -> Columns:
        units = TextUnits(Words(chunk["text"].to_pylist(), letters_and_digits))
        first, last = units.telling_runs(search.min_run, search.min_letters)
        text_hashes = units.hash_runs(units.bounds[:-1], units.bounds[1:])[
            units.text[first]
        ]
        return (
            chunk["key"].take(units.text[first]),
            text_hashes.view(np.int64),
            units.hash_runs(first, last).view(np.int64),
        )

    items = items.withColumn("key", F.xxhash64("text"))
    ngrams = materialize_to_parquet(
        map_texts(
            items.select("key", "text"), hash_ngrams, "key long, wording long, run long"
        )
    )
    frequent = (
        ngrams.select("run", "wording")
        .distinct()
        .groupBy("run")
        .count()
        .filter(F.col("count") > search.max_sharing)
    )
    templates = (
        salted_lookup_join(ngrams, frequent, ["run"], "semi")
        .groupBy("key")
        .agg(F.collect_set("run").alias("template"))
    )
    return items.join(templates, "key", "left")


def _build_queries(items: pa.RecordBatch, search: LeakSearchConfig) -> Columns:
    """Build one query per item passage.

    Items with a template are emitted twice: unchanged and flagged ``only_whole``, and with the template removed.
    """
    texts, template_hashes = items["text"].to_pylist(), items[
        "template"
    ].flatten().to_numpy().view(np.uint64)
    has_template = items["template"].is_valid().to_numpy(zero_copy_only=False)
    texts += [
        _remove_ngrams(text, template_hashes, search)
        for text in itertools.compress(texts, has_template)
    ]
    items = items.take(np.append(np.arange(len(items)), np.flatnonzero(has_template)))
    only_whole = np.pad(has_template, (0, has_template.sum()))

    words, answers = (
        Words(column, letters_and_digits)
        for column in (texts, items["answer"].to_pylist())
    )
    passages = split_into_passages(words, _QUERY_WORDS)
    hashes = words.hashes.view(np.int64)
    spans = itertools.starmap(slice, itertools.pairwise(answers.bounds))
    answer_hashes = [np.unique(answers.hashes[span].view(np.int64)) for span in spans]
    passage_words = [
        hashes[first:last] for first, last in zip(passages.first, passages.last)
    ]
    item_cols = (
        items["item_id"].take(passages.text),
        passage_words,
        [answer_hashes[item] for item in passages.text],
    )
    verbatim_cols = _extract_units_and_ngrams(words, passages, template_hashes, search)
    return (
        *item_cols,
        matrix_to_list_array(passages.terms),
        *verbatim_cols,
        only_whole[passages.text],
    )


def _remove_ngrams(text: str, hashes: np.ndarray, search: LeakSearchConfig) -> str:
    units = TextUnits(Words([text], letters_and_digits))
    first, last = units.telling_runs(search.min_run, search.min_letters)
    drop_mask = np.isin(units.hash_runs(first, last), hashes)
    remaining = np.setdiff1d(
        np.arange(len(units.starts)),
        concat_ranges(first[drop_mask], (last - first)[drop_mask]),
    )
    return " ".join(
        text[start:end]
        for start, end in zip(units.starts[remaining], units.ends[remaining])
    )


def _extract_units_and_ngrams(
    words: Words,
    passages: Passages,
    template_hashes: np.ndarray,
    search: LeakSearchConfig,
) -> Columns:
    """Return each passage's unit hashes, and the hashes and widths of the non-template n-grams that start in it."""
    units = TextUnits(words)
    ngram_bounds = np.array(units.telling_runs(search.min_run, search.min_letters))
    first, last = ngram_bounds[
        :, ~np.isin(units.hash_runs(*ngram_bounds), template_hashes)
    ]
    passage_spans = np.stack(
        [words.starts[passages.first], words.ends[passages.last - 1]], axis=1
    )

    def split_by_passage(values: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        return [
            values[low:high].view(np.int64)
            for low, high in np.searchsorted(positions, passage_spans)
        ]

    ngram_cols = (
        split_by_passage(values, units.starts[first])
        for values in (units.hash_runs(first, last), last - first)
    )
    return split_by_passage(units.hashes, units.starts), *ngram_cols


def _iter_index_batches(
    texts: DataFrame, queries: DataFrame, search: LeakSearchConfig
) -> Iterator[list[_BenchmarkIndex]]:
    """Yield the indexes for each corpus scan. The list is reused, so the caller must clear it after each scan."""
    n_queries, n_terms = queries.agg(
        F.count("*"), F.sum(F.size(F.array_remove("terms", NO_TERM)))
    ).first()
    n_blocks = 1 + max(
        n_queries // search.block_size, (n_terms or 0) // search.block_terms
    )
    block_col = F.pmod(
        F.xxhash64("item_id", "words", "answer", "terms"), F.lit(n_blocks)
    )
    weights, n_passages = compute_idf_weights(texts)
    vocabulary = (
        queries.select(F.explode(F.array_remove("terms", NO_TERM)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    vectoriser = PassageVectors(np.sort(vocabulary), weights)
    corpus = materialize_to_parquet(
        map_texts(texts.select("text"), vectoriser.of_texts, vectoriser.SCHEMA)
    )
    indexes = []
    for (block_id,) in sorted(queries.select(block_col).distinct().collect()):
        indexes.append(
            _build_index(
                queries.filter(block_col == block_id),
                corpus,
                n_passages,
                vectoriser,
                weights,
                search,
            )
        )
        if sum(map(_BenchmarkIndex.size, indexes)) >= search.scan_bytes:
            yield indexes
    if indexes:
        yield indexes


def _build_index(
    queries: DataFrame,
    corpus: DataFrame,
    passages: int,
    vectoriser: PassageVectors,
    weights: np.ndarray,
    search: LeakSearchConfig,
) -> _BenchmarkIndex:
    """Fit the latent space and build the index for one block of queries.

    Only the block's terms get columns, since no other term contributes to a dot product with an item. All terms still
    count towards the norms. The corpus ``passages`` are scaled to the same total weight as the items, so the space
    retains the directions that distinguish the items.
    """
    block = queries.toArrow().combine_chunks()
    terms = block["terms"].chunk(0).flatten().to_numpy().reshape(len(block), -1)
    vocabulary = np.unique(terms[terms != NO_TERM])
    columns = build_term_index(vocabulary)

    scale = (len(block) / max(passages, _FULL_WEIGHT_PASSAGES)) ** 0.5
    items = materialize_to_parquet(
        map_batches(queries.select("terms"), vectoriser.of_passages, vectoriser.SCHEMA)
    )
    matrix = items.withColumn("scale", F.lit(1.0)).union(
        corpus.withColumn("scale", F.lit(scale))
    )
    vectors = np.pad(
        randomised_svd(
            matrix, len(vocabulary), search.rank, vectoriser.reader(vocabulary)
        )[1],
        ((0, 1), (0, 0)),
    )
    # Divide by the projection's squared norm so an exact copy scores 1, however little of the item the space captures.
    latent = _project(columns[terms], _l2_normalise_rows(weights[terms]), vectors)
    directions = latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-12)
    directions[block["only_whole"].to_numpy()] = 0
    (query_batch,) = block.select(
        ["item_id", "words", "answer", "units", "only_whole"]
    ).to_batches()
    (hashes, counts), (widths, _) = (
        flatten_list_column(block[name].chunk(0)) for name in ("runs", "widths")
    )
    run_index = RunIndex(
        hashes.to_numpy().view(np.uint64), widths.to_numpy(), owners(counts)
    )
    return _BenchmarkIndex(
        weights, columns, vectors, directions, query_batch, run_index
    )


def _search_chunk(
    chunk: pa.RecordBatch, indexes: Sequence[_BenchmarkIndex], search: LeakSearchConfig
) -> Columns:
    words = Words(chunk["text"].to_pylist(), letters_and_digits)
    matchers = {
        RETRIEVAL: functools.partial(
            _find_fuzzy_matches, words, split_into_passages(words)
        ),
        VERBATIM: functools.partial(_find_verbatim_matches, words, TextUnits(words)),
    }
    matches = [
        (chunk["doc_id"][doc], *match, route)
        for index, route in itertools.product(indexes, search.routes)
        for doc, *match in matchers[route](index, search)
    ]
    return transposed(matches, 8)


def _find_fuzzy_matches(
    words: Words, passages: Passages, index: _BenchmarkIndex, search: LeakSearchConfig
) -> Iterator[tuple]:
    def get_context(passage: int, margin: int) -> np.ndarray:
        doc = passages.text[passage]
        first = passages.first[passage] - margin
        last = passages.last[passage] + margin
        return words.hashes[
            max(first, words.bounds[doc]) : min(last, words.bounds[doc + 1])
        ].view(np.int64)

    for passage, query, cosine in _find_candidates(
        passages.terms, index, search.min_cosine
    ):
        query_words = index.queries["words"][query].values.to_numpy().tolist()
        n_common = lcs_length(
            query_words, get_context(passage, len(query_words)).tolist()
        )
        overlap = n_common / len(query_words)
        if n_common < search.min_words or overlap < min(
            search.min_overlap, search.min_overlap_with_answer
        ):
            continue
        item_id, answer = index.query(query, "item_id", "answer")
        answer_share = _weighted_answer_overlap(
            answer,
            get_context(passage, len(query_words) + 2 * len(answer)),
            index.weights,
        )
        if (
            answer_found := answer_share >= search.min_answer_share
        ) or overlap >= search.min_overlap:
            doc, first, last = (
                passages.text[passage],
                passages.first[passage],
                passages.last[passage],
            )
            start = words.starts[first] - words.text_starts[doc]
            end = words.ends[last - 1] - words.text_starts[doc]
            yield doc, item_id, overlap, answer_found, cosine, start, end


def _find_verbatim_matches(
    words: Words, units: TextUnits, index: _BenchmarkIndex, search: LeakSearchConfig
) -> Iterator[tuple]:
    def get_context(
        tokens: Words | TextUnits, doc: int, start: int, end: int, margin: int
    ) -> np.ndarray:
        first, last = np.searchsorted(tokens.starts, [start, end]) + [-margin, margin]
        return tokens.hashes[
            max(first, tokens.bounds[doc]) : min(last, tokens.bounds[doc + 1])
        ].view(np.int64)

    for query, first, last in index.runs.find(units):
        item_id, query_words, answer, query_units, only_whole = index.query(
            query, *index.queries.column_names
        )
        doc, start, end = units.text[first], units.starts[first], units.ends[last - 1]
        context = get_context(units, doc, start, end, len(query_units))
        if only_whole and np.array(query_units).tobytes() not in context.tobytes():
            continue
        overlap = lcs_length(query_units, context.tolist()) / len(query_units)
        answer_share = _weighted_answer_overlap(
            answer,
            get_context(words, doc, start, end, len(query_words) + 2 * len(answer)),
            index.weights,
        )
        doc_start = words.text_starts[doc]
        yield doc, item_id, overlap, answer_share >= search.min_answer_share, None, start - doc_start, end - doc_start


def _find_candidates(
    terms: np.ndarray, index: _BenchmarkIndex, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    latent = _project(
        index.columns[terms], _l2_normalise_rows(index.weights[terms]), index.vectors
    )
    for offset in range(0, len(latent), _PASSAGES_PER_BATCH):
        cosines = latent[offset : offset + _PASSAGES_PER_BATCH] @ index.directions.T
        for flat_idx in np.flatnonzero(cosines >= min_cosine).tolist():
            passage, query = divmod(flat_idx, len(index.directions))
            yield offset + passage, query, round(
                min(float(cosines[passage, query]), 1.0), 3
            )


def _weighted_answer_overlap(
    answer: list[int], context: np.ndarray, weights: np.ndarray
) -> float:
    if not answer:
        return 0.0
    hashes = np.array(answer)
    return float(
        np.average(
            np.isin(hashes, context),
            weights=weights[top_bits(hashes.view(np.uint64), TERM_BITS)],
        )
    )


def _project(
    columns: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    latent = np.empty((len(columns), 1, vectors.shape[1]), np.float32)
    for offset in range(0, len(columns), 32):
        rows = slice(offset, offset + 32)
        np.matmul(
            values[rows, None], vectors.take(columns[rows], axis=0), out=latent[rows]
        )
    return latent[:, 0]


def _l2_normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)
