"""Remove long duplicate substrings using seed-and-extend matching.

1. Winnowing selects an anchor, a short word n-gram, in every window of ``min_words`` words. The selection depends only
   on the window's words, so identical windows have the same anchor at the same offset and no repeat is missed.
2. Documents are joined on their anchors. An occurrence of an anchor that also occurs elsewhere is a seed, and left and
   right context is fetched only for seeds.
3. The seeds of an anchor are extended together, word by word in both directions, and split where their words differ.
   Seeds that still agree at ``min_words`` words match. No pairs are generated, so cost is linear in the copy count.
4. Overlapping matches within a document are merged into maximal repeats.

The seeds of a hot anchor are salted into several groups. Each group resolves its local matches and emits one
representative (``witness``) per distinct extension, which is then matched against those of the other groups.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import (
    SpanHasher,
    splitmix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    sliding_minimum,
)
from sqlassay.llm.documents import deduplicate_by_id, select_texts
from sqlassay.llm.tasks import (
    Columns,
    flatten_list_column,
    map_groups,
    map_texts,
    to_struct_list_array,
)
from sqlassay.llm.words import Words
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet

_POSITION_MASK = np.uint64((1 << 32) - 1)

_SEED_CONTEXT_SCHEMA = "meeting long, anchor long, crowded boolean, doc_id long, position int, before string, after string"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def remove_repeats(
    docs_df: DataFrame,
    min_words: int = 35,
    anchor_words: int = 16,
    group_size: int = 1000,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs at another position in any document.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. All occurrences of a repeat
    are removed, including the first. The result has one row per document: ``doc_id``, ``n_words``, ``n_removed``, the
    maximal ``repeats`` as code point spans, and the ``text`` without them. Null texts are treated as empty, and empty
    input returns no rows. Null and duplicate ids are handled by ``deduplicate_by_id``, so a duplicate row does not
    count as a repeat. Each text is hashed in full in a single task, using about 50 bytes of memory per character.

    ``anchor_words`` and ``group_size`` (the number of seeds extended together) affect performance but not the result.
    """
    require(
        0 < anchor_words <= min_words and group_size > 0,
        "Need 0 < anchor_words <= min_words and group_size > 0.",
    )
    texts_df = select_texts(deduplicate_by_id(docs_df))
    window_kwargs = {"min_words": min_words, "anchor_words": anchor_words}

    anchors_df = materialize_to_parquet(
        map_texts(
            texts_df,
            functools.partial(_extract_anchors, **window_kwargs),
            "anchor long, doc_id long, position int",
        )
    )
    duplicate_anchors_df = (
        anchors_df.groupBy("anchor").count().where(F.col("count") > 1)
    )
    duplicate_anchors_df = duplicate_anchors_df.select(
        "anchor", F.ceil(F.col("count") / group_size).alias("groups")
    )
    seeds_df = salted_lookup_join(anchors_df, duplicate_anchors_df, ["anchor"], "inner")
    seeds_df = seeds_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("position", "groups")).alias("seeds")
    )

    contexts_df = map_texts(
        texts_df.join(seeds_df, "doc_id"),
        functools.partial(_extract_seed_contexts, **window_kwargs),
        _SEED_CONTEXT_SCHEMA,
    )
    extended_df = map_groups(
        contexts_df,
        "meeting",
        functools.partial(_extend_seeds, **window_kwargs),
        "witness long, doc_id long, start int, end int",
    )
    # Resolved matches have a null witness and need no comparison; partition them by doc_id only to avoid skew.
    witness_window = Window.partitionBy(
        "witness", F.when(F.col("witness").isNull(), F.col("doc_id"))
    )
    matches_df = extended_df.withColumn(
        "alike", F.count("witness").over(witness_window)
    ).where(F.col("alike") != 1)
    matches_df = matches_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("matches")
    )
    return map_texts(
        texts_df.join(matches_df, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )


def _winnow(words: Words, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash, its start position, and the span of the windows that selected it.

    Positions are word indices relative to the chunk.
    """
    ngram_starts = np.arange(max(len(words.hashes) - anchor_words + 1, 0))
    hashes = SpanHasher(words.hashes)(ngram_starts, ngram_starts + anchor_words)
    window_minima = sliding_minimum(
        (hashes & ~_POSITION_MASK) | ngram_starts.view(np.uint64),
        min_words - anchor_words + 1,
    )
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    selected_positions = (window_minima[window_starts] & _POSITION_MASK).view(np.int64)
    run_offsets = run_bounds(selected_positions)
    positions = selected_positions[run_offsets[:-1]]
    return (
        hashes[positions],
        positions,
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + min_words,
    )


def _extract_anchors(
    chunk: pa.RecordBatch, min_words: int, anchor_words: int
) -> Columns:
    words = Words(chunk["text"].to_pylist())
    hashes, positions, _, _ = _winnow(words, min_words, anchor_words)
    doc_idx = words.owners()[positions]
    return (
        hashes.view(np.int64),
        chunk["doc_id"].take(doc_idx),
        positions - words.bounds[doc_idx],
    )


def _extract_seed_contexts(
    chunk: pa.RecordBatch, min_words: int, anchor_words: int
) -> Columns:
    """Return each seed with its left and right context, limited to the windows that selected it."""
    words = Words(chunk["text"].to_pylist())
    seeds, seed_counts = flatten_list_column(chunk["seeds"])
    doc_idx = owners(seed_counts)
    num_groups = seeds.field("groups").to_numpy().view(np.uint64)
    seed_positions = words.bounds[doc_idx] + seeds.field("position").to_numpy()

    hashes, anchor_positions, window_starts, window_ends = _winnow(
        words, min_words, anchor_words
    )
    anchor_idx = np.searchsorted(anchor_positions, seed_positions)
    anchor_hashes = hashes[anchor_idx]
    doc_ids = chunk["doc_id"].to_numpy()[doc_idx]
    salts = (
        splitmix64(
            splitmix64(doc_ids.view(np.uint64))
            + seeds.field("position").to_numpy().astype(np.uint64)
        )
        % num_groups
    )

    def slice_text(starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [
            words.text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    left_context = slice_text(
        words.starts[window_starts[anchor_idx]], words.starts[seed_positions]
    )
    right_context = slice_text(
        words.ends[seed_positions + anchor_words - 1],
        words.ends[window_ends[anchor_idx] - 1],
    )
    salted_keys = (anchor_hashes + splitmix64(salts)).view(np.int64)
    return (
        salted_keys,
        anchor_hashes.view(np.int64),
        num_groups > 1,
        doc_ids,
        seeds.field("position"),
        left_context,
        right_context,
    )


def _extend_seeds(seeds: pa.RecordBatch, min_words: int, anchor_words: int) -> Columns:
    """Return the matches within complete groups of seeds, plus the witnesses for hot anchors, as word spans."""
    anchor_hashes = seeds["anchor"].to_numpy().view(np.uint64)
    extension_length = min_words - anchor_words
    left_context = Words(seeds["before"].to_pylist())
    right_context = Words(seeds["after"].to_pylist())
    left_states = np.array(
        list(
            _iter_extension_states(
                anchor_hashes,
                left_context.hashes,
                left_context.bounds[1:] - 1,
                -1,
                extension_length,
            )
        )
    )
    right_states = np.array(
        list(
            _iter_extension_states(
                ~anchor_hashes,
                right_context.hashes,
                right_context.bounds[:-1],
                1,
                extension_length,
            )
        )
    )

    # Enumerate every left/right split of the extension length that fits within the seed's context.
    split_counts = left_context.counts + right_context.counts - extension_length + 1
    seed_idx = owners(split_counts)
    left_steps = concat_ranges(extension_length - right_context.counts, split_counts)
    extension_hashes = (
        left_states[left_steps, seed_idx]
        + splitmix64(right_states[extension_length - left_steps, seed_idx])
    ).view(np.int64)
    window_starts = seeds["position"].to_numpy()[seed_idx] - left_steps

    match_idx = np.flatnonzero(pd.Index(extension_hashes).duplicated(keep=False))
    run_offsets = run_bounds(seed_idx[match_idx], match_idx - np.arange(len(match_idx)))
    rightmost_idx = match_idx[run_offsets[:-1]]
    leftmost_idx = match_idx[run_offsets[1:] - 1]
    hot_idx = np.flatnonzero(seeds["crowded"].to_numpy(zero_copy_only=False)[seed_idx])
    witness_idx = hot_idx[np.unique(extension_hashes[hot_idx], return_index=True)[1]]

    first_idx = np.concatenate([leftmost_idx, witness_idx])
    last_idx = np.concatenate([rightmost_idx, witness_idx])
    witness_hashes = pa.array(
        extension_hashes[first_idx], mask=np.arange(len(first_idx)) < len(leftmost_idx)
    )
    return (
        witness_hashes,
        seeds["doc_id"].take(seed_idx[first_idx]),
        window_starts[first_idx],
        window_starts[last_idx] + min_words,
    )


def _iter_extension_states(
    state: np.ndarray,
    hashes: np.ndarray,
    start_idx: np.ndarray,
    direction: int,
    num_steps: int,
) -> Iterator[np.ndarray]:
    """Yield the seeds' initial hash states, then their states after each word. Equal states stay equal on equal words."""
    yield state
    hashes = np.append(hashes, np.uint64(0))
    for step in range(num_steps):
        state = splitmix64(
            state + hashes.take(start_idx + direction * step, mode="clip")
        )
        yield state


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"].to_pylist())
    matches, match_counts = flatten_list_column(chunk["matches"])
    start_counts, end_counts = (
        np.bincount(
            np.repeat(words.bounds[:-1], match_counts) + endpoints.to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for endpoints in matches.flatten()
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - end_counts))
    doc_idx = words.owners()[removed_idx]
    run_offsets = run_bounds(doc_idx, removed_idx - np.arange(len(removed_idx)))
    starts = words.starts[removed_idx[run_offsets[:-1]]]
    ends = words.ends[removed_idx[run_offsets[1:] - 1]]
    span_offsets = sizes_to_offsets(
        np.bincount(doc_idx[run_offsets[:-1]], minlength=len(chunk))
    )

    span_bounds = np.column_stack([starts, ends]).ravel().tolist()
    cleaned_texts = []
    for (text_start, next_text_start), (span_lo, span_hi) in zip(
        itertools.pairwise(words.text_starts), itertools.pairwise(span_offsets)
    ):
        cut_points = [
            text_start,
            *span_bounds[2 * span_lo : 2 * span_hi],
            next_text_start - 1,
        ]
        cleaned_texts.append(
            "".join(
                words.text[start:end]
                for start, end in zip(cut_points[::2], cut_points[1::2])
            )
        )
    text_offsets = words.text_starts[doc_idx[run_offsets[:-1]]]
    repeats = to_struct_list_array(
        span_offsets, start=starts - text_offsets, end=ends - text_offsets
    )
    return (
        chunk["doc_id"],
        words.counts,
        np.bincount(doc_idx, minlength=len(chunk)),
        repeats,
        cleaned_texts,
    )
