"""Find word pairs at edit distance 1 using a frequency-vector trie.

Letters are partitioned into groups, and a word's frequency vector holds its letter count per group. The trie branches
on one count per level, so all words in a leaf share a vector. An edit decrements at most one count and increments at
most one, so each search has a budget of one deficit (-1) and one surplus (+1), and verifies the candidates in the
leaves it reaches. The surplus is only allowed after the deficit, since the remaining pairs are found by the search
for the other word.

Spark traverses the top of the trie one level at a time until the subtries are small. Tasks then search each subtrie
depth first.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.llm.arrays import (
    SpanHasher,
    batch_slices,
    find_sorted,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from sqlassay.llm.tasks import Columns, map_groups, utf8_buffers
from sqlassay.operators.partitioning import salted_lookup_join
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

# Search state: how much of the edit budget has been used.
_NOTHING, _DEFICIT, _BOTH = range(3)
# The most frequent letters are balanced across groups by frequency. All other letters fall into the last group.
_MAX_GROUPED_LETTERS = 4096
_STEPS_PER_BATCH = 1 << 16
_LETTERS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TrieConfig:
    """Trie depth and the approximate number of words and searches a task handles at once. None affects the result."""

    letter_groups: int = 16
    subtrie_words: int = 20_000
    searches: int = 50_000

    def __post_init__(self) -> None:
        require(
            min(self.letter_groups, self.subtrie_words, self.searches) > 0,
            "Sizes must be positive.",
        )


def find_near_words(words: DataFrame, config: TrieConfig = TrieConfig()) -> DataFrame:
    """Return each ``word`` that has neighbours at edit distance 1, with their number ``n_near`` and the ``best`` one.

    ``words`` must contain distinct, non-empty words and their counts ``n``. The best neighbour has the highest count,
    returned as ``best_n``. Ties are broken by code point order.
    """
    groups = _build_letter_groups(words, config.letter_groups)
    routed = _traverse_top_levels(words, groups, config.subtrie_words)
    n_rows = F.ceil(F.col("residents") / config.subtrie_words)
    n_cols = F.ceil(F.col("searches") / config.searches)

    def hash_bucket(n_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("word"), n_buckets)

    def explode_buckets(n_buckets: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_buckets - 1))

    # A tile pairs a subtrie with its searches. Skewed nodes are split into a grid of tiles, each with a part of both.
    indexed = routed.filter(F.col("spent") == _NOTHING).select(
        "node", hash_bucket(n_rows), explode_buckets(n_cols), "word", "n"
    )
    searches = routed.select(
        "node", explode_buckets(n_rows), hash_bucket(n_cols), "word", "n"
    )
    combined = indexed.withColumn("resides", F.lit(True)).union(
        searches.withColumn("resides", F.lit(False))
    )
    tiles = combined.toDF("node", "row", "column", "word", "n", "resides")
    tiles = tiles.select(
        F.xxhash64("node", "row", "column").alias("tile"), "word", "n", "resides"
    )
    search_fn = functools.partial(_search_tiles, groups=groups)
    matches = map_groups(
        tiles, "tile", search_fn, "word string, n_near long, best string, best_n long"
    )

    best = F.min(F.struct(-F.col("best_n"), "best", "best_n")).alias("first")
    totals = matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return totals.select("word", "n_near", "first.best", "first.best_n")


def _build_letter_groups(words: DataFrame, n_groups: int) -> list[str]:
    letters = words.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
    )
    top_letters = (
        letters.groupBy("letter")
        .count()
        .orderBy(F.desc("count"), "letter")
        .limit(_MAX_GROUPED_LETTERS)
    )
    groups = [""] * n_groups
    group_totals = [0] * n_groups
    for letter, frequency in top_letters.collect():
        smallest = group_totals.index(min(group_totals))
        groups[smallest] += letter
        group_totals[smallest] += frequency
    return [group for group in groups if group] or [""]


def _traverse_top_levels(
    words: DataFrame, groups: list[str], subtrie_words: int
) -> DataFrame:
    """Return one row per search and ``node`` where it reaches a small subtrie or a leaf, with that node's counts.

    A search that has used none of its edit budget is on its own word's path, so ``residents`` counts those searches
    to get the number of words stored under the node.
    """

    def letter_count_at(level: int) -> Column:
        if level == len(groups) - 1:
            return F.length(F.translate("word", "".join(groups[:-1]), ""))
        return F.length("word") - F.length(F.translate("word", groups[level], ""))

    frontier = words.select(
        "word", "n", F.lit(0).cast("long").alias("node"), F.lit(_NOTHING).alias("spent")
    )
    finished = []
    spent = F.col("spent")
    is_small = F.col("residents") <= subtrie_words
    count_aggs = F.count_if(spent == _NOTHING).alias("residents"), F.count("*").alias(
        "searches"
    )
    deltas = (
        F.when(spent == _NOTHING, F.lit([0, -1]))
        .when(spent == _DEFICIT, F.lit([0, 1]))
        .otherwise(F.lit([0]))
    )
    for level in range(len(groups)):
        frontier = frontier.withColumn("change", F.explode(deltas))
        child = F.xxhash64("node", letter_count_at(level) + F.col("change"))
        frontier = frontier.select(
            "word", "n", child.alias("node"), (spent + F.abs("change")).alias("spent")
        )
        nodes, max_size = materialize_and_count(
            frontier.groupBy("node").agg(*count_aggs), F.max("residents")
        )
        joined = materialize_to_parquet(
            salted_lookup_join(
                frontier, nodes.filter("residents > 0"), ["node"], "inner"
            )
        )
        if level == len(groups) - 1 or max_size <= subtrie_words:
            break
        finished.append(joined.filter(is_small))
        frontier = joined.filter(~is_small)
    return functools.reduce(DataFrame.union, finished, joined)


class _EncodedWords:
    """Words stored as one flat array of code points."""

    def __init__(self, words: pa.Array) -> None:
        self.codes = np.frombuffer(
            utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]

    def vectors(self, groups: list[str]) -> np.ndarray:
        """Return the frequency vectors, with one row per letter group and one column per word."""
        code_to_group = np.full(
            max(self.codes.max(), *map(ord, "".join(groups))) + 1, len(groups) - 1
        )
        for group_id, letters in enumerate(groups):
            code_to_group[[*map(ord, letters)]] = group_id
        flat_indices = code_to_group[self.codes] * len(self.lengths) + owners(
            self.lengths
        )
        return np.bincount(
            flat_indices, minlength=len(groups) * len(self.lengths)
        ).reshape(len(groups), -1)

    def halves(self) -> np.ndarray:
        """Hash the first and second half of each word, with half sizes for both its length and its length minus one."""
        hasher = SpanHasher(self.codes)
        lengths = self.lengths - [[0], [1]]
        ends = self.starts + self.lengths
        return np.array(
            [
                hasher(self.starts, self.starts + lengths // 2),
                hasher(ends - (lengths + 1) // 2, ends),
            ]
        )

    def differences(
        self, word: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's first mismatch position when left-aligned and last mismatch position when right-aligned.

        ``other`` must not be longer than ``word``.
        """
        lengths = self.lengths[other]
        positions = concat_ranges(0, lengths)
        offsets = sizes_to_offsets(lengths)[:-1]

        def gather(starts: np.ndarray) -> np.ndarray:
            return self.codes[np.repeat(starts, lengths) + positions]

        other_codes = gather(self.starts[other])
        left_diff = other_codes != gather(self.starts[word])
        right_diff = other_codes != gather(
            self.starts[word] + self.lengths[word] - lengths
        )
        first = np.minimum(
            np.minimum.reduceat(
                np.where(left_diff, positions, len(positions)), offsets
            ),
            lengths,
        )
        return first, np.maximum.reduceat(np.where(right_diff, positions, -1), offsets)


class _Trie:
    """A forest of tries, one per root. Each level is a sorted array of node keys that pack the parent and the count."""

    def __init__(self, roots: np.ndarray, vectors: np.ndarray) -> None:
        self._levels, self.leaves = [], roots
        for counts in vectors:
            keys, self.leaves = np.unique(
                (self.leaves << 32) + counts, return_inverse=True
            )
            self._levels.append(keys)

    def search(
        self, words: np.ndarray, roots: np.ndarray, vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run a vectorised depth-first search, yielding arrays of word, leaf reached and edit budget used."""
        stack = [(0, np.array([words, roots, np.full_like(words, _NOTHING)]))]
        while stack:
            level, states = stack.pop()
            if states.shape[1] > _STEPS_PER_BATCH:
                stack += [(level, half) for half in np.array_split(states, 2, axis=1)]
            elif level == len(self._levels):
                yield states
            elif states.size:
                word, node, spent = states
                exact_keys = (node << 32) + vectors[level][word]
                with_budget = np.flatnonzero(spent != _BOTH)
                edited_keys = exact_keys[with_budget] + np.where(
                    spent[with_budget] == _NOTHING, -1, 1
                )
                found, child = find_sorted(
                    self._levels[level], np.append(exact_keys, edited_keys)
                )
                word = np.append(word, word[with_budget])
                spent = np.append(spent, spent[with_budget] + 1)
                stack.append((level + 1, np.array([word[found], child, spent[found]])))


def _search_tiles(tiles: pa.RecordBatch, groups: list[str]) -> Columns:
    """Count each near pair for both of its words. Rows are sorted so that the best neighbour has the lowest index."""
    tiles = tiles.sort_by(
        [("tile", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    roots = np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1]
    n_near = np.zeros(len(tiles), np.int64)
    best = np.full(len(tiles), len(tiles))
    for pair in _find_near_pairs(
        _EncodedWords(tiles["word"]), roots, tiles["resides"].to_numpy(False), groups
    ):
        for word, other in (pair, pair[::-1]):
            np.add.at(n_near, word, 1)
            np.minimum.at(best, word, other)
    found = np.flatnonzero(n_near)
    return (
        tiles["word"].take(found),
        n_near[found],
        tiles["word"].take(best[found]),
        tiles["n"].take(best[found]),
    )


def _find_near_pairs(
    encoded: _EncodedWords, roots: np.ndarray, is_indexed: np.ndarray, groups: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of word pairs at edit distance 1.

    A single edit leaves one half of a word unchanged, so only the leaf's words with a matching half are verified.
    """
    vectors = encoded.vectors(groups)
    halves = encoded.halves()
    indexed = np.flatnonzero(is_indexed)
    searches = np.flatnonzero(~is_indexed)
    searches = searches[np.lexsort([*vectors[::-1, searches], roots[searches]])]
    trie = _Trie(roots[indexed], vectors[:, indexed])

    def pack_keys(leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (leaves << 32) + (hashes >> 32).view(np.int64)

    keys = pack_keys(trie.leaves, halves[:, 0, indexed])
    sorted_words = indexed[np.argsort(keys)]
    keys = np.sort(keys)
    for words, leaves, spent in trie.search(searches, roots[searches], vectors):
        for half in (0, 1):
            probe_keys = pack_keys(
                leaves, halves[half, (spent == _DEFICIT).view(np.int8), words]
            )
            hits, starts = find_sorted(keys[half], probe_keys)
            sizes = np.searchsorted(keys[half], probe_keys[hits], "right") - starts
            for batch in batch_slices(
                sizes * encoded.lengths[words[hits]], _LETTERS_PER_BATCH
            ):
                probe = np.repeat(hits[batch], sizes[batch])
                other = sorted_words[half, concat_ranges(starts[batch], sizes[batch])]
                is_near = _is_new_edit(encoded, words[probe], other, spent[probe], half)
                yield words[probe[is_near]], other[is_near]


def _is_new_edit(
    encoded: _EncodedWords,
    word: np.ndarray,
    other: np.ndarray,
    spent: np.ndarray,
    half: int,
) -> np.ndarray:
    """Check which pairs are one edit apart, deduplicating those found via both halves or from both words."""
    first, last = encoded.differences(word, other)
    is_edit = np.where(spent == _DEFICIT, last < first, last == first)
    word_code, other_code = (
        encoded.codes.take(encoded.starts[side] + first, mode="clip")
        for side in (word, other)
    )
    return (
        is_edit
        & ((first < encoded.lengths[other] // 2) == half)
        & ((spent != _NOTHING) | (word_code < other_code))
    )
