"""Find verbatim runs of words shared between texts using 64-bit hashes, ignoring case and punctuation.

In scripts written without spaces, a match can start or end at any letter, so each character is a separate unit. In all
other scripts, each word is a unit.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from sqlassay.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    owners,
    concat_ranges,
    top_bits,
)
from sqlassay.llm.words import Words, letters, hash_shingles

# Approximate length in Latin letters of a word, and of a character in each script (keyed by Unicode name prefix).
_LETTERS_PER_WORD = 6
_UNSPACED_SCRIPT_WEIGHTS = {
    ("CJK", "IDEOGRAPHIC"): 3,
    ("HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA"): 2,
    ("THAI", "LAO", "KHMER", "MYANMAR"): 1,
}
_FILTER_BITS = 20


class TextUnits:
    """Texts split into units. Unit ``i`` spans ``starts[i]:ends[i]``, and text ``t`` begins at unit ``bounds[t]``."""

    def __init__(self, words: Words) -> None:
        self.starts = words.starts
        self.ends = words.ends
        self.hashes = words.hashes
        weights = words.map_characters(_unspaced_script_weight)
        if len(unspaced_idx := np.flatnonzero(weights)):
            self.starts = np.union1d(
                np.union1d(words.starts, unspaced_idx),
                np.setdiff1d(unspaced_idx + 1, words.ends),
            )
            self.ends = np.union1d(
                np.union1d(words.ends, unspaced_idx + 1),
                np.setdiff1d(unspaced_idx, words.starts),
            )
            self.hashes = words.hash_words(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, words.text_starts)
        self.text = owners(np.diff(self.bounds))
        self.hash_runs = SpanHasher(self.hashes)
        self._worth = weights[self.starts]

    def telling_runs(
        self, run_words: int, min_letters: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end unit indices of all runs with a weighted length of ``run_words`` words.

        A shorter text counts as a single run if its weighted length is at least ``min_letters`` letters.
        """
        cumulative_weight = sizes_to_offsets(
            np.where(self._worth, self._worth, _LETTERS_PER_WORD)
        )
        cumulative_letters = sizes_to_offsets(
            np.where(self._worth, self._worth, self.ends - self.starts)
        )
        run_starts = np.arange(len(self.starts))
        text_ends = self.bounds[self.text + 1]
        run_ends = np.searchsorted(
            cumulative_weight, cumulative_weight[:-1] + run_words * _LETTERS_PER_WORD
        )
        is_whole_text = (run_starts == self.bounds[self.text]) & (
            cumulative_letters[text_ends] - cumulative_letters[run_starts]
            >= min_letters
        )
        is_valid = (run_ends <= text_ends) | is_whole_text
        return run_starts[is_valid], np.minimum(run_ends, text_ends)[is_valid]


def unit_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute shingles like ``Words.shingles``, but over units instead of words."""
    units = TextUnits(words)
    return hash_shingles(units.hashes, units.bounds, width)


class RunIndex:
    """Search index of runs, each given by its hash, width in units and source id."""

    def __init__(
        self, hashes: np.ndarray, widths: np.ndarray, sources: np.ndarray
    ) -> None:
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._sources = sources[order]
        self._widths = np.unique(widths).tolist()
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[top_bits(hashes, _FILTER_BITS)] = True
        self.nbytes = hashes.nbytes + sources.nbytes + self._filter.nbytes

    def find(self, units: TextUnits) -> Iterator[tuple[int, int, int]]:
        """Yield ``(source, start, end)`` for each matching span of ``units``, merging overlapping runs per source."""
        remaining_units = units.bounds[units.text + 1] - np.arange(len(units.text))
        matches_by_source = defaultdict(list)
        for width in self._widths:
            starts = np.flatnonzero(remaining_units >= width)
            hashes = units.hash_runs(starts, starts + width)
            is_candidate = self._filter[top_bits(hashes, _FILTER_BITS)]
            low, high = (
                np.searchsorted(self._hashes, hashes[is_candidate], side)
                for side in ("left", "right")
            )
            sources = self._sources[concat_ranges(low, high - low)]
            starts = np.repeat(starts[is_candidate], high - low)
            for source, start in zip(sources.tolist(), starts.tolist()):
                matches_by_source[source].append((start, start + width))
        for source, runs in matches_by_source.items():
            span_start, span_end = min(runs)
            for start, end in sorted(runs):
                if start >= span_end:
                    yield source, span_start, span_end
                    span_start = start
                span_end = max(span_end, end)
            yield source, span_start, span_end


def _unspaced_script_weight(character: str) -> int:
    name = unicodedata.name(character, "") if letters(character) else ""
    return next(
        (
            weight
            for scripts, weight in _UNSPACED_SCRIPT_WEIGHTS.items()
            if name.startswith(scripts)
        ),
        0,
    )
