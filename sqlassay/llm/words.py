"""Split a chunk of texts into words, represented as arrays of positions and hashes instead of Python strings."""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from sqlassay.llm.arrays import SpanHasher, sizes_to_offsets, owners, concat_ranges

# Maps a character to its symbol code, or to 0 if it is a word separator.
CharClassifier = Callable[[str], int]

# At lengths of a few hundred characters, polynomial hashes can collide for every base, so long words use BLAKE2b.
_LONG_WORD_LENGTH = 64


def verbatim(character: str) -> int:
    """Treat ASCII whitespace as a separator and apply no normalization."""
    return 0 if character in " \t\n\v\f\r" else ord(character) + 1


def ascii_folded(character: str) -> int:
    """Classify like ``verbatim``, but lowercase ASCII letters."""
    return verbatim(character.lower() if character.isascii() else character)


def letters(character: str) -> int:
    """Lowercase letters and combining marks, and treat all other characters as separators."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def letters_and_digits(character: str) -> int:
    return ord(character) if character.isdigit() else letters(character)


class Words:
    """Word positions and hashes for a batch of texts, which are joined with newlines into ``text``.

    Word ``i`` is ``text[starts[i]:ends[i]]``. Text ``t`` starts at ``text_starts[t]`` and has ``counts[t]`` words,
    beginning at word index ``bounds[t]``. Positions are measured in code points.
    """

    def __init__(
        self, texts: Sequence[str], classifier: CharClassifier = verbatim
    ) -> None:
        self.text = "\n".join([*texts, ""])
        self.text_starts = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self._codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)

        self._symbols = symbols = self.map_characters(classifier)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(symbols != 0, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hash_spans = SpanHasher(symbols)
        self.hashes = self.hash_words(self.starts, self.ends)

    def hash_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans with ``hash_spans``, falling back to BLAKE2b for long ones."""
        hashes = self.hash_spans(starts, ends)
        for word_idx in np.flatnonzero(ends - starts >= _LONG_WORD_LENGTH):
            digest = hashlib.blake2b(
                self._symbols[starts[word_idx] : ends[word_idx]], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest)
        return hashes

    def map_characters(self, func: Callable[[str], int]) -> np.ndarray:
        """Map ``func`` over the characters of ``text``, calling it once per distinct character."""
        code_points = np.concatenate(
            [
                np.arange(128),
                np.flatnonzero(np.bincount(self._codes[self._codes > 127])),
            ]
        )
        lookup_table = np.zeros(code_points[-1] + 1, np.uint32)
        lookup_table[code_points] = [func(chr(code)) for code in code_points.tolist()]
        return lookup_table.take(self._codes)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return owners(self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(self.hashes, self.bounds, width)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and their count per text. A shorter text yields one shingle."""
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    return (
        SpanHasher(hashes)(
            starts, starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        ),
        shingle_counts,
    )
