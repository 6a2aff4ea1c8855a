"""NumPy helpers for task-local work on ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd

_HASH_BASE = 0x9E3779B97F4A7C15
_VALUES_PER_PRODUCT = 2048


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** num_bits`` buckets using its most significant bits."""
    return (hashes >> (64 - num_bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def runs(*keys: np.ndarray) -> Iterator[slice]:
    return itertools.starmap(slice, itertools.pairwise(run_bounds(*keys).tolist()))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes``, excluding each slice's last item, sum to less than ``limit``."""
    return runs(sizes_to_offsets(sizes)[:-1] // limit)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in the sorted ``keys``, and their positions in ``keys``."""
    positions = np.searchsorted(keys, queries)
    match_indices = (
        np.flatnonzero(keys.take(positions, mode="clip") == queries)
        if len(keys)
        else positions[:0]
    )
    return match_indices, positions[match_indices]


def overlaps(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection sizes of concatenated sets, and the number of distinct values in each set.

    Intersections are products of an incidence matrix restricted to values that occur in multiple sets, so only the
    off-diagonal entries are meaningful.
    """
    pair_keys = np.sort(pd.factorize(values)[0] * len(counts) + owners(counts))
    value_ids, set_ids = np.divmod(pair_keys[run_bounds(pair_keys)[:-1]], len(counts))
    set_sizes = np.bincount(set_ids, minlength=len(counts))
    is_shared = np.bincount(value_ids) > 1
    columns = np.cumsum(is_shared)[value_ids[is_shared[value_ids]]]
    set_ids = set_ids[is_shared[value_ids]]

    intersection_sizes = np.zeros((len(counts), len(counts)))
    for start, end in itertools.pairwise(run_bounds(columns // _VALUES_PER_PRODUCT)):
        incidence = np.zeros(
            (len(counts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes, set_sizes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` elements, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class SpanHasher:
    """64-bit polynomial hash of any span of a sequence in constant time. Equal spans hash equally across sequences."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._rescale = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._rescale
        )
