"""Latent semantic analysis of passages: corpus-wide TF-IDF weights and a distributed randomised SVD.

Terms are lower-cased words, hashed into a fixed number of buckets. Term frequency is binary within a passage, so a
repeated word cannot dominate the vector.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sqlassay.llm.arrays import (
    batch_slices,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    runs,
    top_bits,
)
from sqlassay.llm.tasks import (
    Columns,
    to_binary_array,
    flatten_list_column,
    lists,
    map_batches,
    map_groups,
    matrix_to_list_array,
    partial_counts,
    iter_text_chunks,
    utf8_buffers,
)
from sqlassay.llm.words import Words, letters_and_digits
from sqlassay.sources.workspace import materialize_to_parquet

PASSAGE_WORDS = 32
TERM_BITS = 20
NO_TERM = 1 << TERM_BITS
# At this width, the triangular Gram matrix takes 100 MB per task.
MAX_GRAM_WIDTH = 5000

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
# Block sizes are chosen so that the dense rows fit in a core's cache.
_ROWS_PER_PRODUCT = 2048
_ROWS_PER_LOOKUP = 512
_GRAM_ROWS_PER_BATCH = 64


class Passages(NamedTuple):
    """Word windows with 50% overlap. ``terms`` has one row of distinct terms per passage, padded with NO_TERM."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    terms: np.ndarray


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: the entry count of each row, plus the concatenated column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows of equal size are batched together to avoid multiplying zeros."""
        order = np.argsort(self.sizes, kind="stable")
        sizes = self.sizes[order]
        entries = concat_ranges(sizes_to_offsets(self.sizes)[order], sizes)
        offsets = sizes_to_offsets(sizes).tolist()
        columns = self.columns[entries]
        values = self.values[entries]
        product = np.empty((len(sizes), 1, dense.shape[1]), np.float32)
        for rows in runs(sizes, sizes_to_offsets(sizes)[:-1] // _ROWS_PER_LOOKUP):
            span = slice(offsets[rows.start], offsets[rows.stop])
            count = rows.stop - rows.start
            product[order[rows]] = values[span].reshape(count, 1, -1) @ dense.take(
                columns[span].reshape(count, -1), 0
            )
        return product[:, 0]

    def transposed(self) -> tuple[np.ndarray, SparseRows]:
        """Return the indices of the non-empty columns and the transpose of those columns."""
        order = np.argsort(self.columns, kind="stable")
        columns = self.columns[order]
        offsets = run_bounds(columns)
        return columns[offsets[:-1]], SparseRows(
            np.diff(offsets), owners(self.sizes)[order], self.values[order]
        )

    def add_pairs_to(self, triangle: np.ndarray) -> None:
        """Accumulate each row's outer product into a packed lower triangular matrix, halving the diagonal."""
        position = concat_ranges(0, self.sizes)
        row = np.repeat(np.argsort(np.argsort(self.sizes)[::-1]), self.sizes)
        columns, values = (
            np.zeros((self.sizes.max(), len(self.sizes)), dtype)
            for dtype in (np.int32, float)
        )
        columns[position, row], values[position, row] = self.columns, self.values
        offsets = columns * (columns + 1) // 2
        # Rows are sorted by descending size, so only the first ``count`` have an entry at position ``i``.
        for i, count in enumerate(np.bincount(position).tolist()):
            current = np.s_[i, :count]
            prefix = np.s_[: i + 1, :count]
            indices = np.maximum(offsets[current], offsets[prefix]) + np.minimum(
                columns[current], columns[prefix]
            )
            products = values[current] * values[prefix]
            products[i] /= 2
            np.add.at(triangle, indices.ravel(), products.ravel())


MatrixReader = Callable[[pa.RecordBatch], Iterable[SparseRows]]
# Pairs of row indices into a matrix product and the partial sums to add to those rows.
_PartialProducts = Iterator[tuple[np.ndarray, np.ndarray]]


class PassageVectors:
    """Pack passage TF-IDF vectors into table rows, so that matrix products don't have to re-tokenize the texts.

    Each passage stores the indices of its terms in ``vocabulary``, their count, and its norm. The norm includes
    out-of-vocabulary terms.
    """

    SCHEMA = "sizes binary, terms binary, norms binary"

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray) -> None:
        self._vocabulary = vocabulary
        self._weights = weights
        self._places = build_term_index(vocabulary)

    def of_texts(self, chunk: pa.RecordBatch) -> Columns:
        """Return one packed row per ``text``, containing all of its passages."""
        passages = split_into_passages(
            Words(chunk["text"].to_pylist(), letters_and_digits)
        )
        return self._pack(
            passages.terms, np.searchsorted(passages.text, np.arange(len(chunk) + 1))
        )

    def of_passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield batches with one packed row per ``terms`` array."""
        for batch in batches:
            yield self._pack(
                batch["terms"].flatten().to_numpy().reshape(len(batch), -1),
                np.arange(len(batch) + 1),
            )

    def reader(self, selected_terms: np.ndarray) -> MatrixReader:
        """Return a reader that decodes packed rows as unit vectors times ``scale``, one column per selected term."""
        columns = build_term_index(selected_terms)[self._vocabulary]
        weights = self._weights[self._vocabulary]
        dtypes = {"sizes": np.uint8, "terms": self._places.dtype, "norms": np.float32}

        def read(batch: pa.RecordBatch) -> Iterator[SparseRows]:
            counts = pc.binary_length(batch["sizes"]).to_numpy()
            scales = batch["scale"].to_numpy().astype(np.float32)
            for rows in batch_slices(counts, _ROWS_PER_PRODUCT):
                sizes, terms, norms = (
                    utf8_buffers(batch[name][rows])[0].view(dtype)
                    for name, dtype in dtypes.items()
                )
                is_selected = columns.take(terms) < len(selected_terms)
                terms = terms[is_selected]
                passage_idx = owners(sizes)[is_selected]
                values = (
                    weights.take(terms)
                    * (np.repeat(scales[rows], counts[rows]) / norms)[passage_idx]
                )
                yield SparseRows(
                    np.bincount(passage_idx, minlength=len(sizes)),
                    columns.take(terms),
                    values,
                )

        return read

    def _pack(self, terms: np.ndarray, offsets: np.ndarray) -> Columns:
        indices = self._places.take(terms)
        norms = np.linalg.norm(self._weights.take(terms), axis=1)
        in_vocabulary = indices < len(self._vocabulary)
        sizes = in_vocabulary.sum(axis=1, dtype=np.uint8)
        packed_terms = to_binary_array(
            np.extract(in_vocabulary, indices), sizes_to_offsets(sizes)[offsets]
        )
        return (
            to_binary_array(sizes, offsets),
            packed_terms,
            to_binary_array(norms, offsets),
        )


def split_into_passages(words: Words, width: int = PASSAGE_WORDS) -> Passages:
    """Split each text into overlapping passages, the last ending at its last word. Texts without words have none."""
    max_start = np.maximum(words.counts - width, 0)
    stride = width // 2
    counts = np.where(words.counts > 0, 1 - (-max_start // stride), 0)
    text_idx = owners(counts)
    starts = words.bounds[text_idx] + np.minimum(
        concat_ranges(0, counts) * stride, max_start[text_idx]
    )
    sizes = np.minimum(words.counts, width)[text_idx]

    padded = np.append(
        top_bits(words.hashes, TERM_BITS), np.full(width, NO_TERM)
    ).astype(np.int32)
    terms = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    terms[np.arange(width) >= sizes[:, None]] = NO_TERM
    terms.sort(axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
    return Passages(text_idx, starts, starts + sizes, terms)


def compute_idf_weights(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages of ``texts`` (0 for NO_TERM) and the number of passages."""

    def iter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            terms = split_into_passages(
                Words(chunk["text"].to_pylist(), letters_and_digits)
            ).terms
            yield terms[terms != NO_TERM]
            yield np.full(len(terms), NO_TERM, np.int32)

    counts = map_batches(
        texts.select("text"),
        lambda batches: partial_counts(iter_terms(batches)),
        "term int, n long",
    )
    term, count = (
        column.to_numpy() for column in counts.groupBy("term").sum("n").toArrow()
    )
    frequency = np.bincount(term, count, NO_TERM + 1)
    weights = np.log((frequency[NO_TERM] + 2) / (frequency + 1)).astype(np.float32)
    weights[NO_TERM] = 0
    return weights, int(frequency[NO_TERM])


def build_term_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map each term to its index in ``vocabulary``. Out-of-vocabulary terms map to ``len(vocabulary)``."""
    indices = np.full(NO_TERM + 1, len(vocabulary), np.min_scalar_type(len(vocabulary)))
    indices[vocabulary] = np.arange(len(vocabulary))
    return indices


def randomised_svd(
    rows: DataFrame, width: int, rank: int, read: MatrixReader | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values of a sparse matrix and its right singular vectors, shaped ``[width, rank]``.

    ``rows`` must have ``columns`` and ``values`` arrays, unless ``read`` is given to decode its batches.
    Uses the subspace iteration of Halko, Martinsson and Tropp (2011). Each matrix product is a Spark job, and only
    matrices with ``width`` rows are collected to the driver. Up to ``MAX_GRAM_WIDTH`` columns, the input is scanned
    just once to materialize its Gram matrix, which gives the same products.
    """
    read = read or _read_sparse_blocks
    if width <= MAX_GRAM_WIDTH:
        rows = materialize_to_parquet(_lower_triangular_gram(rows, width, read))
        product_fn = _partial_products_from_gram
    else:
        product_fn = functools.partial(_partial_products_from_rows, read=read)
    product = np.random.default_rng(0).standard_normal(
        (width, min(rank + _OVERSAMPLING, width))
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product)[0].astype(np.float32)
        product = _gram_product(rows, basis, product_fn)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top]), (basis @ eigenvectors[:, top]).astype(np.float32)


def _read_sparse_blocks(batch: pa.RecordBatch) -> Iterator[SparseRows]:
    return (
        _to_sparse_rows(batch.slice(start, _ROWS_PER_PRODUCT))
        for start in range(0, len(batch), _ROWS_PER_PRODUCT)
    )


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    columns, sizes = flatten_list_column(batch["columns"])
    return SparseRows(sizes, columns.to_numpy(), batch["values"].flatten().to_numpy())


def _to_sparse_arrays(dense: Sequence[np.ndarray]) -> Columns:
    columns = [np.flatnonzero(row != 0) for row in dense]
    offsets = sizes_to_offsets(list(map(len, columns)))
    values = [row[nonzero] for row, nonzero in zip(dense, columns)]
    return lists(offsets, np.hstack(columns, dtype=np.int32)), lists(
        offsets, np.hstack(values, dtype=np.float32)
    )


def _lower_triangular_gram(
    rows: DataFrame, width: int, read: MatrixReader
) -> DataFrame:
    """Compute the sparse rows of the lower triangular matrix ``L`` such that ``L + L.T`` equals ``A.T @ A``."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offsets = sizes_to_offsets(np.arange(width) + 1)
        triangle = np.zeros(offsets[-1])
        for block in itertools.chain.from_iterable(map(read, batches)):
            block.add_pairs_to(triangle)
        for row_indices in itertools.batched(range(width), _GRAM_ROWS_PER_BATCH):
            yield row_indices, *_to_sparse_arrays(
                [triangle[offsets[row] : offsets[row + 1]] for row in row_indices]
            )

    def sum_partial_grams(parts: pa.RecordBatch) -> Columns:
        bounds, (sizes, columns, values) = run_bounds(
            parts["row"].to_numpy()
        ), _to_sparse_rows(parts)
        spans = itertools.starmap(
            slice, itertools.pairwise(sizes_to_offsets(sizes)[bounds])
        )
        return parts["row"].take(bounds[:-1]), *_to_sparse_arrays(
            [np.bincount(columns[s], values[s]) for s in spans]
        )

    schema = "row int, columns array<int>, values array<float>"
    return map_groups(
        map_batches(rows, compute_partial_gram, schema),
        "row",
        sum_partial_grams,
        schema,
    )


def _partial_products_from_gram(
    batch: pa.RecordBatch, basis: np.ndarray
) -> _PartialProducts:
    row_indices = batch["row"].to_numpy()
    lower = _to_sparse_rows(batch)
    column_indices, upper = lower.transposed()
    yield row_indices, lower.times(basis)
    yield column_indices, upper.times(basis[row_indices])


def _partial_products_from_rows(
    batch: pa.RecordBatch, basis: np.ndarray, read: MatrixReader
) -> _PartialProducts:
    for block in read(batch):
        column_indices, transposed = block.transposed()
        yield column_indices, transposed.times(block.times(basis))


def _gram_product(
    rows: DataFrame,
    basis: np.ndarray,
    product_fn: Callable[[pa.RecordBatch, np.ndarray], _PartialProducts],
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` by summing the partial products within each task, then across tasks by column."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for indices, partial_product in product_fn(batch, basis):
                total[indices] += partial_product
        indices = np.flatnonzero(total.any(axis=1))
        yield indices, matrix_to_list_array(total[indices].astype(np.float32))

    schema = "column int, sums array<float>"
    sums = map_groups(
        map_batches(rows, multiply, schema), "column", _sum_partial_products, schema
    ).toArrow()
    product = np.zeros(basis.shape)
    product[sums["column"].to_numpy()] = (
        sums["sums"].combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1])
    )
    return product


def _sum_partial_products(parts: pa.RecordBatch) -> Columns:
    group_starts = run_bounds(parts["column"].to_numpy())[:-1]
    sums = np.add.reduceat(
        parts["sums"].flatten().to_numpy().reshape(len(parts), -1),
        group_starts,
        dtype=float,
    )
    return parts["column"].take(group_starts), matrix_to_list_array(
        sums.astype(np.float32)
    )
