"""TF-IDF passages and their latent space, fitted with a randomised SVD distributed over Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from brocante.llm.arrays import (
    sizes_to_row_indices,
    concat_ranges,
    find_runs,
    sizes_to_offsets,
)
from brocante.llm.batches import CHUNK_BYTES, Columns, map_groups, map_texts
from brocante.llm.words import Words

PASSAGE_WORDS = 32
# Number of hash buckets for words. The term id NUM_TERMS itself pads short passages.
NUM_TERMS = 1 << 20
# Extra columns in the random sketch beyond the target rank.
OVERSAMPLING = 16

_ROW_BATCH_SIZE = 128
_NUM_SLICES = 64


@dataclass(frozen=True)
class Passages:
    """Word windows, each with its text index, start, size, sorted ``terms`` and term ``counts``.

    Rows of ``terms`` are padded to full width. A count is stored only at the term's first position.
    """

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, word_counts: np.ndarray, width: int, stride: int
    ) -> Passages:
        """Build sliding windows that cover every word, given the ``word_counts`` of the texts."""
        window_counts = (np.maximum(-((width - word_counts) // stride), 0) + 1) * (
            word_counts > 0
        )
        text_indices = sizes_to_row_indices(window_counts)
        offsets = concat_ranges(0, window_counts) * stride
        starts = sizes_to_offsets(word_counts)[text_indices] + offsets
        sizes = np.minimum(word_counts[text_indices] - offsets, width)
        flat_terms = np.pad((hashes & (NUM_TERMS - 1)).astype(np.int32), (0, width))
        terms = sliding_window_view(flat_terms, width)[starts]
        terms[np.arange(width) >= sizes[:, None]] = NUM_TERMS
        terms.sort(axis=1)
        run_starts = np.flatnonzero(np.diff(terms, prepend=np.int32(-1)) != 0)
        counts = np.zeros(terms.size, np.float32)
        counts[run_starts] = np.diff(run_starts, append=terms.size)
        return cls(
            text_indices,
            starts,
            sizes,
            terms,
            counts.reshape(terms.shape) * (terms < NUM_TERMS),
        )

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return the TF-IDF weight at each position of ``terms``, L2-normalised per row."""
        weights = np.sqrt(self.counts) * idf[self.terms]
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)


@dataclass(frozen=True)
class LatentSpace:
    """The ``idf`` and ``basis`` row of each term. Out-of-vocabulary terms share the last row."""

    idf: np.ndarray
    row_of: np.ndarray
    basis: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Return the latent vector of each passage."""
        return _sparse_dense_matmul(
            self.basis, self.row_of[passages.terms], passages.weights(self.idf)
        )

    def add_gram_product(self, passages: Passages, total: np.ndarray) -> None:
        """Add ``A.T @ A @ basis`` to ``total`` in place, where A is the passages' TF-IDF matrix."""
        rows = self.row_of[passages.terms]
        weights = passages.weights(self.idf)
        latent = _sparse_dense_matmul(self.basis, rows, weights)
        positions = np.flatnonzero((rows < len(self.basis) - 1) & (weights > 0))
        positions = positions[np.argsort(rows.flat[positions])]
        starts, sizes = find_runs(rows.flat[positions])
        # Lay out each term's entries in padded fixed-width blocks, the same format as passages.
        width = rows.shape[1]
        block_counts = -(-sizes // width)
        passage_indices = np.zeros(block_counts.sum() * width, np.int64)
        block_weights = np.zeros(block_counts.sum() * width, np.float32)
        slots = concat_ranges(sizes_to_offsets(block_counts) * width, sizes)
        passage_indices[slots], block_weights[slots] = (
            positions // width,
            weights.flat[positions],
        )
        sums = _sparse_dense_matmul(
            latent, passage_indices.reshape(-1, width), block_weights.reshape(-1, width)
        )
        term_rows = rows.flat[positions[starts]]
        block_offsets = sizes_to_offsets(block_counts)
        for offset, count in zip(
            block_offsets[block_counts > 1], block_counts[block_counts > 1]
        ):
            sums[offset] = sums[offset : offset + count].sum(axis=0)
        total[term_rows] += sums[block_offsets]


def compute_passage_idf(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Return the IDF of each term over all corpus passages, and the number of passages."""

    def add_frequencies(passages: Passages, total: np.ndarray) -> None:
        np.add.at(total, passages.terms[passages.counts > 0], np.float64(1))
        total[NUM_TERMS] += len(passages.terms)

    frequencies = _sum_over_passages(
        documents, add_frequencies, (NUM_TERMS + 1,), np.float64
    )
    idf = 1 + np.log((1 + frequencies[NUM_TERMS]) / (1 + frequencies))
    return idf.astype(np.float32), int(frequencies[NUM_TERMS])


def fit_latent_space(
    documents: DataFrame,
    idf_stats: tuple[np.ndarray, int],
    queries: Passages,
    rank: int,
    passes: int,
) -> LatentSpace:
    """Compute the top right singular vectors of the corpus passages and ``queries`` combined.

    Columns are limited to the query terms, since no other term contributes to a dot product with
    a query. Corpus and query rows get equal total weight so that a large corpus does not dominate.
    Each of the ``passes`` scans the corpus once to multiply a randomly initialised sketch by the
    Gram matrix. The vectors are recovered from the final product with the Nystrom approximation.
    """
    idf, corpus_size = idf_stats
    vocabulary = np.unique(queries.terms[queries.counts > 0])
    term_to_row = np.full(NUM_TERMS + 1, len(vocabulary), np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            idf,
            term_to_row,
            np.pad(basis, [(0, 1), (0, 0)]).astype(np.float32, order="C"),
        )

    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + OVERSAMPLING)
    )
    for _ in range(passes):
        sketch = np.linalg.qr(product)[0]
        space = build_space(sketch)
        query_product = np.zeros(space.basis.shape)
        space.add_gram_product(queries, query_product)
        corpus_product = _sum_over_passages(
            documents, space.add_gram_product, query_product.shape, np.float32
        )
        product = (
            query_product / len(queries.terms) + corpus_product / max(corpus_size, 1)
        )[:-1]
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return build_space(np.linalg.svd(factor, full_matrices=False)[0][:, :rank])


def _sparse_dense_matmul(
    dense: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix, given as fixed-width ``indices`` and ``weights``, by ``dense``."""
    sums = np.empty((len(indices), 1, dense.shape[1]), np.float32)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        np.matmul(
            weights[batch, None], dense.take(indices[batch], axis=0), out=sums[batch]
        )
    return sums[:, 0]


def _sum_over_passages(
    documents: DataFrame,
    update_fn: Callable[[Passages, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type[np.floating],
) -> np.ndarray:
    """Split the corpus into non-overlapping passages and sum the contributions of ``update_fn``.

    Each task accumulates a partial sum. Slices of the partial sums are reduced in parallel, a few
    at a time, so only the final total is collected to the driver.
    """

    def accumulate(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape, dtype)
        for chunk in chunks:
            words = Words.of_letters(chunk["text"])
            update_fn(
                Passages.of(words.hashes(), words.counts, PASSAGE_WORDS, PASSAGE_WORDS),
                total,
            )
        if total.any():
            parts = np.array_split(total.ravel(), _NUM_SLICES)
            yield {
                "slice": range(_NUM_SLICES),
                "cells": [part.tobytes() for part in parts],
            }

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.float64(0)
        for batch in batches:
            total = sum(
                (np.frombuffer(cells.as_buffer(), dtype) for cells in batch["cells"]),
                total,
            )
        yield {
            "slice": batch["slice"][:1],
            "cells": [total.astype(np.float64).tobytes()],
        }

    schema = "slice int, cells binary"
    partial_sums = map_texts(documents, accumulate, schema, chunk_bytes=2 * CHUNK_BYTES)
    slices = map_groups(partial_sums, ["slice"], combine, schema).collect()
    cells = np.frombuffer(b"".join(row.cells for row in sorted(slices)))
    return cells.reshape(shape) if slices else np.zeros(shape)
