"""Latent semantic analysis of text passages, using TF-IDF and a distributed randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tillcast.llm.blocks import sum_matrices
from tillcast.llm.corpus import iter_text_chunks
from tillcast.llm.words import split_normalized_words

# A passage is two strides long, so consecutive passages overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 16
_SKETCH_ENTRIES = 4
_ROWS_PER_CHUNK = 512


class Passages(NamedTuple):
    """The passages of a batch of texts. Every text has at least one, even if it is empty.

    ``strides`` holds hashed terms, one row per stride, padded with the term 0. Passage ``i`` spans
    two rows from ``first_stride[i]``, and begins at word ``offsets[i]`` of text ``rows[i]``.
    The word hashes of text ``j`` are ``hashes[bounds[j]:bounds[j + 1]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    strides: np.ndarray
    first_stride: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def words_of(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse term-count matrix in COO format: passages, terms and counts."""
        halves = self.strides[self.first_stride], self.strides[self.first_stride + 1]
        terms = np.sort(np.hstack(halves), axis=1).ravel()
        passages = np.repeat(np.arange(len(self.rows), dtype=np.int32), PASSAGE_WORDS)
        starts, counts = find_runs(passages, terms)
        return passages[starts], terms[starts], counts

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, or 1 for a zero vector."""
        passages, terms, counts = self.term_counts()
        squared_norms = np.bincount(
            passages, (counts * idf[terms]) ** 2, len(self.rows)
        )
        return np.sqrt(np.where(squared_norms > 0, squared_norms, 1.0)).astype(
            np.float32
        )

    def add_to_terms(self, vectors: np.ndarray, totals: np.ndarray) -> None:
        """Scatter-add each passage's vector to the ``totals`` row of every word in the passage.

        Terms with the same occurrence count are batched and summed as one dense block.
        """
        stride_sums = np.zeros((len(self.strides), vectors.shape[1]), vectors.dtype)
        for start in range(0, len(vectors), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            stride_sums[self.first_stride[chunk] + 1] = vectors[chunk]
            stride_sums[self.first_stride[chunk]] += vectors[chunk]
        strides = stable_argsort(self.strides.ravel()) // STRIDE
        counts = np.bincount(self.strides.ravel())
        starts = lengths_to_offsets(counts)
        ones = np.ones(_ROWS_PER_CHUNK, vectors.dtype)
        counts[0] = 0
        for count in np.unique(counts[counts > 0]).tolist():
            terms = np.flatnonzero(counts == count)
            terms_per_chunk = max(1, _ROWS_PER_CHUNK // count)
            stride_idx = strides[np.arange(count)[:, None] + starts[terms]]
            sums = totals.take(terms, axis=0)
            for term_start in range(0, len(terms), terms_per_chunk):
                term_slice = slice(term_start, term_start + terms_per_chunk)
                sums_view = sums[term_slice].reshape(-1)
                for offset in range(0, count, _ROWS_PER_CHUNK):
                    block = stride_sums.take(
                        stride_idx[offset : offset + _ROWS_PER_CHUNK, term_slice],
                        axis=0,
                    )
                    sums_view += ones[: len(block)].dot(block.reshape(len(block), -1))
            totals[terms] = sums


def split_passages(texts: pa.Array, n_terms: int) -> Passages:
    words = split_normalized_words(texts)
    hashes = words.hashes()
    stride_counts = np.maximum(2, -(-words.counts // STRIDE))
    stride_offsets = lengths_to_offsets(stride_counts)
    terms = np.zeros(stride_offsets[-1] * STRIDE, np.int32)
    terms[concat_ranges(stride_offsets[:-1] * STRIDE, words.counts)] = 1 + hashes % (
        n_terms - 1
    )
    rows = np.repeat(np.arange(len(texts)), stride_counts - 1)
    passage_idx = concat_ranges(0, stride_counts - 1)
    strides = terms.reshape(-1, STRIDE)
    return Passages(
        hashes,
        words.bounds,
        strides,
        stride_offsets[rows] + passage_idx,
        rows,
        passage_idx * STRIDE,
    )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF weights and term vectors (rows of an orthonormal basis, scaled by IDF)."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def spanned_by(cls, idf: np.ndarray, basis: np.ndarray) -> "LatentSpace":
        return cls(idf, np.ascontiguousarray(basis * idf[:, None], np.float32))

    def cut(self, texts: pa.Array) -> Passages:
        return split_passages(texts, len(self.idf))

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        return self.coordinates(passages) / passages.norms(self.idf)[:, None]

    def coordinates(self, passages: Passages) -> np.ndarray:
        sums = np.zeros((len(passages.strides), self.term_vectors.shape[1]), np.float32)
        ones = np.ones(STRIDE, np.float32)
        strides_per_chunk = _ROWS_PER_CHUNK // STRIDE
        for start in range(0, len(sums), strides_per_chunk):
            block = self.term_vectors.take(
                passages.strides[start : start + strides_per_chunk + 1].T, axis=0
            )
            stride_sums = ones.dot(block.reshape(STRIDE, -1)).reshape(block.shape[1:])
            np.add(
                stride_sums[:-1],
                stride_sums[1:],
                out=sums[start : start + len(stride_sums) - 1],
            )
        return sums.take(passages.first_stride, axis=0)


def compute_idf(texts: DataFrame, n_terms: int) -> np.ndarray:
    """Compute each hashed term's IDF over all passages. The padding term gets weight 0."""

    def count_doc_freqs(batches) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            passages = split_passages(chunk["text"], n_terms)
            doc_freqs = np.bincount(passages.term_counts()[1], minlength=n_terms)
            yield np.concatenate(([len(passages.rows)], doc_freqs[1:]))

    counts = sum_matrices(texts.select("text"), count_doc_freqs, (n_terms,))
    return np.concatenate(([0], np.log((counts[0] + 2) / (counts[1:] + 1)))).astype(
        np.float32
    )


def randomized_svd(
    texts: DataFrame, idf: np.ndarray, rank: int, power_iterations: int, seed: int
) -> LatentSpace:
    """Compute the leading right singular vectors of the passage TF-IDF matrix.

    ``texts`` must have a ``weight`` column. Uses subspace iteration from a random sketch of all
    passages (Halko, Martinsson and Tropp 2011), with at least one power iteration. Each iteration
    multiplies the basis by the Gram matrix, partition by partition, so matrix sizes do not depend
    on the number of passages. The last product is also used to rank the
    components, by the Nyström method.
    """
    product = _compute_sparse_sketch(texts, idf, rank + _OVERSAMPLING, seed).astype(
        np.float64
    )
    for _ in range(max(1, power_iterations)):
        basis = product @ _compute_whitening_matrix(product.T @ product)
        product = _multiply_by_gram(texts, LatentSpace.spanned_by(idf, basis)).astype(
            np.float64
        )
    factor = product @ _compute_whitening_matrix(basis.T @ product)
    return LatentSpace.spanned_by(
        idf, factor @ _compute_whitening_matrix(factor.T @ factor)[:, :rank]
    )


def _compute_sparse_sketch(
    texts: DataFrame, idf: np.ndarray, width: int, seed: int
) -> np.ndarray:
    """Build a sparse sketch by adding each passage to a few columns chosen by hashing its terms."""

    def sketch_partition(batches) -> Iterator[np.ndarray]:
        totals = np.zeros((len(idf), width), np.float32)
        for chunk in iter_text_chunks(batches):
            passages = split_passages(chunk["text"], len(idf))
            rows, terms, counts = passages.term_counts()
            (starts, sizes), tfidf = find_runs(rows), counts.astype(
                np.float32
            ) * idf.take(terms)
            squared_norms = np.add.reduceat(tfidf**2, starts).clip(min=1e-30)
            scale = np.sqrt(chunk["weight"].to_numpy()[passages.rows] / squared_norms)
            hashes = mix_hash64(
                np.add.reduceat(
                    mix_hash64(np.arange(len(idf)) + seed).take(terms), starts
                )
            )
            row_offsets = terms.astype(np.intp) * width
            for _ in range(_SKETCH_ENTRIES):
                hashes = mix_hash64(hashes)
                columns = np.repeat((hashes % width).astype(np.intp), sizes)
                factors = (scale * hashes.view(np.int64) / 2**63).astype(np.float32)
                np.add.at(
                    totals.ravel(),
                    row_offsets + columns,
                    tfidf * np.repeat(factors, sizes),
                )
        if totals.any():
            yield totals

    return sum_matrices(texts, sketch_partition, (len(idf), width), np.float32)


def _multiply_by_gram(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    def multiply_partition(batches) -> Iterator[np.ndarray]:
        totals = np.zeros_like(space.term_vectors)
        for chunk in iter_text_chunks(batches):
            passages = space.cut(chunk["text"])
            scale = (
                chunk["weight"].to_numpy()[passages.rows]
                / passages.norms(space.idf) ** 2
            )
            vectors = space.coordinates(passages)
            vectors *= scale.astype(np.float32)[:, None]
            passages.add_to_terms(vectors, totals)
        if totals.any():
            yield totals * space.idf[:, None]

    return sum_matrices(texts, multiply_partition, space.term_vectors.shape, np.float32)


def _compute_whitening_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return a symmetric matrix's eigenvectors, each divided by the square root of its eigenvalue.

    Columns are ordered by descending eigenvalue. Those beyond the matrix's numerical rank are zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh((matrix + matrix.T) / 2)
    is_significant = eigenvalues > 1e-11 * eigenvalues.max()
    return (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1.0))
    )[:, ::-1].copy()
