"""Latent semantic analysis (LSA) for short passages: TF-IDF over hashed words, reduced by a randomised SVD.

Each text is split into *blocks* of :data:`BLOCK_WORDS` words. A passage is two adjacent blocks, so passages overlap by
half. Words are deduplicated within each block. Feature hashing maps words to a fixed number of terms, which bounds the
model size regardless of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from monthbook.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    concat_ranges,
    run_starts,
    slice_text_batches,
    get_string_buffers,
)
from monthbook.llm.corpus import Batches, map_batches, stored
from monthbook.llm.words import word_hashes

BLOCK_WORDS = 16
# Term 0 is reserved for padding and has zero weight.
NUM_TERMS = 1 << 14

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_TERMS_PER_STRIPE = 1 << 10
_BLOCK_BATCH_SIZE = 1 << 6
_TERM_BATCH_SIZE = 1 << 17
_FREQUENT_TERM_THRESHOLD = 32


class Passages(NamedTuple):
    """Passage ``i`` is ``blocks[first[i]]`` and the next block. It begins at word ``start[i]`` of ``text[i]``."""

    blocks: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def only(self, selection: np.ndarray) -> Passages:
        """Return the selected passages, dropping any blocks they do not reference."""
        first = self.first[selection]
        block_indices = np.union1d(first, first + 1)
        return Passages(
            self.blocks[block_indices],
            np.searchsorted(block_indices, first),
            self.text[selection],
            self.start[selection],
        )


def to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> 32).astype(np.uint32) % np.uint32(NUM_TERMS - 1) + 1).astype(
        np.int32
    )


def split_passages(
    hashes: np.ndarray, offsets: np.ndarray, block_words: int = BLOCK_WORDS
) -> Passages:
    """Split texts into overlapping passages covering every word. A single-block text is padded with an empty block."""
    word_counts = np.diff(offsets)
    block_counts = np.where(
        word_counts > 0, np.maximum(-(-word_counts // block_words), 2), 0
    )
    block_offsets = sizes_to_offsets(block_counts)
    blocks = np.zeros((block_offsets[-1], block_words), np.int32)
    blocks.ravel()[concat_ranges(block_offsets[:-1] * block_words, word_counts)] = (
        to_term_ids(hashes)
    )
    blocks.sort(axis=1)
    blocks[:, 1:] *= blocks[:, 1:] != blocks[:, :-1]
    passage_counts = np.maximum(block_counts - 1, 0)
    text_indices = np.repeat(np.arange(len(word_counts)), passage_counts)
    positions = concat_ranges(0, passage_counts)
    return Passages(
        blocks,
        block_offsets[text_indices] + positions,
        text_indices,
        positions * block_words,
    )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each term's inverse document frequency and IDF-weighted row of the right singular vectors."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalised embedding for each passage."""
        sums = _block_sums(self.term_vectors, passages.blocks)
        vectors = (sums[:-1] + sums[1:])[passages.first]
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-12))[
            :, None
        ]
        return vectors

    def spanned_by(self, vectors: np.ndarray) -> tuple[LatentSpace, np.ndarray]:
        """Return the subspace spanned by the vectors, and their coordinates in it.

        Projecting a passage onto it can only reduce its norm, so its cosine similarity with each vector can only grow
        in magnitude.
        """
        basis, coordinates = np.linalg.qr(vectors.T)
        return LatentSpace(self.idf, self.term_vectors @ basis), coordinates.T


def fit_latent_space(corpus: DataFrame, targets: DataFrame, rank: int) -> LatentSpace:
    """Fit a latent space for matching the ``text`` of the targets against the ``text`` of the corpus.

    Term frequencies and the SVD use every passage of both inputs. The inputs are weighted equally in the SVD, so a
    large corpus does not dominate the features that distinguish the targets.
    """
    texts = _weighted_terms(corpus).union(_weighted_terms(targets))
    frequencies = _block_frequencies(texts)
    idf = np.log((frequencies[0] + 2) / (frequencies + 1), dtype=np.float32)
    idf[0] = 0
    # Each task emits a full-size partial product, so coalesce to one partition per core.
    _, vectors = randomised_svd(
        texts.coalesce(corpus.sparkSession.sparkContext.defaultParallelism), idf, rank
    )
    return LatentSpace(idf, np.ascontiguousarray(vectors * idf[:, None]))


def randomised_svd(
    passages: DataFrame, idf: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of a matrix A (Halko, Martinsson and Tropp, 2011).

    ``terms`` holds each text's blocks, as an array or packed binary. A has one TF-IDF row per passage, scaled so that
    its squared norm equals the text's ``weight``. Each iteration multiplies a thin basis by A'A on the executors. The
    driver handles only this fixed-size basis and holds at most two such matrices at a time.
    """
    product = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = _orthonormalise(product)
        product = _multiply_gram_matrix(passages, idf, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        _matmul_in_place(basis, eigenvectors[:, ::-1])[:, :rank],
    )


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalise the columns in place, zero-padding if rank-deficient. Uses far less memory than QR."""
    stripes = (
        stripe.astype(np.float64)
        for stripe in np.split(matrix, NUM_TERMS // _TERMS_PER_STRIPE)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(stripe.T @ stripe for stripe in stripes)
    )
    norms = np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf)
    )
    return _matmul_in_place(matrix, eigenvectors / norms)


def _matmul_in_place(matrix: np.ndarray, transform: np.ndarray) -> np.ndarray:
    """Right-multiply ``matrix`` in place by the square matrix ``transform``."""
    transform = np.ascontiguousarray(transform, np.float32)
    for stripe in np.split(matrix, NUM_TERMS // _TERMS_PER_STRIPE):
        stripe[:] = stripe @ transform
    return matrix


def _block_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the blocks containing each term. Index 0 holds the total number of blocks."""

    def count_blocks(batches: Batches) -> Batches:
        counts = np.zeros(NUM_TERMS, np.int64)
        for batch in batches:
            terms, _ = _unpack_terms(batch["terms"])
            counts += np.append(
                len(terms) // BLOCK_WORDS, np.bincount(terms, minlength=NUM_TERMS)[1:]
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "blocks": counts[counts > 0]}
        )

    totals = (
        map_batches(texts, count_blocks, "term long, blocks long")
        .groupBy("term")
        .agg(F.sum("blocks"))
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), NUM_TERMS)


def _weighted_terms(texts: DataFrame) -> DataFrame:
    """Return the packed ``terms`` of each text's blocks, with a ``weight`` that sums to 1 over all passages."""

    def encode_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            passages = split_passages(*word_hashes(batch["text"]))
            counts = np.diff(run_starts(passages.text), append=len(passages.text))
            terms = _pack_terms(
                passages.blocks.ravel(), sizes_to_offsets(counts + 1) * BLOCK_WORDS
            )
            yield pa.record_batch({"terms": terms, "passages": counts})

    encoded = stored(
        map_batches(texts.select("text"), encode_texts, "terms binary, passages long")
    )
    return encoded.select(
        "terms",
        lit(1 / (encoded.agg(F.sum("passages")).first()[0] or 1)).alias("weight"),
    )


def _pack_terms(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack term lists as binary, two bytes per term. Spark copies binary in bulk but converts arrays per element."""
    buffers = [
        None,
        pa.py_buffer((2 * offsets).astype(np.int32)),
        pa.py_buffer(terms.astype("<u2")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_terms(term_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of term lists, given as arrays or packed by :func:`_pack_terms`."""
    if pa.types.is_nested(term_lists.type):
        terms, offsets = flatten_list_array(term_lists)
        return terms.to_numpy(), offsets
    data, offsets = get_string_buffers(term_lists)
    return data.view("<u2"), offsets // 2


def _multiply_gram_matrix(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A'A times the basis, summing the tasks' partial products for each stripe of terms.

    The sums are materialised and fetched one partition at a time to avoid buffering them all at once.
    """

    def sum_partial_products(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(value.as_buffer(), np.float32) for value in partials["values"]
        )
        return pa.table({"stripe": partials["stripe"][:1], "values": [total.tobytes()]})

    shared = passages.sparkSession.sparkContext.broadcast((idf, basis))
    schema = "stripe long, values binary"
    stripes = map_batches(
        passages, partial(_compute_partial_products, shared=shared), schema
    ).groupBy("stripe")
    product = np.zeros(
        (NUM_TERMS // _TERMS_PER_STRIPE, _TERMS_PER_STRIPE * basis.shape[1]), np.float32
    )
    for stripe, values in stored(
        stripes.applyInArrow(sum_partial_products, schema)
    ).toLocalIterator():
        product[stripe] = np.frombuffer(values, np.float32)
    shared.destroy()
    return product.reshape(basis.shape)


def _compute_partial_products(batches: Batches, shared: Broadcast) -> Batches:
    idf, basis = shared.value
    term_vectors = basis * idf[:, None]
    product = np.zeros(basis.shape, np.float32)
    for batch in batches:
        starts = run_starts(_unpack_terms(batch["terms"])[1][:-1] // _TERM_BATCH_SIZE)
        for start, size in zip(starts, np.diff(starts, append=batch.num_rows)):
            rows = batch.slice(start, size)
            terms, offsets = _unpack_terms(rows["terms"])
            blocks = terms.reshape(-1, BLOCK_WORDS)
            counts = np.diff(offsets) // BLOCK_WORDS - 1
            first_blocks = concat_ranges(offsets[:-1] // BLOCK_WORDS, counts)
            # Adjacent blocks from different texts do not form a passage, so their scale stays zero.
            scales = np.zeros(len(blocks) - 1, np.float32)
            scales[first_blocks] = np.repeat(
                rows["weight"].to_numpy(), counts
            ) / _squared_norms(idf, blocks, first_blocks)
            sums = _block_sums(term_vectors, blocks)
            projected = sums[:-1] + sums[1:]
            projected *= scales[:, None]
            sums[0], sums[-1] = projected[0], projected[-1]
            np.add(projected[:-1], projected[1:], out=sums[1:-1])
            _accumulate_term_vectors(product, blocks, sums)
    product *= idf[:, None]
    for stripe, values in enumerate(np.split(product, NUM_TERMS // _TERMS_PER_STRIPE)):
        if values.any():
            yield pa.record_batch({"stripe": [stripe], "values": [values.tobytes()]})


def _squared_norms(
    idf: np.ndarray, blocks: np.ndarray, first_blocks: np.ndarray
) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF row."""
    terms = np.sort(np.hstack([blocks[first_blocks], blocks[first_blocks + 1]]), axis=1)
    squared_weights = (idf**2).take(terms)
    squared_norms = squared_weights.sum(axis=1)
    lag = 1
    while (
        is_duplicate := (terms[:, lag:] == terms[:, :-lag]) & (terms[:, lag:] > 0)
    ).any():
        squared_norms += 2 * (squared_weights[:, lag:] * is_duplicate).sum(axis=1)
        lag += 1
    return squared_norms


def _block_sums(term_vectors: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sum the term vectors in each block."""
    sums = np.empty((len(blocks), term_vectors.shape[1]), np.float32)
    for start in range(0, len(sums), _BLOCK_BATCH_SIZE):
        batch = slice(start, start + _BLOCK_BATCH_SIZE)
        term_vectors.take(blocks[batch].T, axis=0).sum(axis=0, out=sums[batch])
    return sums


def _accumulate_term_vectors(
    totals: np.ndarray, blocks: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each block's vector to its terms' totals, processing frequent terms individually and the rest in batches."""
    block_indices = (
        np.argsort(blocks.astype(np.uint16), axis=None, kind="stable") // BLOCK_WORDS
    )
    counts = np.bincount(blocks.ravel(), minlength=NUM_TERMS)
    offsets = sizes_to_offsets(counts)
    counts[0] = 0
    for term in np.flatnonzero(counts >= _FREQUENT_TERM_THRESHOLD):
        totals[term] += vectors.take(
            block_indices[offsets[term] : offsets[term + 1]], axis=0
        ).sum(axis=0)
    for count in range(1, _FREQUENT_TERM_THRESHOLD):
        terms = np.flatnonzero(counts == count)
        totals[terms] += _block_sums(
            vectors, block_indices[offsets[terms, None] + np.arange(count)]
        )
