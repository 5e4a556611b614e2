"""Detect documents contaminated with verbatim or paraphrased benchmark items.

Every document passage is compared with the benchmark passages by cosine similarity in a latent semantic space. Short
items are compared with passages of similar length. The space becomes less discriminative as the number of items
grows, so passages are also joined on exact word n-grams, which catches every verbatim copy.

Both methods only generate candidates, which are verified by longest common subsequence (LCS). A candidate's context
window must closely match the item or one of its passages, or loosely match the item and also contain its answer.

The corpus is scanned without a shuffle. The benchmark is broadcast to the executors in batches of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from monthbook.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from monthbook.llm.corpus import Batches, map_batches, stored, prepare_texts
from monthbook.llm.latent import (
    BLOCK_WORDS,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
    to_term_ids,
)
from monthbook.llm.words import shingle_hashes, word_hashes

_MATCH_SCHEMA = "doc_id long, item_id long, overlap double, has_answer boolean"
_COSINE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
_BLOCK_STEP = 4
_PREFILTER_BITS = 22
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as contaminated."""

    # Shorter items are skipped because they could appear in any text by chance.
    min_item_words: int = 8
    # Minimum cosine similarity in the latent space for a passage to be a candidate.
    min_cosine: float = 0.75
    # N-gram size. A passage that shares an n-gram with an item is a candidate regardless of cosine similarity.
    run_words: int = 3
    # Minimum fraction of an item's words that must appear in order.
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    # This many in-order words from a single passage also count as a match, to catch partial copies of long items.
    min_passage_words: int = 24
    # In both cases, the shared words must account for at least this fraction of the total IDF weight.
    min_weight: float = 0.5
    # Number of trailing words to use as the answer when an item has none.
    closing_words: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    evidence: ContaminationCriteria = ContaminationCriteria(),
    rank: int = 128,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Check documents against a benchmark with ``item_id``, ``text`` and an optional answer column.

    Returns each ``doc_id`` with ``contaminated``, the sorted matching ``item_ids``, their maximum ``overlap`` and
    ``has_answer``, which is true if any of their answers is present. The SVD of the given ``rank`` and the search cover
    every passage of both tables. Each ``batch_bytes`` of benchmark data requires one scan of the corpus.

    Null or empty text is never flagged, long text is not truncated, and every contaminated copy is reported. Items
    without an ID or text are ignored, and duplicate items count once. See :mod:`monthbook.llm` for the handling of
    null or duplicate document IDs, extra columns and empty tables.
    """
    texts_df = prepare_texts(docs)
    answer = (
        coalesce(col(answer_column).cast("string"), lit(""))
        if answer_column
        else lit("")
    )
    items_df = stored(
        benchmark.select(col("item_id").cast("long"), "text", answer.alias("answer"))
        .dropna()
        .distinct()
    )
    space = fit_latent_space(texts_df, items_df, rank)

    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0]
        or 0
    )
    num_batches = max(math.ceil(total_bytes / batch_bytes), 1)
    match_dfs = []
    for batch_idx in range(num_batches):
        batch_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_batches)) == batch_idx
        ).toArrow()
        payload_broadcast = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkPayload(batch_items, space, evidence)
        )
        match_dfs.append(
            stored(
                map_batches(
                    texts_df,
                    partial(_find_benchmark_matches, brief=payload_broadcast),
                    _MATCH_SCHEMA,
                )
            )
        )
        payload_broadcast.destroy()
    matches_by_doc = reduce(DataFrame.union, match_dfs).groupBy("doc_id")
    summary_df = matches_by_doc.agg(
        collect_set("item_id"), F.max("overlap"), F.max("has_answer")
    )
    return texts_df.join(
        summary_df.toDF("doc_id", "items", "overlap", "has_answer"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "sort_array(coalesce(items, array())) AS item_ids",
        "coalesce(overlap, 0D) AS overlap",
        "has_answer IS TRUE AS has_answer",
    )


def lcs_length(first: Sequence[int], second: Iterable[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    dp_row = full_mask = (1 << len(first)) - 1
    for word in second:
        if match_mask := dp_row & position_masks.get(word, 0):
            dp_row = ((dp_row + match_mask) | (dp_row - match_mask)) & full_mask
    return len(first) - dp_row.bit_count()


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int
    words: np.ndarray
    answer: np.ndarray
    weights: np.ndarray


class _NgramHashes(NamedTuple):
    """A flat array of word n-gram hashes, with offsets for each text."""

    hashes: np.ndarray
    bounds: np.ndarray


def _hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, evidence: ContaminationCriteria
) -> _NgramHashes:
    """Hash word n-grams, capping their size at the minimum item length."""
    return _NgramHashes(
        *shingle_hashes(
            words, offsets, max(min(evidence.run_words, evidence.min_item_words), 1)
        )
    )


class _PassageIndex:
    """A passage index for the items at ``item_indices``, queried with documents split into ``block_words`` blocks."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        item_indices: np.ndarray,
        block_words: int,
        space: LatentSpace,
        evidence: ContaminationCriteria,
    ):
        self._numbers = item_indices
        self._block_words = block_words
        self._space = space
        self._evidence = evidence
        item_lengths = np.diff(offsets)[item_indices]
        words = words[concat_ranges(offsets[item_indices], item_lengths)]
        offsets = sizes_to_offsets(item_lengths)
        self._passages = split_passages(words, offsets)
        self._vectors = space.embed(self._passages)
        is_low_rank = 2 * len(self._vectors) <= self._vectors.shape[1]
        self._span = (
            space.spanned_by(self._vectors)
            if is_low_rank and evidence.min_cosine > 0
            else None
        )
        ngrams = _hash_ngrams(words, offsets, evidence)
        order = np.argsort(ngrams.hashes)
        self._hashes, self._holders = ngrams.hashes[order], _holders(
            self._passages, BLOCK_WORDS, ngrams, order
        )
        # A hash-prefix prefilter rejects nearly all document n-grams without a binary search.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._hashes >> (64 - _PREFILTER_BITS)] = True

    def candidates(
        self, words: np.ndarray, offsets: np.ndarray, ngrams: _NgramHashes
    ) -> Iterator[list[int]]:
        """Yield candidate passage pairs as [text index, word offset in text, item index, word offset in item]."""
        doc_passages = split_passages(words, offsets, self._block_words)
        item_passages = self._passages
        for a, b in chain(
            self._close(doc_passages), self._sharing_a_run(doc_passages, ngrams)
        ):
            pairs = (
                doc_passages.text[a],
                doc_passages.start[a],
                self._numbers[item_passages.text[b]],
                item_passages.start[b],
            )
            yield from np.column_stack(pairs).tolist()

    def _close(self, doc_passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        candidate_indices = np.arange(len(doc_passages.first))
        min_cosine = self._evidence.min_cosine
        if self._span:
            # Prefilter in the items' low-dimensional subspace to avoid fully embedding dissimilar passages.
            subspace, item_vectors = self._span
            candidate_indices = np.unique(
                np.flatnonzero(
                    subspace.embed(doc_passages) @ item_vectors.T
                    >= min_cosine - _ROUNDING_TOLERANCE
                )
                // len(item_vectors)
            )
            doc_passages = doc_passages.only(candidate_indices)
        doc_vectors = self._space.embed(doc_passages)
        batch_size = max(_COSINE_BATCH_SIZE // max(len(self._vectors), 1), 64)
        for start in range(0, len(doc_vectors), batch_size):
            is_similar = (
                doc_vectors[start : start + batch_size] @ self._vectors.T >= min_cosine
            )
            a, b = np.unravel_index(np.flatnonzero(is_similar), is_similar.shape)
            yield candidate_indices[start + a], b

    def _sharing_a_run(
        self, doc_passages: Passages, ngrams: _NgramHashes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        positions = np.flatnonzero(self._sieve[ngrams.hashes >> (64 - _PREFILTER_BITS)])
        starts, stops = (
            np.searchsorted(self._hashes, ngrams.hashes[positions], side)
            for side in ("left", "right")
        )
        passage_indices = _holders(doc_passages, self._block_words, ngrams, positions)
        counts = stops - starts
        num_item_passages = len(self._vectors)
        for chunk in np.split(
            np.arange(len(positions)),
            run_starts(np.cumsum(counts) // _PAIR_BATCH_SIZE)[1:],
        ):
            pair_keys = (
                np.repeat(passage_indices[chunk], counts[chunk]) * num_item_passages
                + self._holders[concat_ranges(starts[chunk], counts[chunk])]
            )
            yield np.divmod(np.unique(pair_keys), num_item_passages)


def _holders(
    passages: Passages, block_words: int, ngrams: _NgramHashes, positions: np.ndarray
) -> np.ndarray:
    """For each n-gram at ``positions``, return the index of the last passage containing its first word."""
    text_indices = np.searchsorted(ngrams.bounds, positions, "right") - 1
    starts, stops = (
        np.searchsorted(passages.text, text_indices, side) for side in ("left", "right")
    )
    return np.minimum(
        starts + (positions - ngrams.bounds[text_indices]) // block_words, stops - 1
    )


class _ContaminationDetector:
    """Index a batch of benchmark items and match documents against them."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, evidence: ContaminationCriteria
    ):
        self._space, self._evidence = space, evidence
        items = items.filter(
            np.diff(word_hashes(items["text"].combine_chunks())[1])
            >= evidence.min_item_words
        )
        words, offsets = word_hashes(items["text"].combine_chunks())
        answers, answer_offsets = word_hashes(items["answer"].combine_chunks())
        tokenized_items = zip(
            items["item_id"].to_pylist(),
            np.split(words, offsets[1:-1]),
            np.split(answers, answer_offsets[1:-1]),
        )
        self._items = [
            _BenchmarkItem(
                item_id,
                text,
                answer if len(answer) else text[-evidence.closing_words :],
                space.idf[to_term_ids(text)],
            )
            for item_id, text, answer in tokenized_items
        ]
        item_lengths = np.diff(offsets)
        block_sizes = np.clip(
            (item_lengths + _BLOCK_STEP) // (2 * _BLOCK_STEP) * _BLOCK_STEP,
            _BLOCK_STEP,
            BLOCK_WORDS,
        )
        self._indexes = [
            _PassageIndex(
                words,
                offsets,
                np.flatnonzero(block_sizes == size),
                size,
                space,
                evidence,
            )
            for size in np.unique(block_sizes).tolist()
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, bool]]:
        """Yield the row index, item ID, overlap and whether the answer is present for each verified match."""
        words, offsets = word_hashes(texts)
        ngrams = _hash_ngrams(words, offsets, self._evidence)
        candidates = chain.from_iterable(
            index.candidates(words, offsets, ngrams) for index in self._indexes
        )
        for row_idx, text_start, item_idx, item_start in candidates:
            item = self._items[item_idx]
            text = words[offsets[row_idx] : offsets[row_idx + 1]]
            criteria = self._evidence
            context = _get_context_window(
                text, text_start - item_start, len(item.words) + len(item.answer)
            )
            has_answer = item.answer.tobytes() in context.tobytes()
            min_overlap = (
                criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
            )
            passage_slice = slice(item_start, item_start + 2 * BLOCK_WORDS)
            passage = item.words[passage_slice]
            min_words = criteria.min_passage_words
            match_length = self._words_in_order(item.words, item.weights, context)
            if match_length / len(item.words) >= min_overlap or (
                len(passage) >= min_words
                and self._words_in_order(
                    passage,
                    item.weights[passage_slice],
                    _get_context_window(text, text_start, len(passage)),
                )
                >= min_words
            ):
                overlap = (
                    match_length or lcs_length(item.words.tolist(), context.tolist())
                ) / len(item.words)
                yield row_idx, item.item_id, overlap, has_answer

    def _words_in_order(
        self, item_words: np.ndarray, weights: np.ndarray, context: np.ndarray
    ) -> int:
        """Return the LCS length, or 0 if the shared words have too little IDF weight to rule out a chance match."""
        item_words = item_words.tolist()
        context = context.tolist()
        if (
            weights @ list(map(set(context).__contains__, item_words))
            < self._evidence.min_weight * weights.sum()
        ):
            return 0
        return lcs_length(item_words, context)


@dataclass
class _BenchmarkPayload:
    """Data broadcast to the executors. The detector is much larger than the items, so each worker builds its own."""

    items: pa.Table
    space: LatentSpace
    evidence: ContaminationCriteria

    @cached_property
    def screen(self) -> _ContaminationDetector:
        return _ContaminationDetector(self.items, self.space, self.evidence)


def _get_context_window(words: np.ndarray, start: int, size: int) -> np.ndarray:
    """Return ``size`` words from ``start``, padded on both sides to allow for misaligned passages and insertions."""
    padding = 2 * BLOCK_WORDS + size // 4
    return words[max(start - padding, 0) : start + size + padding]


def _find_benchmark_matches(batches: Batches, brief: Broadcast) -> Batches:
    for batch in slice_text_batches(batches):
        if matches := set(brief.value.screen.leaks(batch["text"])):
            row_indices, item_ids, overlaps, answer_flags = map(pa.array, zip(*matches))
            match_columns = {
                "item_id": item_ids,
                "overlap": overlaps,
                "has_answer": answer_flags,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(row_indices), **match_columns}
            )
