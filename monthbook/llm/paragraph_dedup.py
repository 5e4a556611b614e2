"""Remove exact and near-duplicate paragraphs using MinHash LSH.

Each line is a paragraph. Identical paragraphs share one node, and nodes in the same bucket are compared by the exact
Jaccard similarity of their word shingles. Only the earliest paragraph in each connected component is kept.

Paragraph similarity misses passages quoted inside a longer paragraph or across several short ones. To catch these, each
sliding window of words also selects its minimum-hash long shingle, called an *excerpt* (winnowing). Identical windows
select identical excerpts, which are deduplicated like identical paragraphs. At the boundaries of a removed span, all
long shingles around each occurrence of its excerpts are also compared, extending the span to cover the full passage.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    first,
    lit,
    sort_array,
    struct,
    when,
)

from monthbook.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
    splitmix64_mix,
    concat_ranges,
    run_starts,
    sliding_argmin,
    slice_text_batches,
    get_string_buffers,
)
from monthbook.llm.corpus import (
    Batches,
    map_batches,
    materialize_without_broadcast,
    stored,
    prepare_texts,
)
from monthbook.llm.minhash import (
    LshBanding,
    find_bucket_collisions,
    cluster_by_similarity,
)
from monthbook.llm.words import shingle_hashes, word_hashes, word_spans

# Number of bits reserved for a word's index within its text.
_WORD_BITS = 32
_PUNCTUATION = string.punctuation.encode()
_REST_OF_WORD = re.compile(b"[%s]* *" % re.escape(_PUNCTUATION))
_REST_OF_LINE = re.compile(_REST_OF_WORD.pattern + b"\r?\n?")


@dataclass(frozen=True)
class DuplicateCriteria:
    """Thresholds for duplicate detection."""

    # Paragraphs of at least ``min_words`` words are duplicates if their shingle similarity reaches ``threshold``.
    # Shorter lines can match by chance, so they are only removed as part of a duplicate passage or document.
    min_words: int = 5
    shingle_words: int = 5
    threshold: float = 0.8
    # The LSH bands are tuned to find a pair at the threshold with this probability. Recall rises with similarity.
    recall: float = 0.999
    # Duplicates of at least ``window_words`` are found at any position; below ``excerpt_words``, only as paragraphs.
    window_words: int = 50
    excerpt_words: int = 30

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.excerpt_words <= self.window_words
        ):
            raise ValueError(
                "a shingle must fit into a paragraph, and an excerpt into a window"
            )
        if self.window_words >= 2 * self.excerpt_words:
            raise ValueError(
                "an excerpt must be over half a window, so that excerpts leave no gaps"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its excerpt."""
        return self.window_words - self.excerpt_words


def remove_repeated_paragraphs(
    docs: DataFrame,
    likeness: DuplicateCriteria = DuplicateCriteria(),
    tile_size: int = 256,
) -> DataFrame:
    """Deduplicate similar paragraphs and identical excerpts, keeping the first by document id and then position.

    Returns ``doc_id``, the remaining ``text``, ``n_removed_words``, ``n_spans`` (the number of removed spans) and
    ``kept_in`` (the sorted ids of the documents that retain them). Comparison uses 64-bit hashes and ignores case,
    punctuation and whitespace. A quoted passage of at least ``window_words`` words is removed in full.

    Duplicates within a document are also removed. Among identical texts, however short, only the one with the smallest
    id is kept. Null and empty texts are unchanged, and long texts are not truncated. See :mod:`monthbook.llm` for how
    null ids, duplicate ids, extra columns and empty inputs are handled.
    """
    texts = prepare_texts(docs)
    schema = "doc_id long, start long, stop long, n_words long, node long, paragraph boolean, buckets array<long>"
    units = stored(
        map_batches(texts, partial(_extract_units, likeness=likeness), schema).drop(
            "buckets"
        )
    )
    paragraphs = units.filter("paragraph")
    excerpts = units.filter("NOT paragraph")

    # Buckets take half as much space as the texts, so compute them in a separate pass and store them once per node.
    banding = LshBanding.tuned(likeness.threshold, likeness.recall)
    banded = map_batches(
        texts, partial(_extract_units, likeness=likeness, banding=banding), schema
    )
    first_occurrence = F.min(struct("doc_id", "start", "stop")).alias("place")
    nodes = stored(
        banded.groupBy("node").agg(first("buckets").alias("buckets"), first_occurrence)
    )
    collisions = find_bucket_collisions(nodes)
    representatives = nodes.join(collisions.select("node").distinct(), "node").select(
        "node", "place.*"
    )
    shingle_sets = stored(_shingle_sets(texts, representatives, likeness.shingle_words))
    clusters = cluster_by_similarity(
        collisions, shingle_sets, likeness.threshold, tile_size
    )
    paragraphs = paragraphs.join(clusters, "node", "left").withColumn(
        "node", coalesce("component", "node")
    )

    excerpts = stored(_find_duplicate_units(excerpts))
    duplicates = (
        stored(_find_duplicate_units(paragraphs.drop("component")))
        .unionByName(excerpts)
        .filter("later")
    )
    boundary_spans = _find_nearby_duplicates(
        texts,
        excerpts.join(_find_boundary_nodes(duplicates, likeness), "node"),
        likeness,
    )
    removals = (
        duplicates.select(boundary_spans.columns)
        .union(boundary_spans)
        .groupBy("doc_id")
    )
    removals = removals.agg(
        collect_list(struct("start", "stop")), sort_array(collect_set("first.doc_id"))
    )
    schema = (
        "doc_id long, spans array<struct<start: long, stop: long>>, kept_in array<long>"
    )
    removals = map_batches(
        removals.toDF("doc_id", "spans", "kept_in"), _merge_spans, schema
    )
    texts_with_spans = texts.join(
        materialize_without_broadcast(removals), "doc_id", "left"
    )
    texts_with_spans = texts_with_spans.withColumn(
        "kept_in", coalesce("kept_in", array())
    )
    schema = "doc_id long, text string, n_removed_words long, n_spans long, kept_in array<long>"
    return map_batches(texts_with_spans, _remove_spans, schema)


def _extract_units(
    batches: Batches, likeness: DuplicateCriteria, banding: LshBanding | None = None
) -> Batches:
    """Yield each text's paragraphs and excerpts, with word offsets ``start`` and ``stop`` and their hash as ``node``.

    If ``banding`` is given, yield only paragraphs and populate their ``buckets``.
    """
    for batch in slice_text_batches(batches):
        lines, doc_line_offsets = flatten_list_array(
            pc.split_pattern(batch["text"], "\n")
        )
        words, line_offsets = word_hashes(lines)
        doc_offsets = line_offsets[doc_line_offsets]
        line_sizes = np.diff(line_offsets)
        meets_min_words = line_sizes >= likeness.min_words
        doc_sizes = np.diff(doc_offsets)

        # A text not fully covered by its paragraphs or any window is also emitted as one exact-match-only paragraph.
        has_short_lines = (
            np.diff(sizes_to_offsets(line_sizes * ~meets_min_words)[doc_line_offsets])
            > 0
        )
        needs_doc_hash = has_short_lines & (doc_sizes < likeness.window_words)
        starts = doc_offsets[:-1][needs_doc_hash]
        sizes = doc_sizes[needs_doc_hash]
        positional_hashes = splitmix64_mix(
            words[concat_ranges(starts, sizes)]
            + concat_ranges(0, sizes).astype(np.uint64)
        )
        nodes = np.add.reduceat(positional_hashes, sizes_to_offsets(sizes)[:-1])
        yield _build_unit_batch(
            batch,
            doc_offsets,
            starts,
            starts + sizes,
            nodes,
            np.empty((len(nodes), 0), np.int64),
        )

        starts = line_offsets[:-1][meets_min_words]
        sizes = line_sizes[meets_min_words]
        shingles, shingle_offsets = shingle_hashes(
            words[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
            likeness.shingle_words,
        )
        nodes = np.add.reduceat(shingles, shingle_offsets[:-1])
        buckets = (
            banding.buckets(shingles, shingle_offsets)
            if banding
            else np.empty((len(nodes), 0), np.int64)
        )
        yield _build_unit_batch(
            batch, doc_offsets, starts, starts + sizes, nodes, buckets
        )

        if not banding:
            yield _build_unit_batch(
                batch, doc_offsets, *_extract_excerpts(words, doc_offsets, likeness)
            )


def _extract_excerpts(
    words: np.ndarray, doc_offsets: np.ndarray, likeness: DuplicateCriteria
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return excerpt starts, stops and hashes. Consecutive identical excerpts, as in repetitive text, are merged."""
    hashes, _ = shingle_hashes(words, doc_offsets[[0, -1]], likeness.excerpt_words)
    min_positions = sliding_argmin(
        (hashes >> 32).astype(np.uint32),
        likeness.window_words - likeness.excerpt_words + 1,
    )
    window_counts = np.maximum(np.diff(doc_offsets) - likeness.window_words + 1, 0)
    selected = min_positions[concat_ranges(doc_offsets[:-1], window_counts)]
    run_offsets = np.union1d(
        run_starts(hashes[selected]), sizes_to_offsets(window_counts)
    )
    starts = selected[run_offsets[:-1]]
    return (
        starts,
        selected[run_offsets[1:] - 1] + likeness.excerpt_words,
        hashes[starts],
    )


def _build_unit_batch(
    batch: pa.RecordBatch,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    nodes: np.ndarray,
    buckets: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a batch of units. Pass one possibly empty row of ``buckets`` per paragraph, or omit it for excerpts."""
    bucket_keys = np.empty((len(nodes), 0), np.int64) if buckets is None else buckets
    row_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    columns = {
        "doc_id": batch["doc_id"].take(row_indices),
        "start": starts - doc_offsets[row_indices],
        "stop": stops - doc_offsets[row_indices],
        "n_words": np.diff(doc_offsets)[row_indices],
        "node": nodes.view(np.int64),
        "paragraph": np.full(len(row_indices), buckets is not None),
        "buckets": to_list_array(
            bucket_keys.ravel(), np.arange(len(row_indices) + 1) * bucket_keys.shape[1]
        ),
    }
    return pa.record_batch(columns)


def _shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    """Re-read the given paragraphs and return each ``node`` with its distinct shingles as ``elements``."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words, doc_offsets = word_hashes(batch["text"])
            spans, starts, stops = _flatten_spans(batch, doc_offsets)
            sizes = stops - starts
            shingles, shingle_offsets = shingle_hashes(
                words[concat_ranges(starts, sizes)],
                sizes_to_offsets(sizes),
                shingle_words,
            )
            yield pa.record_batch(
                {
                    "node": spans.field("node"),
                    "elements": to_list_array(shingles.view(np.int64), shingle_offsets),
                }
            )

    spans_by_doc = paragraphs.groupBy("doc_id").agg(
        collect_list(struct("node", "start", "stop")).alias("spans")
    )
    node_shingles = map_batches(
        texts.join(materialize_without_broadcast(spans_by_doc), "doc_id"),
        compute_shingles,
        "node long, elements array<long>",
    )
    return node_shingles.withColumn("elements", array_distinct("elements"))


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return units that share a node, with the ``first`` occurrence and a ``later`` flag on subsequent ones."""
    duplicate_nodes = stored(
        units.groupBy("node").count().filter("count > 1").select("node")
    )
    occurrences = stored(units.join(duplicate_nodes, "node"))
    first_occurrences = stored(
        occurrences.groupBy("node").agg(F.min(struct("doc_id", "start")).alias("first"))
    )
    return occurrences.join(first_occurrences, "node").withColumn(
        "later", expr("struct(doc_id, start) != first")
    )


def _find_boundary_nodes(
    duplicates: DataFrame, likeness: DuplicateCriteria
) -> DataFrame:
    """Return the nodes of excerpts that have a word within ``reach`` not covered by any duplicate span."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_merged_bounds = (
        duplicates.withColumn(
            "opens",
            when(coalesce(prev_max_stop < col("start"), lit(True)), col("start")),
        )
        .withColumn("low", F.max("opens").over(doc_window))
        .withColumn("high", F.max("stop").over(Window.partitionBy("doc_id", "low")))
    )
    near_boundary = f"greatest(start - {likeness.reach}, 0) < low OR least(stop + {likeness.reach}, n_words) > high"
    return stored(
        with_merged_bounds.filter("NOT paragraph")
        .filter(near_boundary)
        .select("node")
        .distinct()
    )


def _find_nearby_duplicates(
    texts: DataFrame, excerpts: DataFrame, likeness: DuplicateCriteria
) -> DataFrame:
    """Return long shingles within ``reach`` of a ``later`` excerpt that also occur earlier near any given excerpt."""
    excerpt_spans = stored(
        excerpts.select("doc_id", struct("start", "stop", "later").alias("span"))
    )
    texts_with_spans = texts.join(
        materialize_without_broadcast(
            excerpt_spans.groupBy("doc_id").agg(collect_list("span").alias("spans"))
        ),
        "doc_id",
    )
    schema = "doc_id long, start long, node long, removable boolean"
    shingles = stored(
        map_batches(
            texts_with_spans,
            partial(_extract_nearby_shingles, likeness=likeness),
            schema,
        )
    )
    no_overlap = (
        f"first.doc_id != doc_id OR first.start + {likeness.excerpt_words} <= start"
    )
    duplicates = _find_duplicate_units(shingles).filter("removable").filter(no_overlap)
    return duplicates.selectExpr(
        "doc_id", "start", f"start + {likeness.excerpt_words} AS stop", "first"
    )


def _extract_nearby_shingles(batches: Batches, likeness: DuplicateCriteria) -> Batches:
    for batch in slice_text_batches(batches):
        words, doc_offsets = word_hashes(batch["text"])
        spans, starts, stops = _flatten_spans(batch, doc_offsets)
        row_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        starts = np.maximum(starts - likeness.reach, doc_offsets[row_indices])
        counts = (
            np.minimum(stops + likeness.reach, doc_offsets[row_indices + 1])
            - starts
            - likeness.excerpt_words
            + 1
        )
        is_duplicate = spans.field("later").to_numpy(zero_copy_only=False)
        positions = np.unique(concat_ranges(starts, counts))
        row_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": positions - doc_offsets[row_indices],
            "node": shingle_hashes(words, doc_offsets[[0, -1]], likeness.excerpt_words)[
                0
            ][positions].view(np.int64),
            "removable": np.isin(
                positions, concat_ranges(starts[is_duplicate], counts[is_duplicate])
            ),
        }
        yield pa.record_batch(columns)


def _flatten_spans(
    batch: pa.RecordBatch, doc_offsets: np.ndarray
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the batch's flattened ``spans``, with their starts and stops as batch-level word offsets."""
    spans, span_offsets = flatten_list_array(batch["spans"])
    base_offsets = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    return (
        spans,
        spans.field("start").to_numpy() + base_offsets,
        spans.field("stop").to_numpy() + base_offsets,
    )


def _merge_spans(batches: Batches) -> Batches:
    """Merge each document's overlapping or adjacent ``spans``. Passage boundaries arrive as one span per word."""
    for batch in batches:
        spans, span_offsets = flatten_list_array(batch["spans"])
        base_offsets = np.repeat(
            np.arange(batch.num_rows) << _WORD_BITS, np.diff(span_offsets)
        )
        starts, stops = (
            np.sort(spans.field(name).to_numpy() + base_offsets)
            for name in ("start", "stop")
        )
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        merged = pc.make_struct(
            (starts - base_offsets)[is_gap[:-1]],
            (stops - base_offsets)[is_gap[1:]],
            field_names=["start", "stop"],
        )
        spans = to_list_array(merged, sizes_to_offsets(is_gap[:-1])[span_offsets])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": spans, "kept_in": batch["kept_in"]}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        data, byte_offsets = get_string_buffers(batch["text"])
        word_starts, word_stops = word_spans(data, byte_offsets)
        doc_offsets = np.searchsorted(word_starts, byte_offsets)
        _, starts, stops = _flatten_spans(batch, doc_offsets)
        is_removed = np.zeros(len(word_starts), bool)
        is_removed[concat_ranges(starts, stops - starts)] = True
        run_offsets = np.union1d(run_starts(is_removed), doc_offsets)
        starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
        stops = run_offsets[1:][is_removed[run_offsets[:-1]]]

        texts = batch["text"].cast(pa.binary()).to_pylist()
        span_offsets = np.searchsorted(starts, doc_offsets)
        for row in np.flatnonzero(np.diff(span_offsets)):
            row_slice = slice(span_offsets[row], span_offsets[row + 1])
            spans = (
                np.column_stack(
                    [word_starts[starts[row_slice]], word_stops[stops[row_slice] - 1]]
                )
                - byte_offsets[row]
            )
            texts[row] = _remove_word_spans(texts[row], spans.tolist())
        columns = {
            "n_removed_words": np.diff(sizes_to_offsets(is_removed)[doc_offsets]),
            "n_spans": np.diff(span_offsets),
        }
        text = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                **columns,
                "kept_in": batch["kept_in"],
            }
        )


def _remove_word_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove word spans and their attached punctuation from a text, without leaving empty lines or joining lines."""
    chunks, cursor = [], 0
    for start, stop in spans:
        prefix = text[cursor:start].rstrip(_PUNCTUATION)
        at_line_start = prefix.endswith(b"\n") or not (prefix or chunks)
        cursor = (
            (_REST_OF_LINE if at_line_start else _REST_OF_WORD).match(text, stop).end()
        )
        needs_newline = (
            not at_line_start
            and b"\n" in text[start:stop]
            and text[cursor : cursor + 1] not in b"\n"
        )
        chunks.append(prefix + b"\n" * needs_newline)
    remainder = b"".join([*chunks, text[cursor:]])
    return remainder if cursor < len(text) else remainder.rstrip()
