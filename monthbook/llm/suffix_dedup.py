"""Exact substring deduplication across documents using a distributed suffix sort.

Sampled splitters range-partition the suffixes by prefix into buckets of similar size. One task sorts each bucket with
multikey quicksort, which makes duplicates adjacent. A passage that is too frequent for one bucket is split across
several, and its occurrences are then compared across bucket boundaries.

See :mod:`monthbook.llm.suffixes` for why sorting a small fraction of the suffixes still gives an exact result.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from monthbook.llm.arrays import (
    to_list_array,
    flatten_list_array,
    splitmix64_mix,
    concat_ranges,
    run_starts,
    slice_text_batches,
    get_string_buffers,
)
from monthbook.llm.corpus import Batches, map_batches, stored, prepare_texts
from monthbook.llm.suffixes import (
    WindowLengths,
    Suffixes,
    anchored_suffixes,
    find_duplicate_windows,
)
from monthbook.operators.joins import with_group_aggregates

# Splitters are broadcast at about 100 bytes each, so cap the bucket count and grow the buckets beyond this limit.
MAX_BUCKETS = 1 << 20

_SAMPLES_PER_BUCKET = 64
_LONG_BYTES = 1 << 16
_SLICE_BYTES = 8 << 20
_SUFFIX_BATCH_SIZE = 1 << 14
_MATCH_SCHEMA = "doc_id long, start long, stop long, window binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    prefix_bytes: int = 16,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``; ``n_bytes``, the UTF-8 text length; ``removed``, the maximal ``[start, stop)`` spans; and
    ``kept``, the remaining bytes, which may contain partial characters. Each bucket covers ``bucket_bytes`` of text and
    needs about 30 times that in memory. A larger ``prefix_bytes`` yields more suffixes but fewer skewed prefixes.

    Matches are found in the original input and never span documents. Repeats within a single document are kept. Among
    identical texts, the one with the smallest id is kept. Nothing is removed from null, empty or short texts, and long
    texts are not truncated. See :mod:`monthbook.llm` for null ids, duplicate ids, extra columns and empty tables.
    """
    lengths = WindowLengths(min_bytes, min(prefix_bytes, min_bytes // 4 * 4))
    texts = prepare_texts(docs)
    splitters = _sample_splitters(texts, lengths, bucket_bytes)
    shared_kwargs = {
        "lengths": lengths,
        "splitters": docs.sparkSession.sparkContext.broadcast(splitters),
    }
    blocks = map_batches(
        texts,
        partial(_partition_suffixes, **shared_kwargs),
        "bucket int, places binary, covered binary",
    )
    buckets = blocks.repartitionById(len(splitters) + 1, "bucket")
    matches = stored(
        map_batches(
            buckets, partial(_find_bucket_duplicates, **shared_kwargs), _MATCH_SCHEMA
        )
    )

    boundary_windows = with_group_aggregates(
        matches.filter("window IS NOT NULL"), ["window"], F.min("doc_id").alias("first")
    )
    duplicates = matches.filter("window IS NULL").unionByName(
        boundary_windows.filter("doc_id > first").drop("first")
    )
    spans = duplicates.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return map_batches(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def _sample_splitters(
    texts: DataFrame, lengths: WindowLengths, bucket_bytes: int
) -> np.ndarray:
    """Return sorted bucket lower bounds. Each is truncated to its prefix unless the previous splitter shares it."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    bucket_bytes = max(bucket_bytes, math.ceil(total_bytes / MAX_BUCKETS))
    suffixes_per_bucket = 2 * bucket_bytes / (lengths.reach + 2)
    # Sample documents, then their suffixes, at the same rate. Long documents are too rare to sample, so include all.
    sampling_factor = max(
        1, round(math.sqrt(suffixes_per_bucket / _SAMPLES_PER_BUCKET))
    )
    step = max(1, round(suffixes_per_bucket / sampling_factor**2))
    is_long = octet_length("text") > _LONG_BYTES
    sampled_docs = texts.filter(is_long | (xxhash64("doc_id") % sampling_factor == 0))

    def sample_keys(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            suffixes = _extract_suffixes(batch, lengths)
            doc_ids = suffixes.places["doc_id"]
            positions = suffixes.places["position"]
            suffix_factors = np.where(
                np.isin(doc_ids, batch["doc_id"].filter(batch["is_long"])),
                sampling_factor**2,
                sampling_factor,
            )
            hashes = splitmix64_mix(
                splitmix64_mix(doc_ids.astype(np.uint64)) + positions.astype(np.uint64)
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "key": _to_binary_array(
                        suffixes[hashes % suffix_factors == 0].unique_keys()
                    )
                }
            )

    keys = map_batches(
        sampled_docs.withColumn("is_long", is_long), sample_keys, "key binary"
    )
    numbered_keys = (
        stored(keys).orderBy("key").withColumn("number", monotonically_increasing_id())
    )
    splitter_keys = sorted(
        bytes(row.key)
        for row in numbered_keys.filter(col("number") % step == step - 1).collect()
    )
    prefixes = [key[: lengths.lead] for key in splitter_keys]
    return np.array(
        [
            key if prefix == prev_prefix else prefix
            for key, prefix, prev_prefix in zip(
                splitter_keys, prefixes, [None, *prefixes]
            )
        ],
        "S",
    )


def _extract_suffixes(batch: pa.RecordBatch, lengths: WindowLengths) -> Suffixes:
    return anchored_suffixes(
        batch["doc_id"].to_numpy(), *get_string_buffers(batch["text"]), lengths
    )


def _partition_suffixes(
    batches: Batches, lengths: WindowLengths, splitters: Broadcast
) -> Batches:
    """Assign the suffixes of each text slice to buckets and serialise them into per-bucket blocks."""
    splitter_prefixes = splitters.value.astype(f"S{lengths.lead}")
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        suffixes = _extract_suffixes(batch, lengths)
        if not len(suffixes):
            continue
        prefixes = _extract_byte_windows(suffixes.data, suffixes.anchors, lengths.lead)
        buckets = np.searchsorted(splitter_prefixes, prefixes, "right")
        tied_rows = (
            np.flatnonzero(splitter_prefixes[buckets - 1] == prefixes)
            if len(splitter_prefixes)
            else []
        )
        for start in range(0, len(tied_rows), _SUFFIX_BATCH_SIZE):
            rows = tied_rows[start : start + _SUFFIX_BATCH_SIZE]
            buckets[rows] = np.searchsorted(
                splitters.value, suffixes[rows].unique_keys(), "right"
            )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(len(splitter_prefixes))), kind="stable"
        )
        starts = np.union1d(
            run_starts(buckets[order]), np.arange(0, len(order), _SUFFIX_BATCH_SIZE)
        )
        locations, payloads = zip(
            *(suffixes[rows].pack() for rows in np.split(order, starts[1:]))
        )
        yield pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int32),
                "places": locations,
                "covered": payloads,
            }
        )


def _find_bucket_duplicates(
    batches: Batches, lengths: WindowLengths, splitters: Broadcast
) -> Batches:
    """Yield the duplicate spans within a bucket, then the windows of any prefix shared with an adjacent bucket."""
    blocks = [row for batch in batches for row in batch.to_pylist()]
    if not blocks:
        return
    bucket = blocks[0]["bucket"]
    spans, remaining = find_duplicate_windows(
        Suffixes.unpack(lengths, [(row["places"], row["covered"]) for row in blocks])
    )
    doc_ids, starts, stops = np.hstack(spans)
    yield _build_match_batch(
        doc_ids, starts, stops, pa.nulls(len(doc_ids), pa.binary())
    )

    bucket_bounds = splitters.value[max(bucket - 1, 0) : bucket + 1]
    boundary_prefixes = bucket_bounds[
        np.strings.str_len(bucket_bounds) > lengths.lead
    ].astype(f"S{lengths.lead}")
    boundary_suffixes = remaining[
        np.isin(
            _extract_byte_windows(remaining.data, remaining.anchors, lengths.lead),
            boundary_prefixes,
        )
    ]
    for start in range(0, len(boundary_suffixes), _SUFFIX_BATCH_SIZE):
        chunk = boundary_suffixes[start : start + _SUFFIX_BATCH_SIZE]
        window_counts = (
            chunk.places["before"] + chunk.places["after"] - lengths.window + 1
        )
        shifts = concat_ranges(-chunk.places["before"], window_counts)
        exploded = chunk[np.repeat(np.arange(len(chunk)), window_counts)]
        starts = exploded.places["position"] + shifts
        windows = _extract_byte_windows(
            remaining.data, exploded.anchors + shifts, lengths.window
        )
        yield _build_match_batch(
            exploded.places["doc_id"],
            starts,
            starts + lengths.window,
            _to_binary_array(windows),
        )


def _remove_spans(batches: Batches) -> Batches:
    """Merge overlapping spans and remove them from each text."""
    for batch in slice_text_batches(batches):
        data, offsets = get_string_buffers(batch["text"])
        spans, span_offsets = flatten_list_array(batch["spans"])
        shifts = np.repeat(offsets[:-1], np.diff(span_offsets))
        coverage_deltas = np.zeros(len(data) + 1, np.int32)
        np.add.at(
            coverage_deltas, spans.field("start").to_numpy() + shifts, np.int32(1)
        )
        np.add.at(
            coverage_deltas, spans.field("stop").to_numpy() + shifts, np.int32(-1)
        )
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

        run_offsets = np.union1d(run_starts(is_removed), offsets)
        removed_runs = np.flatnonzero(is_removed[run_offsets[:-1]])
        starts = run_offsets[removed_runs]
        stops = run_offsets[removed_runs + 1]
        doc_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        deduped_texts = [
            data[start:stop][~is_removed[start:stop]].tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        columns = {
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(removed, np.searchsorted(starts, offsets)),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **columns, "kept": deduped_texts}
        )


def _build_match_batch(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, windows: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "stop": stops, "window": windows}
    )


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    return sliding_window_view(data, size)[starts].view(f"S{size}").ravel()


def _to_binary_array(strings: np.ndarray) -> pa.Array:
    """Convert fixed-width NumPy byte strings to an Arrow binary array, preserving trailing zero bytes."""
    fixed_width = pa.Array.from_buffers(
        pa.binary(strings.itemsize),
        len(strings),
        [None, pa.py_buffer(strings.tobytes())],
    )
    return fixed_width.cast(pa.binary())
