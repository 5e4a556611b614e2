"""Task-local suffix operations: selection, serialisation for the shuffle, sorting and comparison.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its minimizer position:
the offset whose next ``lead`` bytes, the *prefix*, have the smallest hash. The anchor depends only on the window's
content, so identical windows have identical anchors and only suffixes that start at an anchor need sorting. Each
suffix stores the surrounding bytes that its windows cover, which makes the comparison exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from monthbook.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    sliding_argmin,
)

# ``position`` is a suffix's byte offset in its document; ``before`` and ``after`` count the context bytes around it.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("before", "<i2"), ("after", "<i2")]
)

_SCAN_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WindowLengths:
    """The window length and the prefix length (``lead``), in bytes."""

    window: int
    lead: int

    def __post_init__(self):
        if self.lead % 4 or not 4 <= self.lead <= self.window <= 4096:
            raise ValueError(
                "a lead is a multiple of 4 bytes within a window, which has at most 4096 bytes"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.window - self.lead


@dataclass(frozen=True)
class Suffixes:
    """Suffixes that start at ``data[anchors]``, with their source locations in ``places``."""

    lengths: WindowLengths
    data: np.ndarray
    anchors: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.anchors)

    def __getitem__(self, rows: np.ndarray | slice) -> Suffixes:
        return replace(self, anchors=self.anchors[rows], places=self.places[rows])

    def keys(self) -> np.ndarray:
        """Build sort keys padded to 8-byte words: suffix bytes, reversed left context and both context lengths."""
        window = self.lengths.window
        reach = self.lengths.reach
        context = sliding_window_view(
            np.pad(self.data, (reach, window)), reach + window
        )[self.anchors]
        keys = np.zeros((len(self), (window + reach + 4 + 7) // 8 * 8), np.uint8)
        before = self.places["before"][:, None]
        after = self.places["after"][:, None]
        np.multiply(
            context[:, reach:],
            np.arange(window, dtype=np.int16) < after,
            out=keys[:, :window],
        )
        reversed_left = context[:, :reach][:, ::-1]
        np.multiply(
            reversed_left,
            np.arange(reach, dtype=np.int16) < before,
            out=keys[:, window : window + reach],
        )
        keys[:, -4:] = np.hstack([before, after]).view(np.uint8)
        return keys

    def unique_keys(self) -> np.ndarray:
        """Return byte-string keys with document id and position as tiebreakers, so a splitter can separate any two."""
        locations = (
            np.column_stack([self.places["doc_id"], self.places["position"]])
            .astype(">i8")
            .view(np.uint8)
        )
        rows = np.hstack([self.keys(), locations])
        return rows.view(f"S{rows.shape[1]}").ravel()

    def pack(self) -> tuple[bytes, bytes]:
        """Compress the locations and context bytes. Locations are split into byte planes for better compression."""
        before = self.places["before"]
        after = self.places["after"]
        byte_planes = (
            np.ascontiguousarray(self.places)
            .view(np.uint8)
            .reshape(-1, LOCATION_DTYPE.itemsize)
            .T
        )
        payload = self.data[concat_ranges(self.anchors - before, before + after)]
        return zstandard.compress(byte_planes.tobytes(), 1), zstandard.compress(
            payload.tobytes(), 1
        )

    @classmethod
    def unpack(
        cls, lengths: WindowLengths, blocks: Sequence[tuple[bytes, bytes]]
    ) -> Suffixes:
        byte_planes = [
            _decompress(locations).reshape(LOCATION_DTYPE.itemsize, -1)
            for locations, _ in blocks
        ]
        locations = (
            np.ascontiguousarray(np.hstack(byte_planes).T).view(LOCATION_DTYPE).ravel()
        )
        anchors = (
            sizes_to_offsets(locations["before"] + locations["after"])[:-1]
            + locations["before"]
        )
        return cls(
            lengths,
            np.concatenate([_decompress(payload) for _, payload in blocks]),
            anchors,
            locations,
        )


def anchored_suffixes(
    doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, lengths: WindowLengths
) -> Suffixes:
    """Return the suffixes that start at the anchors of all windows. Each window maps to exactly one suffix."""
    window = lengths.window
    is_valid_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    anchor_runs = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _SCAN_BYTES):
        anchors = _find_anchors(data[start : start + _SCAN_BYTES + window - 1], lengths)
        anchors[~is_valid_start[start : start + len(anchors)]] = -1
        run_offsets = run_starts(anchors)
        runs = np.stack(
            [
                anchors[run_offsets],
                run_offsets,
                np.append(run_offsets[1:], len(anchors)) - 1,
            ]
        )
        anchor_runs.append(start + runs[:, runs[0] >= 0])
    anchors, first_windows, last_windows = np.hstack(anchor_runs)
    doc_indices = np.searchsorted(offsets, anchors, "right") - 1
    locations = np.empty(len(anchors), LOCATION_DTYPE)
    locations["doc_id"], locations["position"] = (
        doc_ids[doc_indices],
        anchors - offsets[doc_indices],
    )
    locations["before"], locations["after"] = (
        anchors - first_windows,
        last_windows + window - anchors,
    )
    return Suffixes(lengths, data, anchors, locations)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of bytes, using Bentley and Sedgewick's three-way quicksort on 8-byte words.

    Each partition is split on one word into rows below, equal to and above a pivot, and only the equal rows advance to
    the next word. The splits are vectorised across all unsorted partitions.
    """
    words = keys.view(">u8")
    order = np.empty(len(keys), np.int64)
    rows = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        done = (sizes < 2) | (depths == words.shape[1])
        is_sorted = np.repeat(done, sizes)
        order[concat_ranges(starts[done], sizes[done])] = rows[is_sorted]
        rows = rows[~is_sorted]
        starts = starts[~done]
        sizes = sizes[~done]
        depths = depths[~done]
        if not len(rows):
            return order
        offsets = sizes_to_offsets(sizes)[:-1]
        values = (
            words.ravel()
            .take(rows * words.shape[1] + np.repeat(depths, sizes))
            .astype(np.uint64)
        )
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        below, above = values < pivots, values > pivots
        n_below = np.add.reduceat(below, offsets)
        n_above = np.add.reduceat(above, offsets)
        rows = np.concatenate(
            [rows.compress(below), rows.compress(below == above), rows.compress(above)]
        )
        starts = np.concatenate([starts, starts + n_below, starts + sizes - n_above])
        sizes = np.concatenate([n_below, sizes - n_below - n_above, n_above])
        depths = np.concatenate([depths, depths + 1, depths])


def find_duplicate_windows(suffixes: Suffixes) -> tuple[list[np.ndarray], Suffixes]:
    """Find the windows that also occur in a document with a smaller id.

    Returns span arrays whose three rows are document id, start and stop, and the suffixes that are not full duplicates.
    """
    keys = suffixes.keys()
    order = multikey_quicksort(keys)
    suffixes, keys = suffixes[order], keys[order]
    is_duplicate = _is_after_first_document(
        suffixes.places["doc_id"],
        np.flatnonzero(_compute_lcp_lengths(keys) < keys.shape[1]),
    )
    duplicates = suffixes.places[is_duplicate]
    spans = np.stack(
        [
            duplicates["doc_id"],
            duplicates["position"] - duplicates["before"],
            duplicates["position"] + duplicates["after"],
        ]
    )

    suffixes = suffixes[~is_duplicate]
    keys = keys[~is_duplicate]
    same_prefix = (
        _compute_lcp_lengths(keys[:, : suffixes.lengths.lead]) == suffixes.lengths.lead
    )
    is_candidate = same_prefix | np.roll(same_prefix, -1)
    return [
        spans,
        *_find_partial_duplicates(
            keys[is_candidate], suffixes.places[is_candidate], suffixes.lengths
        ),
    ], suffixes


def _find_partial_duplicates(
    keys: np.ndarray, locations: np.ndarray, lengths: WindowLengths
) -> Iterator[np.ndarray]:
    """Compare sorted suffixes window by window and yield the duplicate spans.

    Two suffixes share the window starting ``shift`` bytes before their anchors if they match on ``shift`` bytes to the
    left and the remaining bytes to the right. Suffixes that match on one side are adjacent when sorted by that side.
    """
    right_lcp = _compute_lcp_lengths(keys[:, : lengths.window])
    left_keys = np.pad(
        keys[:, lengths.window : lengths.window + lengths.reach],
        ((0, 0), (0, 8 - lengths.reach % 8)),
    )
    left_order = multikey_quicksort(left_keys)
    left_lcp = _compute_lcp_lengths(left_keys[left_order])
    left_rank = np.argsort(left_order)
    for shift in range(lengths.reach + 1):
        rows = np.flatnonzero(
            (locations["before"] >= shift)
            & (locations["after"] >= lengths.window - shift)
        )
        right_groups = np.cumsum(right_lcp < lengths.window - shift)
        left_groups = np.cumsum(left_lcp < shift)
        groups = right_groups[rows] << 32 | left_groups[left_rank[rows]]
        order = np.argsort(groups, kind="stable")
        rows = rows[order]
        duplicates = locations[
            rows[
                _is_after_first_document(
                    locations["doc_id"][rows], run_starts(groups[order])
                )
            ]
        ]
        yield np.stack(
            [
                duplicates["doc_id"],
                duplicates["position"] - shift,
                duplicates["position"] - shift + lengths.window,
            ]
        )


def _find_anchors(data: np.ndarray, lengths: WindowLengths) -> np.ndarray:
    """Return each window's minimizer position: the leftmost one whose prefix has the smallest hash."""
    words = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
    hashes = np.full(len(data) - lengths.lead + 1, _HASH_MULTIPLIER)
    for offset in range(0, lengths.lead, 4):
        hashes = (
            hashes ^ (hashes >> 15) ^ words[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    return sliding_argmin(hashes, lengths.reach + 1)


def _compute_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and its predecessor, or -1 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    lcp_lengths = mismatches.argmax(axis=1)
    lcp_lengths[:1] = -1
    return lcp_lengths


def _is_after_first_document(
    doc_ids: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    sizes = np.diff(group_starts, append=len(doc_ids))
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), sizes)


def _decompress(block: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(block), np.uint8)
