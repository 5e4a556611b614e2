"""NumPy and Arrow helpers for use inside executor tasks.

Ragged arrays are stored as flat values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of unsigned 32-bit values."""
    packed_mins = values.astype(np.int64) << 31 | np.arange(len(values))
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        covered = covered + step
    return packed_mins & 0x7FFFFFFF


def flatten_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return list_array.flatten(), sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array that contains no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        starts = run_starts(get_string_buffers(batch["text"])[1][:-1] // max_bytes)
        for start, num_rows in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield batch.slice(start, num_rows)


def spanning_forest_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges ``(a, b)`` to at most one edge per node, preserving the connected components."""
    node_ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch({"a": node_ids[non_roots], "b": node_ids[root[non_roots]]})
