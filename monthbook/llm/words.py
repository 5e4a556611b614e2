"""Vectorized tokenization and 64-bit hashing of words and word shingles for a batch of texts.

A word is a lowercased run of letters and digits, or a single ideograph. Differences in case, punctuation and
whitespace are therefore ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthbook.llm.arrays import (
    sizes_to_offsets,
    splitmix64_mix,
    concat_ranges,
    get_string_buffers,
)

_SEPARATOR, _LETTER, _PERHAPS_PUNCTUATION, _IDEOGRAPH = range(4)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_byte(byte: int) -> int:
    """Return the character class implied by a single UTF-8 byte."""
    if byte in (0xC2, 0xE2, 0xE3):
        return _PERHAPS_PUNCTUATION
    if 0xE4 <= byte <= 0xE9:
        return _IDEOGRAPH
    return _LETTER if byte >= 0x80 or chr(byte).isalnum() else _SEPARATOR


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of every word in a buffer of concatenated texts."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    in_word = byte_classes != _SEPARATOR
    # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F cover common non-ASCII whitespace and punctuation.
    candidates = np.flatnonzero(byte_classes == _PERHAPS_PUNCTUATION)
    in_word[
        concat_ranges(
            candidates,
            np.where(data[candidates] == 0xC2, 2, 3 * (data[candidates + 1] == 0x80)),
        )
    ] = False

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (in_word[1:] != in_word[:-1]) | (byte_classes[1:] == _IDEOGRAPH)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, and each text's offsets into them."""
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    starts, stops = word_spans(data, offsets)
    return _hash_spans(data, starts, stops - starts), np.searchsorted(starts, offsets)


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``shingle_size``-word shingles within each text, and each text's offsets into them."""
    hashes = np.zeros(max(len(words) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(hashes)]
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 0)
    return splitmix64_mix(
        hashes[concat_ranges(offsets[:-1], counts)]
    ), sizes_to_offsets(counts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in the first chunk."""
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = splitmix64_mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(1, counts)
    tail = (
        chunks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64_mix(splitmix64_mix(tail) + offsets.astype(np.uint64)),
        sizes_to_offsets(counts)[:-1],
    )
    return hashes
