"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from monthbook.llm.arrays import flatten_list_array, get_string_buffers

ID_BYTES = 4
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 10_000


class TextEncoder:
    """A tokenizer wrapper that caches token ids per word and produces the same ids as encoding the full text.

    A byte-level tokenizer never merges across word boundaries, and most words in a corpus are cache hits. With any
    other tokenizer, or when a text contains a special token, the text is encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._by_words = is_byte_level and self._tokenizer.normalizer is None
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Return each text's token ids followed by ``eos_id``, packed as little-endian uint32 values."""
        data, offsets = get_string_buffers(texts)
        split_offsets = np.flatnonzero(self._cuts(texts, data, offsets))
        words = _from_buffers(
            pa.large_string(), split_offsets, data
        ).dictionary_encode()
        ids, word_offsets = flatten_list_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_offsets = word_offsets[np.searchsorted(split_offsets, offsets)]
        ids = np.insert(ids.to_numpy(), text_offsets[1:], eos_id).astype(
            "<u4", copy=False
        )
        text_offsets += np.arange(len(offsets))
        return _from_buffers(pa.large_binary(), ID_BYTES * text_offsets, ids).cast(
            pa.binary()
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets that are guaranteed to be token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_space = (data == ord(" ")) | (data == ord("\n"))
            is_visible = (data > ord(" ")) & (data <= ord("~"))
            is_lowercase = (data >= ord("a")) & (data <= ord("z"))
            is_punctuation = (data == ord(".")) | (data == ord(","))
            is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
                is_lowercase[:-1] & is_punctuation[1:]
            )
            is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
            # Lookahead from a text's last byte reads into the next text, so it must not trigger a split.
            is_boundary[offsets[1:] - 1] = False
            for token in self._special:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the batch's words (the smaller side) and probe it with the cached words.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_ids = [
            self._ask(uncached_words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return one encoder per Python worker so that its tasks share the word cache."""
    return TextEncoder(definition)


def _from_buffers(kind: pa.DataType, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
