from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from monthbook.llm import queries, tokens
from monthbook.llm.packing import pack, build_sequences
from tests.llm.texts import index_by_id, generate_text, sample
from tests.support import get_physical_plan

TOKENIZER_FILE = queries.tokenizer_file()
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = tokens.TextEncoder(Path(TOKENIZER_FILE).read_text())
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    " ",
    "\x1c",
    "a",
    "The",
    "é",
    "😀",
    "1",
    ".",
    ",",
    "'s",
    "<|endoftext|>",
]


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(encoded: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert unpack_token_ids(ENCODER.encode(pa.array(texts), 0)) == [
        reference_token_ids(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    for seed in range(3):
        assert unpack_token_ids(
            ENCODER.encode(pa.array([generate_text(seed, 99)]), 0)
        ) == [reference_token_ids(generate_text(seed, 99))]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = Path(TOKENIZER_FILE).with_name("word_bpe_49k.json")
    text = "Two  Words.\nMore"
    encoded = tokens.TextEncoder(tokenizer_path.read_text()).encode(pa.array([text]), 0)
    assert unpack_token_ids(encoded) == [
        reference_token_ids(text, Tokenizer.from_file(str(tokenizer_path)))
    ]


def test_documents_round_trip_through_packed_sequences(docs):
    texts = {doc_id: generate_text(doc_id, 7 * doc_id) for doc_id in range(20)}
    texts |= {-1: None, -2: texts[3], -3: generate_text(0, 9000)}
    pieces_df = pack(docs(texts), TOKENIZER_FILE, length=100)
    rows = index_by_id(build_sequences(pieces_df, length=100, pad_id=7), "sequence_id")
    rebuilt = {doc_id: [] for doc_id in texts}
    for sequence_id in range(len(rows)):
        for piece in rows[sequence_id].boundaries:
            assert piece.start == len(rebuilt[piece.doc_id])
            rebuilt[piece.doc_id] += rows[sequence_id].input_ids[
                piece.offset : piece.offset + piece.length
            ]
    assert rebuilt == {
        doc_id: reference_token_ids(text) for doc_id, text in texts.items()
    }
    assert len(rows) == -(-sum(map(len, rebuilt.values())) // 100)
    assert "SortMergeJoin" not in get_physical_plan(pieces_df)


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, []), (3, [[0, 0, 0, 7, 7, 7]]), (10, [[0] * 6, [0] * 4])],
)
def test_pads_only_last_sequence_unless_its_length_is_power_of_two(
    docs, count, expected
):
    packed_df = build_sequences(
        pack(docs(dict.fromkeys(range(count), "")), TOKENIZER_FILE, length=6),
        length=6,
        pad_id=7,
    )
    assert [
        row.input_ids for row in packed_df.orderBy("sequence_id").collect()
    ] == expected


def test_packed_pieces_match_reference_tokens_on_sample_data(spark, sample_dir):
    token_ids_by_doc = {
        doc_id: reference_token_ids(text)
        for doc_id, text in sample("documents", "doc_id", "text").items()
    }
    position = 0
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 1024
        ) and piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
    assert position == sum(map(len, token_ids_by_doc.values()))
