from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthbook.llm import queries
from monthbook.llm.suffix_dedup import remove_repeated_bytes
from monthbook.llm.suffixes import multikey_quicksort
from tests.llm.texts import index_by_id, generate_text, sample
from tests.support import values


def brute_force(texts: dict, window_size: int) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and remaining bytes after dropping windows seen in earlier documents."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining
    return results


def outcome(df) -> dict[int, tuple[list, bytes]]:
    return {
        doc_id: (list(map(tuple, row.removed)), row.kept)
        for doc_id, row in index_by_id(df).items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 256, 2**63, 2**64 - 1])] * 3), max_size=60
    )
)
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, ">u8").reshape(-1, 3).view(np.uint8))
    assert sorted(order) == list(range(len(rows))) and [
        rows[i] for i in order
    ] == sorted(rows)


@pytest.mark.parametrize(
    ("letters", "size", "lead", "bucket_bytes"),
    [
        ("ab", 14, 4, 300),
        ("a\0", 12, 12, 1000),
        ("aé\0", 9, 8, 10**6),
        ("aaaaaaaaab", 50, 16, 600),
    ],
)
def test_small_alphabet_dedup_matches_brute_force(
    docs, letters, size, lead, bucket_bytes
):
    rng = random.Random(size)
    texts = {
        i: "".join(rng.choices(letters, k=rng.randint(0, 200))) for i in range(-30, 40)
    }
    assert outcome(
        remove_repeated_bytes(docs(texts), size, lead, bucket_bytes)
    ) == brute_force(texts, size)


def test_deduplicates_passage_across_bucket_boundaries(docs):
    passage = generate_text(0, 30)
    texts = {
        i: f"{generate_text(i, 2)} {passage[i % 9 :]} {generate_text(-i, 2)}"
        for i in range(1, 300)
    }
    assert outcome(
        remove_repeated_bytes(docs(texts), bucket_bytes=2000)
    ) == brute_force(texts, 50)


def test_edge_cases_match_brute_force(docs):
    long_text = generate_text(1, 60_000)
    window = "0123456789" * 5
    texts = {
        1: None,
        2: "",
        3: long_text,
        4: long_text,
        5: f"new {long_text[-99:]}",
        6: "x" * 40_000,
        7: "x" * 50,
        8: "x" * 49,
    }
    texts |= {9: window[:25], 10: window[25:], 11: window, 12: window}
    assert outcome(remove_repeated_bytes(docs(texts))) == brute_force(texts, 50)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short"}])
def test_handles_empty_input_and_texts_shorter_than_window(docs, texts):
    assert outcome(remove_repeated_bytes(docs(texts))) == brute_force(texts, 50)


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    texts = sample("documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force(texts, 50).items()
    ]
    assert sorted(values(queries.repeated_bytes(spark, sample_dir))) == expected
