from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from monthbook.llm import queries
from monthbook.llm.gray_index import find_hamming_edges, with_gray_rank
from monthbook.llm.simhash import fingerprint, near_duplicates
from tests.llm.texts import index_by_id, reference_components, generate_text, sample
from tests.support import values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(fingerprints: dict[int, int], max_distance: int = 4) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@given(st.text("aAÉé \t\n\x0b\x1c\x85\xa0", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


def test_gray_rank_sorts_in_gray_code_order(frame):
    codes = [
        signed(rank ^ rank >> 1)
        for rank in [*range(9), 2**40, 2**63 - 1, 2**63, 2**64 - 1]
    ]
    assert (
        values(
            with_gray_rank(frame("fingerprint long", *sorted(codes))).orderBy("rank"),
            "fingerprint",
        )
        == codes
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 1024), (4, 3), (0, 5), (7, 20)]
)
def test_index_components_match_brute_force(
    frame, many_partitions, distance, page_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    fingerprints += [rng.getrandbits(64) for _ in range(50)] + [
        rng.getrandbits(24) << 9 for _ in range(200)
    ]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 8)))
        )
    df = frame("id long, fingerprint long", *enumerate(map(signed, fingerprints)))
    edges = values(find_hamming_edges(df, distance, page_size))
    assert reference_components(range(len(fingerprints)), edges) == brute_force(
        dict(enumerate(fingerprints)), distance
    )


def test_clusters_duplicates_and_blank_texts(docs):
    long_text = generate_text(1, 50_000)
    texts = {
        9: long_text,
        7: f"{long_text} more",
        8: long_text,
        3: None,
        4: "",
        5: " \n",
    }
    texts |= {1: generate_text(2, 50), 2: "Two Words", -1: "two\twords"}
    components = {
        doc_id: row.component_id
        for doc_id, row in index_by_id(near_duplicates(docs(texts))).items()
    }
    assert components == {7: 7, 8: 7, 9: 7, 3: 3, 4: 3, 5: 3, 1: 1, 2: -1, -1: -1}


def test_empty_input_returns_no_rows(docs):
    assert near_duplicates(docs({})).collect() == []


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in sample("documents", "doc_id", "text").items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force(fingerprints).items()
    ]
    assert sorted(values(queries.near_duplicates(spark, sample_dir))) == sorted(
        expected
    )
