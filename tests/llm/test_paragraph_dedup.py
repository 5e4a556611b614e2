from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from monthbook.llm import corpus, queries
from monthbook.llm.minhash import (
    LshBanding,
    find_bucket_collisions,
    cluster_by_similarity,
)
from monthbook.llm.paragraph_dedup import DuplicateCriteria, remove_repeated_paragraphs
from tests.llm.texts import (
    index_by_id,
    reference_components,
    generate_text,
    sample,
    split_words,
)
from tests.support import values

PARAGRAPHS_ONLY = DuplicateCriteria(window_words=999, excerpt_words=999)


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def word_ngrams(text: str, n: int) -> list[tuple[str, ...]]:
    words = split_words(text)
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def test_tuned_banding_meets_target_recall():
    banding = LshBanding.tuned(0.8, 0.999)
    rng = np.random.default_rng(0)
    elements = rng.integers(2**64, size=(5000, 50), dtype=np.uint64)
    offsets = np.arange(5001) * 45
    collisions = banding.buckets(elements[:, :45].ravel(), offsets) == banding.buckets(
        elements[:, 5:].ravel(), offsets
    )
    assert (
        collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.01)
        and collisions.any(axis=1).mean() >= 0.998
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.tuned(0.01, 0.999)


@pytest.mark.parametrize("tile_size", [7, 256])
def test_skewed_bucket_clustering_matches_brute_force(frame, tile_size):
    rng = random.Random(0)
    sets = {0: set(range(20)), -1: set(range(100, 120))}
    for node in range(1, 90):
        shared = rng.sample(sorted(sets[rng.randrange(node)]), 20 - rng.randint(0, 3))
        sets[node] = set(shared) | set(
            range(1000 * node, 1000 * node + 20 - len(shared))
        )
    rows = [
        (node, sorted(elements), [1, node % 2 + 2, node + 10])
        for node, elements in sets.items()
    ]
    df = frame("node long, elements array<long>, buckets array<long>", *rows)
    expected = reference_components(
        sets,
        ((a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.8),
    )
    assert (
        dict(
            values(
                cluster_by_similarity(
                    find_bucket_collisions(df), df.drop("buckets"), 0.8, tile_size
                )
            )
        )
        == expected
    )


def test_keeps_first_occurrence_of_near_duplicate_paragraphs(docs):
    rng = random.Random(1)
    paragraphs = [generate_text(seed, 15 + 9 * seed) for seed in range(12)]
    for i in range(138):
        words = rng.choice(paragraphs).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"edit{i}"
        paragraphs.append(" ".join(words))
    shingles = {idx: set(word_ngrams(text, 5)) for idx, text in enumerate(paragraphs)}
    canonical = reference_components(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if jaccard(shingles[a], shingles[b]) >= 0.8
        ),
    )
    indices_by_doc = {doc_id: range(3 * doc_id, 3 * doc_id + 3) for doc_id in range(50)}
    texts = {
        doc_id: "\n".join(paragraphs[idx] for idx in indices)
        for doc_id, indices in indices_by_doc.items()
    }
    rows = index_by_id(remove_repeated_paragraphs(docs(texts), PARAGRAPHS_ONLY))
    for doc_id, indices in indices_by_doc.items():
        assert rows[doc_id].text == "\n".join(
            paragraphs[idx] for idx in indices if canonical.get(idx, idx) == idx
        )
        assert rows[doc_id].kept_in == sorted(
            {canonical[idx] // 3 for idx in indices if canonical.get(idx, idx) != idx}
        )


def test_removes_quoted_passages_and_handles_edge_cases(docs):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 25)
    long_text = generate_text(3, 60_000)
    texts = {
        1: f"{generate_text(4, 200)} {passage} {generate_text(5, 200)}\n{paragraph}",
        2: f"{long_text} {passage.replace(' ', ', ')}",
        3: passage.replace(" ", "\n"),
        4: f'first\n"{paragraph}."\r\nlast\n',
        5: paragraph,
        6: f"{generate_text(6, 99)} {' '.join(passage.split()[:29])}",
        7: None,
        8: "",
        9: "short and repeated\nshort and repeated",
    }
    rows = index_by_id(remove_repeated_paragraphs(docs(texts)))
    assert {
        doc_id for doc_id, row in rows.items() if row.text != (texts[doc_id] or "")
    } == {2, 3, 4, 5}
    assert all(
        rows[doc_id].n_removed_words == 50 and rows[doc_id].kept_in == [1]
        for doc_id in (2, 3)
    )
    assert rows[2].text.startswith(long_text) and (rows[4].text, rows[5].text) == (
        "first\nlast\n",
        "",
    )


def test_deduplicates_short_paragraphs(docs):
    lines = "\n".join(generate_text(size, size) for size in (1, 4, 5, 12, 19))
    texts = {
        1: lines,
        2: lines,
        3: f"{generate_text(12, 12)} more",
        4: f"one two\n{generate_text(5, 5)}",
        5: "a b",
        6: "a b",
    }
    rows = index_by_id(remove_repeated_paragraphs(docs(texts)))
    assert [rows[doc_id].text for doc_id in texts] == [
        lines,
        "",
        "",
        "one two",
        "a b",
        "",
    ]


def test_removes_entire_passage_when_first_occurrence_is_partial(docs):
    texts, expected = {}, {}
    for i in range(20):
        words = [f"w{i}x{j}" for j in range(50 + 3 * i)]
        for doc_id, quoted in ((i, words[5:-5]), (100 + i, words), (200 + i, words)):
            prefix = f"{generate_text(doc_id, 90)} b{doc_id}"
            suffix = f"a{doc_id} {generate_text(1000 + doc_id, 90)}"
            texts[doc_id] = " ".join([prefix, *quoted, suffix])
        expected |= {i: (texts[i], 0), 200 + i: (f"{prefix} {suffix}", len(words))}
    rows = index_by_id(remove_repeated_paragraphs(docs(texts)))
    assert {
        doc_id: (rows[doc_id].text, rows[doc_id].n_removed_words) for doc_id in expected
    } == expected


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(docs, texts):
    assert values(remove_repeated_paragraphs(docs(texts))) == [
        (doc_id, "", 0, 0, []) for doc_id in texts
    ]


def test_job_removes_long_duplicates_across_sample_documents(spark, sample_dir):
    texts = sample("documents", "doc_id", "text")
    seen = set()
    for doc_id, row in index_by_id(
        queries.repeated_paragraphs(spark, sample_dir)
    ).items():
        assert (
            len(split_words(row.text))
            == len(split_words(texts[doc_id])) - row.n_removed_words
        )
        retained_ngrams = set(word_ngrams(row.text, 50)) & set(
            word_ngrams(texts[doc_id], 50)
        )
        assert not retained_ngrams & seen
        seen |= retained_ngrams


def test_materializes_buckets_once_and_removals_as_merged_spans(docs, monkeypatch):
    materialized_dfs = []
    materialize = corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    first = generate_text(1, 80)
    second = generate_text(2, 60)
    texts = {
        1: f"{first} {generate_text(3, 90)} {second}",
        2: f"{generate_text(4, 70)} {first} between {second} {generate_text(5, 70)}",
    }
    assert (
        index_by_id(remove_repeated_paragraphs(docs(texts)))[2].n_removed_words == 140
    )
    assert sum("buckets" in df.columns for df in materialized_dfs) == 1
    assert values(materialized_dfs[-1], "doc_id", "spans") == [
        (2, [(70, 150), (151, 211)])
    ]
