"""Tests for benchmark decontamination. The benchmark items and their leaks are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from monthbook.llm import corpus, queries
from monthbook.llm.decontamination import (
    ContaminationCriteria,
    lcs_length,
    find_contamination,
)
from monthbook.llm.latent import (
    NUM_TERMS,
    LatentSpace,
    split_passages,
    fit_latent_space,
    randomised_svd,
    to_term_ids,
)
from monthbook.llm.words import word_hashes
from tests.llm.texts import index_by_id, generate_text, sample, split_words
from tests.support import sample_data_dir

ITEM_SCHEMA = "item_id long, text string, solution string"


def leaks(df) -> set[tuple[int, int]]:
    return {
        (doc_id, item_id)
        for doc_id, row in index_by_id(df).items()
        for item_id in row.item_ids
    }


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomised_svd_matches_exact_svd(frame):
    rng = np.random.default_rng(0)
    terms = rng.integers(1, 9, (300, 32)) + 8 * rng.choice(
        6, (300, 1), p=np.arange(1, 7) / 21
    )
    idf = rng.uniform(1, 2, NUM_TERMS).astype(np.float32)
    matrix = np.array([np.bincount(row, minlength=64) * idf[:64] for row in terms])
    exact = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    passages_df = frame(
        "terms array<int>, weight double", *((row, 1.0) for row in terms.tolist())
    ).repartition(3)
    values, vectors = randomised_svd(passages_df, idf, 6)
    assert np.allclose(values, exact.S[:6], rtol=1e-3)
    assert np.allclose(np.abs(exact.Vh[:6] @ vectors[:64]), np.eye(6), atol=1e-2)


def test_latent_space_is_fitted_on_all_corpus_and_target_passages(spark):
    corpus_df, targets_df = (
        spark.range(50_000).selectExpr(
            "id AS doc_id",
            f"IF(id < 20, concat('common {name}', id), 'common') AS text",
        )
        for name in ("corpus", "target")
    )
    rare_hashes, _ = word_hashes(
        pa.array([f"{name}{i}" for name in ("corpus", "target") for i in range(20)])
    )
    assert (
        fit_latent_space(corpus_df, targets_df, 2)
        .term_vectors[to_term_ids(rare_hashes)]
        .any(axis=1)
        .all()
    )


def test_svd_of_full_texts_matches_svd_of_passages(frame):
    rng = np.random.default_rng(0)
    texts = [rng.integers(1, 17, 16 * (2 + i % 5)) for i in range(30)]
    idf = np.ones(NUM_TERMS, np.float32)
    passages = [
        text[start : start + 32]
        for text in texts
        for start in range(0, len(text) - 16, 16)
    ]
    matrix = np.array([np.bincount(passage, minlength=17) for passage in passages])
    exact = np.linalg.svdvals(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    texts_df = frame(
        "terms array<int>, weight double", *((text.tolist(), 1.0) for text in texts)
    ).repartition(4)
    assert np.allclose(randomised_svd(texts_df, idf, 6)[0], exact[:6], rtol=1e-3)


def test_terms_are_stored_as_two_bytes_each(frame, monkeypatch):
    dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: dfs.append(materialize(df)) or dfs[-1]
    )
    fit_latent_space(
        frame("text string", generate_text(1, 48)),
        frame("text string", generate_text(2, 20)),
        2,
    )
    assert (
        dict(dfs[0].dtypes)["terms"] == "binary" and len(dfs[0].first().terms) == 2 * 48
    )


def test_subspace_projection_never_lowers_cosine_similarity():
    space = LatentSpace(
        np.ones(NUM_TERMS),
        np.random.default_rng(0).standard_normal((NUM_TERMS, 32), np.float32),
    )
    passages = split_passages(
        *word_hashes(pa.array([generate_text(i, 5 * i) for i in range(30)]))
    )
    vectors = space.embed(passages)
    indices = np.array([0, 40, 41, 70])
    assert np.array_equal(space.embed(passages.only(indices)), vectors[indices])
    subspace, projected = space.spanned_by(vectors[indices])
    assert subspace.term_vectors.shape[1] == 4
    assert (
        np.abs(subspace.embed(passages) @ projected.T)
        >= vectors @ vectors[indices].T - 1e-5
    ).all()


def test_detects_copies_paraphrases_and_answers_at_any_position(docs, frame):
    item = generate_text(1, 40)
    long_item = generate_text(2, 400)
    answer = "forty two and a half"

    def paraphrase(*replaced_offsets: int) -> str:
        return " ".join(
            "other" if i % 5 in replaced_offsets else word
            for i, word in enumerate(item.split())
        )

    texts = {
        1: item,
        2: f"{generate_text(3, 60_000)} {item.replace('é', 'É').replace('a', 'A').replace(' ', ', ')}",
        3: f"{generate_text(4, 70)} {paraphrase(0)} {generate_text(5, 70)}",
        4: f"{generate_text(6, 70)} {paraphrase(0, 2)} {answer}",
        5: f"{generate_text(7, 70)} {paraphrase(0, 2)} and no more",
        6: " ".join(sorted(item.split())),
        7: f"{answer} {generate_text(8, 70)} yes or no",
        8: f"{item}\n{long_item}",
        9: None,
        10: "",
        11: f"{generate_text(9, 70)} {' '.join(long_item.split()[100:150])} {generate_text(10, 70)}",
    }
    texts |= {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 200)}
    edge_case_items = [
        (3, "yes or no", None),
        (4, None, None),
        (5, "", None),
        (None, texts[100], None),
    ]
    benchmark_df = frame(
        ITEM_SCHEMA,
        (1, item, answer),
        (1, item, answer),
        (2, long_item, None),
        *edge_case_items,
    )
    result_df = find_contamination(
        docs(texts), benchmark_df, "solution", batch_bytes=1500
    )
    assert leaks(result_df) == {(1, 1), (2, 1), (3, 1), (4, 1), (8, 1), (8, 2), (11, 2)}
    rows = index_by_id(result_df)
    assert set(rows) == set(texts) and [
        rows[doc_id].has_answer for doc_id in (3, 4)
    ] == [False, True]
    assert [rows[doc_id].overlap for doc_id in (2, 3, 9)] == [1, 0.8, 0]


def test_latent_search_recall_against_exhaustive_search(spark, docs):
    rng = random.Random(0)
    items = list(sample("benchmark", "item_id", "text").values())
    texts = {}
    for doc_id, text in sample("documents", "doc_id", "text").items():
        doc_words = text.split()[:90]
        leaked_words = [
            rng.choice(doc_words) if rng.random() < 0.2 else word
            for word in rng.choice(items).split()
        ]
        texts[doc_id] = " ".join([*doc_words[:45], *leaked_words, *doc_words[45:]])
    benchmark_df = queries.read_table(spark, sample_data_dir("0.001"), "benchmark")
    exhaustive = leaks(
        find_contamination(
            docs(texts),
            benchmark_df,
            evidence=ContaminationCriteria(min_cosine=-1),
            rank=2,
        )
    )
    actual = leaks(find_contamination(docs(texts), benchmark_df))
    assert actual <= exhaustive and len(actual) >= 0.97 * len(exhaustive) > 0.8 * len(
        texts
    )


def test_detects_leaks_in_large_benchmark(docs, frame):
    rng = random.Random(0)
    items = {
        item_id: generate_text(item_id, 8 + item_id % 53) for item_id in range(3000)
    }
    texts = {}
    for doc_id in range(600):
        words = items[doc_id].split()
        for i in rng.sample(range(len(words)), len(words) // 5 if doc_id >= 300 else 0):
            words[i] = "other"
        texts[doc_id] = " ".join(
            [
                generate_text(5000 + doc_id, doc_id % 70),
                *words,
                generate_text(6000 + doc_id, doc_id % 45),
            ]
        )
    actual = leaks(
        find_contamination(
            docs(texts), frame("item_id long, text string", *items.items())
        )
    )
    assert actual == {(doc_id, doc_id) for doc_id in texts}


def test_detects_short_item_surrounded_by_unrelated_text(docs, frame):
    items = {item_id: [f"w{item_id}x{i}" for i in range(8)] for item_id in range(20)}
    texts = {
        item_id: " ".join(
            [
                generate_text(item_id, 80),
                *words[:2],
                *words[3:5],
                *words[6:],
                *words[:2],
                generate_text(item_id, 80),
            ]
        )
        for item_id, words in items.items()
    }
    benchmark_df = frame(
        "item_id long, text string",
        *((item_id, " ".join(words)) for item_id, words in items.items()),
    )
    assert leaks(find_contamination(docs(texts), benchmark_df)) == {
        (doc_id, doc_id) for doc_id in texts
    }


def test_empty_tables(docs, frame):
    assert find_contamination(docs({}), frame(ITEM_SCHEMA), rank=2).collect() == []
    assert (
        not find_contamination(
            docs({1: generate_text(1, 30)}), frame(ITEM_SCHEMA), rank=2
        )
        .first()
        .contaminated
    )


def test_benchmark_leaks_matches_substring_search_on_sample_data(spark):
    texts, items = (
        {
            row_id: f" {' '.join(split_words(text))} "
            for row_id, text in sample(table, key, "text", "0.01").items()
        }
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert (
        expected
        and leaks(queries.benchmark_leaks(spark, sample_data_dir("0.01"))) == expected
    )
