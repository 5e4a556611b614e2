from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from monthbook.llm import queries
from monthbook.llm.hnsw import HnswGraph
from monthbook.llm.neighbours import build_index, nearest_neighbours
from tests.llm.texts import sample
from tests.support import sample_data_dir

VECTOR_SCHEMA = "vec_id long, embedding array<float>, shard string, score string"


def brute_force(vectors: dict, query_ids: list[int], k: int) -> dict[int, list[int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rankings = {
        query_id: ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        for query_id in query_ids
    }
    return {
        query_id: ranked_ids[ranked_ids != query_id][:k].tolist()
        for query_id, ranked_ids in rankings.items()
    }


def matches(df) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in df.orderBy("rank").collect():
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual: dict, expected: dict) -> float:
    return np.mean(
        [
            len(set(actual[query_id]) & set(top_k)) / len(top_k)
            for query_id, top_k in expected.items()
        ]
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven lengths"])
def test_hnsw_search_has_high_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 32))
    if shape == "clustered":
        vectors += 4 * rng.standard_normal((40, 32))[rng.integers(40, size=3000)]
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    vectors = vectors.astype(np.float32)
    graph = HnswGraph.from_flat(
        vectors, *HnswGraph.build(vectors, degree=16, beam=64).to_flat()
    )
    expected = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert (
        recall(
            dict(enumerate(graph.search(vectors[:100], 128))), dict(enumerate(expected))
        )
        >= 0.95
    )


def test_merges_shards_and_blocks_breaking_ties_by_smallest_id(frame):
    base_vectors = np.random.default_rng(1).integers(1, 9, (300, 6)) * [
        1,
        -1,
        1,
        1,
        -1,
        1,
    ]
    vectors = {
        vec_id: base_vectors[vec_id if vec_id % 3 else 0].astype(float).tolist()
        for vec_id in range(300)
    }
    df = frame(VECTOR_SCHEMA, *vectors.items())
    result_df = nearest_neighbours(
        build_index(df, shard_size=70), df.filter("vec_id % 20 = 0"), block_size=6
    )
    assert matches(result_df) == brute_force(vectors, list(range(0, 300, 20)), 20)
    assert all(
        row.score == np.dot(vectors[row.query_id], vectors[row.vec_id])
        for row in result_df.collect()
    )


def test_ignores_invalid_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [3e38, 3e38]),
        (12, [-1e-30, 0.0]),
        (13, [1.0]),
        (14, [2.0]),
    ]
    df = frame(
        VECTOR_SCHEMA,
        *enumerate(invalid_vectors),
        *valid_rows,
        (None, [1.0, 1.0]),
        (15, [1.0, 2.0, 3.0]),
    )
    index = build_index(df, shard_size=2)
    assert matches(nearest_neighbours(index, df)) == {
        10: [11, 12],
        11: [10, 12],
        12: [10, 11],
        13: [14],
        14: [13],
    }
    assert matches(
        nearest_neighbours(index, df.filter("vec_id = 15"), exclude_self=False)
    ) == {15: [15]}


def test_empty_tables(frame):
    empty_df = frame(VECTOR_SCHEMA)
    single_row_df = frame(VECTOR_SCHEMA, (1, [1.0]))
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(build_index(vectors_df), queries_df).collect() == []


def test_nearest_vectors_has_high_recall_on_sample_data(spark):
    vectors = sample("embeddings", "vec_id", "embedding", "0.1")
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(
            matches(queries.nearest_vectors(spark, sample_data_dir("0.1"))), expected
        )
        >= 0.95
    )
