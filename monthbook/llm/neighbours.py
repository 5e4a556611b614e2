"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so a large group of duplicates is spread across all shards. Each shard
is one row of the index table. Every query block searches every shard, and the per-shard top results are merged.

Rows with a null id are dropped, as are vectors that are null, empty, all zero, or have a null or non-finite component.
Rows are deduplicated by id. Only vectors with the same number of dimensions are compared. Other columns are ignored,
and an empty input produces an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from monthbook.llm.arrays import sizes_to_offsets, concat_ranges
from monthbook.llm.corpus import deduplicate_by_key, distribute_package, stored
from monthbook.llm.hnsw import HnswGraph

# Node i holds the i-th vector in ``vectors`` and represents the ``copies[i]`` entries of ``ids`` that share it.
_INDEX_SCHEMA = (
    "dimensions int, shard int, ids array<long>, copies array<long>, vectors array<double>,"
    " layer_shapes array<array<long>>, neighbours array<int>"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    embeddings: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``. The result is materialized and can be saved like any table."""
    if degree < 2:
        raise ValueError("a node needs at least two links")
    vectors = _filter_valid_embeddings(embeddings)
    shard_counts = _group_counts(vectors, shard_size)
    distribute_package(embeddings.sparkSession)
    sharded = vectors.withColumn(
        "shard", _assign_group_id(shard_counts)
    ).repartitionById(max(shard_counts.values(), default=1), "shard")
    by_shard = sharded.groupBy("dimensions", "shard")
    return stored(
        by_shard.applyInArrow(
            lambda table: _build_shard(table, degree, beam_width), _INDEX_SCHEMA
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    exclude_self: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision inner products, and ties are broken by the smaller id. With ``exclude_self``, a
    query never matches the vector with the same id. A larger ``beam_width`` improves recall.
    """
    queries = _filter_valid_embeddings(queries)
    shard_counts = dict(index.groupBy("dimensions").agg(F.max("shard") + 1).collect())
    block_counts = _group_counts(queries, block_size)
    num_partitions = max(
        sum(
            count * block_counts.get(dimensions, 0)
            for dimensions, count in shard_counts.items()
        ),
        1,
    )
    cogroup_keys = ["dimensions", "shard", "block"]
    graphs = index.withColumn("block", _explode_group_ids(block_counts)).repartition(
        num_partitions, *cogroup_keys
    )
    replicated_queries = queries.withColumn(
        "block", _assign_group_id(block_counts)
    ).withColumn("shard", _explode_group_ids(shard_counts))
    distribute_package(index.sparkSession)
    candidates = (
        graphs.groupBy(cogroup_keys)
        .cogroup(
            replicated_queries.repartition(num_partitions, *cogroup_keys).groupBy(
                cogroup_keys
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, k, max(beam_width, k + 1), exclude_self
            ),
            _MATCH_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    valid_df = typed_df.filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_key(valid_df, "vec_id").withColumn(
        "dimensions", size("embedding")
    )


def _group_counts(df: DataFrame, group_size: int) -> dict[int, int]:
    """Return the number of groups of about ``group_size`` rows needed for each dimensionality."""
    return {
        dimensions: math.ceil(count / group_size)
        for dimensions, count in df.groupBy("dimensions").count().collect()
    }


def _lookup_group_count(counts: dict[int, int]) -> Column:
    return coalesce(
        *(
            when(col("dimensions") == dimensions, count)
            for dimensions, count in counts.items()
        ),
        lit(0),
    )


def _assign_group_id(counts: dict[int, int]) -> Column:
    return pmod(xxhash64("vec_id"), _lookup_group_count(counts)).cast("int")


def _explode_group_ids(counts: dict[int, int]) -> Column:
    return explode(
        when(
            _lookup_group_count(counts) > 0,
            sequence(lit(0), _lookup_group_count(counts) - 1),
        )
    )


def _build_shard(table: pa.Table, degree: int, beam_width: int) -> pa.Table:
    """Build the index row for one shard. Duplicate vectors share a single node."""
    table = table.sort_by("vec_id")
    vectors, node_indices = np.unique(
        _to_matrix(table, "embedding"), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    node_indices = np.argsort(permutation)[node_indices]
    shapes, neighbours = HnswGraph.build(
        _scale_to_float32(vectors), degree, beam_width
    ).to_flat()
    arrays = {
        "ids": table["vec_id"].to_numpy()[np.argsort(node_indices, kind="stable")],
        "copies": np.bincount(node_indices),
        "vectors": vectors.ravel(),
        "layer_shapes": shapes,
        "neighbours": neighbours,
    }
    key_columns = {name: table[name][:1] for name in ("dimensions", "shard")}
    return pa.table(key_columns | {name: [array] for name, array in arrays.items()})


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    """Search the graph in single precision, then rerank the candidates by exact score."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        ids, id_counts, neighbours = (
            shard[name][0].values.to_numpy() for name in ("ids", "copies", "neighbours")
        )
        vectors = _to_matrix(shard, "vectors")
        queries = _to_matrix(block, "embedding")
        id_offsets = sizes_to_offsets(id_counts)
        graph = HnswGraph.from_flat(
            _scale_to_float32(vectors), shard["layer_shapes"][0].as_py(), neighbours
        )
        candidates = graph.search(_scale_to_float32(queries, axis=1), beam_width)
        for query_id, query, nodes in zip(
            block["vec_id"].to_numpy(), queries, candidates
        ):
            nodes = nodes[nodes >= 0]
            counts = np.minimum(id_counts[nodes], k + 1)
            # cumsum adds from left to right, so identical vectors get identical scores in every shard.
            scores = np.repeat(np.cumsum(vectors[nodes] * query, axis=1)[:, -1], counts)
            match_ids = ids[concat_ranges(id_offsets[nodes], counts)]
            ranking = np.lexsort((match_ids, -scores))
            ranking = (
                ranking[match_ids[ranking] != query_id] if exclude_self else ranking
            )[:k]
            results.append(
                (np.full(len(ranking), query_id), match_ids[ranking], scores[ranking])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return (
        table[column]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, table["dimensions"][0].as_py())
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into the float32 range. Scaling does not affect the ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
