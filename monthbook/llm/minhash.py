"""MinHash locality-sensitive hashing (LSH): bucket similar sets, then cluster them by exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from monthbook.llm.arrays import (
    flatten_list_array,
    splitmix64_mix,
    spanning_forest_edges,
)
from monthbook.llm.components import with_component
from monthbook.llm.corpus import Batches, map_batches, stored
from monthbook.operators.joins import join_matching_nulls, with_group_aggregates

_ELEMENT_BATCH_SIZE = 4096
_ELEMENTS_PER_SIDE = 1 << 19
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets share a bucket if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> LshBanding:
        """Return the banding with the fewest false positives that achieves ``recall`` at the similarity threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for each set of hashed elements. Sets must be non-empty."""
        high_bits = (elements >> 32).astype(np.uint32)
        seeds = (
            splitmix64_mix(
                np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        keys = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, permutations in enumerate(seeds.reshape(self.bands, self.rows, 2)):
            key = splitmix64_mix(np.full(len(keys), band + 1, np.uint64))
            for multiplier, xor_mask in permutations:
                key = splitmix64_mix(
                    key
                    + np.minimum.reduceat(
                        (high_bits ^ xor_mask) * multiplier, offsets[:-1]
                    )
                )
            keys[:, band] = key
        return keys.view(np.int64)


def find_bucket_collisions(sets: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``bucket`` for buckets with multiple nodes, with the minimum node as ``pivot``."""
    members = sets.select("node", explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return stored(
        members.join(stored(node_ranges.filter("pivot != last").drop("last")), "bucket")
    )


def cluster_by_similarity(
    collisions: DataFrame, sets: DataFrame, threshold: float, tile_size: int = 256
) -> DataFrame:
    """Assign each ``node`` a connected ``component``, linking pairs with Jaccard similarity of at least ``threshold``.

    ``collisions`` comes from :func:`find_bucket_collisions`, and ``sets`` holds the distinct ``elements`` of each of
    its nodes. Nodes are first compared only with their pivot, which resolves a bucket of duplicates in linear time.
    Buckets that still span multiple components then get an exact search, so no match between colliding sets is missed.
    """
    non_pivots = collisions.filter("node != pivot")
    pivot_edges = (
        non_pivots.selectExpr("node AS a", "pivot AS b")
        .distinct()
        .join(sets.selectExpr("node AS a", "elements AS ours"), "a")
        .join(sets.selectExpr("node AS b", "elements AS theirs"), "b")
        .filter(
            expr(
                "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs))"
            )
            >= threshold
        )
    )
    components = stored(
        with_component(sets.select("node"), "node", pivot_edges.select("a", "b"))
    )
    bucket_flags = (
        non_pivots.join(components, "node")
        .groupBy("bucket")
        .agg(expr("min(component) != max(component) AS mixed"))
    )
    unresolved_nodes = (
        join_matching_nulls(non_pivots, bucket_flags.filter("mixed"), ["bucket"])
        .select("node")
        .distinct()
    )
    unresolved_sets = stored(
        sets.join(components, "node").join(unresolved_nodes, "node")
    )

    tiles = stored(
        _build_tiles(
            stored(_explode_prefix_elements(unresolved_sets, threshold)), tile_size
        )
    )
    tile_nodes = tiles.selectExpr(
        "tile", "askers", "explode(array_union(askers, others)) AS node"
    )
    tile_sets = tile_nodes.selectExpr(
        "tile", "node", "array_contains(askers, node) AS asks"
    ).join(unresolved_sets, "node")
    tile_members = tile_sets.groupBy("tile").agg(
        collect_list(struct("asks", "component", "elements")).alias("members")
    )
    tile_edges = map_batches(
        tile_members.select("members"),
        partial(_compare_tiles, threshold=threshold),
        "a long, b long",
    )
    return with_component(components, "component", tile_edges).select(
        "node", "component"
    )


def _explode_prefix_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Return a row per ``element`` in each set's prefix, rarest first, for prefix filtering (Xiao et al., 2008).

    Two similar sets share an element in their prefixes, and in the smaller set it falls within the shorter indexing
    prefix, flagged by ``lead``. This separates variants of one template, which collide in a bucket without being
    similar, by their variable content.
    """
    exploded = sets.select(
        "node",
        "component",
        size("elements").alias("size"),
        explode("elements").alias("element"),
    )
    frequency_rank = (
        row_number().over(Window.partitionBy("node").orderBy("uses", "element")) - 1
    )
    return (
        with_group_aggregates(exploded, ["element"], count("*").alias("uses"))
        .withColumn("share_before", frequency_rank / col("size") - _ROUNDING_TOLERANCE)
        .filter((col("share_before") <= 1 - threshold) & (col("uses") > 1))
        .withColumn("lead", col("share_before") <= (1 - threshold) / (1 + threshold))
        .select("element", "node", "component", "size", "lead")
    )


def _build_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Partition the comparisons among sets sharing an element into tiles of about ``tile_size`` sets per side.

    Every candidate pair has a set with the element in its indexing prefix (``lead``) and a set outside the largest
    component. The smaller of these two groups is the probe side (``askers``), which is compared against ``others``.
    Tiles hold fewer sets when the sets are very large.
    """
    component_stats = members.groupBy("element", "component").agg(
        count("*").alias("sets"),
        count_if("lead").alias("leaders"),
        F.max("size").alias("size"),
    )
    element_stats = component_stats.groupBy("element").agg(
        F.max(struct("sets", "component"))["component"].alias("largest"),
        expr("sum(sets) - max(sets) AS outsiders"),
        F.sum("leaders").alias("leaders"),
        F.sum("sets").alias("sets"),
        expr(f"least({tile_size}, ceil({_ELEMENTS_PER_SIDE} / max(size))) AS side"),
    )
    grid = {
        "rows": expr("ceil(least(outsiders, leaders) / side)"),
        "columns": expr("ceil(sets / side)"),
    }
    members = join_matching_nulls(
        members, element_stats.withColumns(grid).filter("rows > 0"), ["element"]
    )
    candidate_tiles = "transform(sequence(0, rows - 1), at -> (at AS row, pmod(node, columns) AS column, false AS asks))"
    probe_tiles = "transform(sequence(0, columns - 1), at -> (pmod(node, rows) AS row, at AS column, true AS asks))"
    is_probe = "IF(leaders < outsiders, lead, component != largest)"
    return (
        members.selectExpr(
            "element",
            "node",
            f"inline(concat({candidate_tiles}, IF({is_probe}, {probe_tiles}, array())))",
        )
        .groupBy("element", "row", "column")
        .agg(
            expr("sort_array(collect_list(node) FILTER (WHERE asks)) AS askers"),
            expr("sort_array(collect_list(node) FILTER (WHERE NOT asks)) AS others"),
        )
        .select("askers", "others")
        .distinct()
        .withColumn("tile", monotonically_increasing_id())
    )


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        edges = [_compare_tile(tile.values, threshold) for tile in batch["members"]]
        yield pa.concat_batches(edges)


def _compare_tile(members: pa.StructArray, threshold: float) -> pa.RecordBatch:
    """Return edges between the components of similar sets, multiplying incidence matrices to get intersection sizes."""
    probes = np.flatnonzero(members.field("asks").to_numpy(zero_copy_only=False))
    elements, offsets = flatten_list_array(members.field("elements"))
    sizes = np.diff(offsets)
    components = members.field("component").to_numpy()
    _, columns, counts = np.unique(
        elements.to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(counts > 1)[columns[is_shared]] - 1
    intersection_sizes = np.zeros((len(probes), len(sizes)))
    num_shared = np.count_nonzero(counts > 1)
    for start in range(0, num_shared, _ELEMENT_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_ELEMENT_BATCH_SIZE, num_shared - start)), np.float32
        )
        in_batch = (start <= columns) & (columns < start + _ELEMENT_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence[probes] @ incidence.T
    a, b = np.nonzero(
        intersection_sizes / (sizes[probes, None] + sizes - intersection_sizes)
        >= threshold
    )
    return spanning_forest_edges(components[probes[a]], components[b])
