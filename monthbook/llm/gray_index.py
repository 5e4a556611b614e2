"""Hamming-distance self-join on 64-bit fingerprints, using a hierarchical index sorted in Gray code order.

Fingerprints with adjacent Gray ranks share many bits. Each index node stores a ``mask`` of the bits common to all
fingerprints in its subtree, and their values as ``pattern``. Comparing two nodes on the intersection of their masks
gives a lower bound on the distance between their descendants, so a pair is pruned once that bound exceeds the limit.

Two fingerprints within distance ``d`` match on at least one of ``d + 1`` bit blocks, so there is one tree per block and
value. The upper levels are DataFrames traversed with joins. Below them are bounded-size pages, whose levels each task
builds in memory. This spreads a skewed tree, such as one holding a third of all fingerprints, across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from monthbook.llm.arrays import (
    flatten_list_array,
    concat_ranges,
    spanning_forest_edges,
)
from monthbook.llm.corpus import Batches, map_batches, stored
from monthbook.operators.joins import join_matching_nulls

_UPPER_FAN_OUT = 16
_LOWER_FAN_OUT = 4
_PAGE_PAIR_BATCH_SIZE = 512
_NODE_PAIR_BATCH_SIZE = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` between ``id`` values whose ``fingerprint`` differs by at most ``max_distance`` bits.

    Each task reduces its matches to a spanning forest, which preserves the connected components while emitting few
    edges for dense clusters.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance lies between 0 and 63 bits")
    pages = stored(_build_pages(fingerprints, max_distance + 1, page_size))
    pairs = _find_candidate_page_pairs(pages, max_distance)
    for side in ("a", "b"):
        entries = pages.select(
            "tree", col("page").alias(side), col("entries").alias(f"{side}_entries")
        )
        pairs = join_matching_nulls(pairs, entries, ["tree", side])
    pair_entries = pairs.selectExpr(
        "a = b AS same", "a_entries", "IF(a = b, NULL, b_entries) AS b_entries"
    )
    return map_batches(
        pair_entries,
        partial(_search_pages, max_distance=max_distance),
        "a long, b long",
    )


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add the reflected Gray code ``rank`` of each ``fingerprint``, with the sign bit flipped for signed ordering."""
    df = df.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})"))
    return df.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))


def _build_pages(fingerprints: DataFrame, num_blocks: int, page_size: int) -> DataFrame:
    """Split each ``tree`` into pages of sorted ``entries``, with their bitwise AND (``in_all``) and OR (``in_any``)."""
    block_exprs = [
        f"shiftrightunsigned(shiftleft(fingerprint, {start}), {64 - stop + start})"
        for start, stop in pairwise(
            64 * block // num_blocks for block in range(num_blocks + 1)
        )
    ]
    exploded = with_gray_rank(fingerprints).selectExpr(
        "*", f"posexplode(array({', '.join(block_exprs)})) AS (block, value)"
    )
    sorted_entries = exploded.withColumn("tree", xxhash64("block", "value")).orderBy(
        "tree", "rank", "id"
    )
    return (
        sorted_entries.withColumn(
            "page", expr(f"monotonically_increasing_id() DIV {page_size}")
        )
        .groupBy("tree", "page")
        .agg(
            sort_array(collect_list(struct("rank", "fingerprint", "id"))).alias(
                "entries"
            ),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the upper levels of each tree and return the page pairs ``a <= b`` that may contain matches."""
    page_number = row_number().over(Window.partitionBy("tree").orderBy("page")) - 1
    headers = stored(pages.drop("entries").withColumn("number", page_number))
    max_page_number = headers.agg(F.max("number")).first()[0] or 0
    levels, span = ["page"], _UPPER_FAN_OUT
    while span <= max_page_number:
        levels = [f"number DIV {span}", *levels]
        span = span * _UPPER_FAN_OUT

    pairs = headers.filter("number = 0").selectExpr("tree", "0L AS a", "0L AS b")
    for parent, node in pairwise(["0L", *levels]):
        nodes = (
            headers.selectExpr("*", f"{parent} AS parent", f"{node} AS node")
            .groupBy("tree", "parent", "node")
            .agg(expr("~(bit_and(in_all) ^ bit_or(in_any))"), bit_and("in_all"))
        )
        for side in ("a", "b"):
            children = nodes.toDF(
                "tree", side, f"{side}_child", f"{side}_mask", f"{side}_pattern"
            )
            pairs = join_matching_nulls(pairs, children, ["tree", side])
        is_candidate = f"a_child <= b_child AND bit_count((a_pattern ^ b_pattern) & a_mask & b_mask) <= {max_distance}"
        pairs = pairs.filter(is_candidate).selectExpr(
            "tree", "a_child AS a", "b_child AS b"
        )
    return pairs


class _TreeLevel(NamedTuple):
    """One tree level for a batch of pages. Each node's children start at ``first_child`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None


def _search_pages(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGE_PAIR_BATCH_SIZE):
            pairs = batch.slice(start, _PAGE_PAIR_BATCH_SIZE)
            entries, offsets = flatten_list_array(
                pa.concat_arrays([pairs["a_entries"], pairs["b_entries"]])
            )
            ids = entries.field("id").to_numpy()
            sizes = np.diff(offsets)
            levels = _build_levels(
                entries.field("fingerprint").to_numpy().view(np.uint64),
                sizes[sizes > 0],
            )
            a = np.arange(pairs.num_rows)
            is_same_page = pairs["same"].to_numpy(zero_copy_only=False)
            b = np.where(is_same_page, a, len(a) + np.cumsum(~is_same_page) - 1)
            edges = spanning_forest_edges(ids[:0], ids[:0])
            for left, right in _search_node_pairs(levels, a, b, max_distance):
                edges = spanning_forest_edges(
                    np.append(edges["a"], ids[left]), np.append(edges["b"], ids[right])
                )
            yield edges


def _build_levels(fingerprints: np.ndarray, sizes: np.ndarray) -> list[_TreeLevel]:
    """Build tree levels bottom-up for pages of the given sizes, ending with one root per page."""
    levels = [_TreeLevel(~np.zeros_like(fingerprints), fingerprints)]
    and_bits = or_bits = fingerprints
    while sizes.max() > 1:
        child_starts = np.flatnonzero(concat_ranges(0, sizes) % _LOWER_FAN_OUT == 0)
        child_counts = np.diff(child_starts, append=len(and_bits))
        and_bits = np.bitwise_and.reduceat(and_bits, child_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, child_starts)
        levels.append(
            _TreeLevel(~(and_bits ^ or_bits), and_bits, child_starts, child_counts)
        )
        sizes = -(-sizes // _LOWER_FAN_OUT)
    return levels


def _search_node_pairs(
    levels: list[_TreeLevel], a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs of matching fingerprints under the given top-level node pairs, in bounded-size batches."""
    *lower_levels, level = levels
    min_distances = np.bitwise_count(
        (level.pattern[a] ^ level.pattern[b]) & level.mask[a] & level.mask[b]
    )
    is_candidate = (a <= b) & (min_distances <= max_distance)
    a, b = a[is_candidate], b[is_candidate]
    if not lower_levels:
        yield a[a != b], b[a != b]
        return
    for start in range(0, len(a), _NODE_PAIR_BATCH_SIZE):
        left = a[start : start + _NODE_PAIR_BATCH_SIZE]
        right = b[start : start + _NODE_PAIR_BATCH_SIZE]
        counts = level.children[left] * level.children[right]
        left = np.repeat(left, counts)
        right = np.repeat(right, counts)
        row, column = np.divmod(concat_ranges(0, counts), level.children[right])
        yield from _search_node_pairs(
            lower_levels,
            level.first_child[left] + row,
            level.first_child[right] + column,
            max_distance,
        )
