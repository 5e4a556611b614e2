"""Root resolution and connected components for graphs of arbitrary depth.

Each pass runs a few joins and materializes the result, and the number of passes is logarithmic in the depth. No pass
collects a node's neighbours, so even a node that a third of all edges point to needs no special skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from monthbook.session import materialize

# Self-joins of the materialized paths per pass. Three joins quadruple the path length.
JOINS_PER_PASS = 3


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow links from ``node`` to its single ``parent`` and return ``node``, ``root``, ``hops`` and ``circular``.

    The root is the first node without a parent or, if the path enters a cycle, the smallest node in that cycle.
    ``hops`` counts the steps until the root is first reached.
    """
    paths = _traverse_links(links)
    acyclic = paths.filter("outcome = 'end'")
    cyclic = paths.filter("outcome = 'circle'")
    roots = acyclic.selectExpr("node", "target AS root", "hops", "false AS circular")
    if cyclic.isEmpty():
        return roots
    # A path may overshoot its root before the cycle is detected. Remove the roots' outgoing links so it stops there.
    paths_to_root = _traverse_links(cyclic.filter("node != target"))
    return roots.union(
        paths_to_root.selectExpr("node", "target", "hops", "true")
    ).union(cyclic.filter("node = target").selectExpr("node", "target", "0", "true"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Root nodes are omitted. Each pass links every node to its smallest neighbour, if smaller than itself, and contracts
    the resulting trees into their roots. Any two passes at least halve the number of linked nodes.
    """
    components = edges.selectExpr("a AS node", "b AS root").limit(0)
    edges = materialize(_orient_edges(edges))
    while not edges.isEmpty():
        links = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _traverse_links(links).selectExpr("node", "target AS root")
        components = _relabel(components, "root", roots).unionByName(roots)
        edges = materialize(
            _orient_edges(_relabel(_relabel(edges, "a", roots), "b", roots))
        )
    return components


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger node to the smaller, and deduplicate."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _traverse_links(links: DataFrame) -> DataFrame:
    """Extend every node's path until it terminates or a cycle is detected, as recorded in ``outcome``.

    A path reaches its ``target`` in ``hops`` steps, and ``least`` is the smallest node visited. For a cyclic path, the
    target is the smallest node in the cycle.
    """
    paths = links.selectExpr(
        "node",
        "parent",
        "parent AS target",
        "1L AS hops",
        "parent AS least",
        "'open' AS outcome",
    )
    while True:
        next_paths = paths.toDF(*(f"next_{name}" for name in paths.columns))
        extended = paths.filter("outcome = 'open'")
        for _ in range(JOINS_PER_PASS):
            extended = _append_path(extended, next_paths)
        paths = materialize(extended.union(paths.filter("outcome != 'open'")))
        if paths.filter("outcome = 'open'").isEmpty():
            return paths


def _append_path(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each open path with the path that starts at its target.

    If both have the same ``least`` node, that node is visited twice and is therefore the smallest node in a cycle.
    """
    # The null-safe comparison lets adaptive execution split a skewed target key; see monthbook.operators.joins.
    return paths.join(
        next_paths, expr("outcome = 'open' AND target <=> next_node"), "left"
    ).selectExpr(
        "node",
        "parent",
        "IF(least = next_least, least, coalesce(next_target, target)) AS target",
        "hops + coalesce(next_hops, 0) AS hops",
        "least(least, next_least) AS least",
        """CASE WHEN outcome != 'open' THEN outcome
                WHEN least = next_least THEN 'circle'
                ELSE coalesce(next_outcome, 'end') END AS outcome""",
    )
