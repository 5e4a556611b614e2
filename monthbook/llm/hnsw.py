"""Per-shard hierarchical navigable small world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered so that each layer contains a prefix of the node ids. A layer is a matrix with one adjacency list per
node, padded with -1, and the whole graph serialises to one flat array. Searches are vectorised over batches of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from monthbook.llm.arrays import concat_ranges

_SEARCH_BATCH_SIZE = 512


@dataclass(frozen=True)
class HnswGraph:
    """Vectors and their adjacency lists per layer, bottom layer first. Node 0 is the entry point for every search."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph in batches that are small relative to its current size. Vectors must be in random order.

        Each layer holds ``1 / degree`` of the nodes in the layer below. Nodes have ``degree`` edges, or twice as many
        in the bottom layer, which also gets a ring through all nodes to guarantee that every node is reachable.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] // degree > 1:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        graph = cls(
            vectors,
            [np.full(shape, -1, np.int32) for shape in zip(layer_sizes, max_degrees)],
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            stop = min(
                num_inserted + np.clip(num_inserted // 8, 1, _SEARCH_BATCH_SIZE),
                len(vectors),
            )
            graph._insert(np.arange(num_inserted, stop), max(beam, 2 * degree))
            num_inserted = stop
        ring = np.roll(np.arange(len(vectors), dtype=np.int32), -1)
        ring[(graph.layers[0] == ring[:, None]).any(axis=1)] = -1
        return cls(
            vectors, [np.column_stack([graph.layers[0], ring]), *graph.layers[1:]]
        )

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, shapes: list[list[int]], neighbours: np.ndarray
    ) -> HnswGraph:
        flat_layers = np.split(
            neighbours,
            np.cumsum([rows * width for rows, width in shapes[:-1]], dtype=int),
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
        )

    def to_flat(self) -> tuple[list[tuple[int, ...]], np.ndarray]:
        return [layer.shape for layer in self.layers], np.concatenate(
            [layer.ravel() for layer in self.layers]
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours for each query, unsorted and padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            query_batch = queries[start : start + _SEARCH_BATCH_SIZE]
            candidates = np.zeros((len(query_batch), 1), np.int32)
            for layer in reversed(self.layers):
                candidates = self._search_layer(
                    layer,
                    query_batch,
                    candidates,
                    beam if layer is self.layers[0] else 1,
                )
            results.append(candidates)
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        queries = self.vectors[nodes]
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes < len(layer)
            if in_layer.any():
                candidates = self._search_layer(
                    layer, queries[in_layer], entry_points[in_layer], beam
                )
                self._choose_neighbours(layer, nodes[in_layer], candidates)
                self._link_back(layer, nodes[in_layer])
                entry_points[in_layer] = layer[nodes[in_layer], :1]
            entry_points[~in_layer] = self._search_layer(
                layer, queries[~in_layer], entry_points[~in_layer], 1
            )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first beam search, keeping the top ``beam`` nodes per query until all have been expanded."""
        candidates = np.pad(entry_points, ((0, 0), (0, beam - 1)), constant_values=-1)
        scores = self._scores(queries, candidates)
        unexpanded = candidates >= 0
        active = np.arange(len(queries))
        # The last column is a sentinel for the -1 padding.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points[:, 0]] = True
        while len(active):
            best_index = np.where(unexpanded[active], scores[active], -np.inf).argmax(
                axis=1
            )
            unexpanded[active, best_index] = False
            neighbours = layer[candidates[active, best_index]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(-merged_scores, beam - 1, axis=1)[:, :beam],
            )
            scores[active] = merged_scores[top_k]
            candidates[active] = np.hstack([candidates[active], neighbours])[top_k]
            unexpanded[active] = np.hstack([unexpanded[active], neighbours >= 0])[top_k]
            active = active[unexpanded[active].any(axis=1)]
        return candidates

    def _choose_neighbours(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Select diverse neighbours, preferring candidates closer to the node than to any already selected."""
        scores = self._scores(self.vectors[nodes], candidates)
        nearest_first = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)
        candidates = candidates[nearest_first]
        scores = scores[nearest_first]
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        is_dominated = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_dominated[:, i + 1 :] |= (
                ~is_dominated[:, i, None] & dominates[:, i, i + 1 :]
            )
        selected = np.argsort(is_dominated, axis=1, kind="stable")[:, : layer.shape[1]]
        layer[nodes] = np.take_along_axis(candidates, selected, axis=1)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges to new nodes. Each neighbour considers only the nearest ones, up to its maximum degree."""
        targets = layer[nodes].ravel()
        sources = np.repeat(nodes, layer.shape[1])
        targets, sources = targets[targets >= 0], sources[targets >= 0]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[targets], self.vectors[sources]),
                targets,
            )
        )
        targets, rows, counts = np.unique(
            targets[order], return_inverse=True, return_counts=True
        )
        candidates = np.full((len(targets), min(counts.max(), layer.shape[1])), -1)
        ranks = concat_ranges(0, counts)
        within_limit = ranks < candidates.shape[1]
        candidates[rows[within_limit], ranks[within_limit]] = sources[order][
            within_limit
        ]
        for start in range(0, len(targets), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            self._choose_neighbours(
                layer,
                targets[batch],
                np.hstack([layer[targets[batch]], candidates[batch]]),
            )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
            -np.inf,
        )
