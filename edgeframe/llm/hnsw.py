"""Per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, TPAMI 2020).

Adjacency lists are stored in one flat array. Each node has ``2 * degree`` slots for the base layer,
followed by ``degree`` for each upper layer it belongs to; unused slots hold -1. Nodes are numbered
by descending level, so node 0 is the entry point. Searches and insertions run in batches, with each
step vectorized over the whole batch.
"""

from dataclasses import dataclass

import numpy as np

from edgeframe.llm.vectors import rowwise_dot

NO_NODE = -1
BATCH_SIZE = 256

_EXPANDED_PER_STEP = 4
# A beam entry packs distance bits, node id and an expanded flag into an int that sorts by distance.
_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph over unit vectors.

    Node i has the vector ``units[i]`` and the neighbors ``links[offsets[i]:offsets[i + 1]]``.
    """

    units: np.ndarray
    links: np.ndarray
    offsets: np.ndarray
    degree: int

    @classmethod
    def build(
        cls, unit_vectors: np.ndarray, degree: int, beam_width: int, seed: int
    ) -> "Graph":
        """Build a graph from distinct unit vectors, which should be in random order."""
        samples = np.random.default_rng(seed).exponential(
            1 / np.log(degree), len(unit_vectors)
        )
        levels = np.sort(samples.astype(np.int64))[::-1]
        offsets = np.append(0, np.cumsum((levels + 2) * degree))
        graph = cls(
            unit_vectors, np.full(offsets[-1], NO_NODE, np.int32), offsets, degree
        )
        start = 1
        while start < len(unit_vectors):
            stop = min(start + BATCH_SIZE, np.count_nonzero(levels >= levels[start]))
            graph._insert(np.arange(start, stop), levels[start], beam_width)
            start = stop
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's approximate neighbors, nearest first and padded with ``NO_NODE``."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for layer in self._layers():
            nearest = self._search_layer(
                queries, nearest, layer, 1 if layer else beam_width
            )
        return nearest

    def _layers(self) -> range:
        return range(self.offsets[1] // self.degree - 2, -1, -1)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = layer + 1 if layer else 0
        stop = layer + 2
        return self.offsets[nodes, None] + np.arange(
            start * self.degree, stop * self.degree
        )

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        n_nodes = len(self.units)
        is_visited = np.zeros(len(queries) * n_nodes, bool)
        beam = np.full((len(queries), beam_width), _EMPTY_KEY)
        query_idx = np.arange(len(queries))
        frontier = entry_points
        while len(query_idx):
            visits = (query_idx[:, None] * n_nodes + frontier)[frontier != NO_NODE]
            visits = np.sort(visits[~is_visited[visits]])
            visits = visits[np.diff(visits, prepend=-1) > 0]
            is_visited[visits] = True
            query_idx, node = np.divmod(visits, n_nodes)
            distance = np.abs(
                1 - rowwise_dot(queries.take(query_idx, 0), self.units.take(node, 0))
            )
            keys = distance.view(np.int32).astype(np.int64) << 32 | node << 1
            is_closer = keys < beam[query_idx, -1]
            new_keys = _to_padded_matrix(
                query_idx[is_closer], keys[is_closer], len(queries), _EMPTY_KEY
            )
            beam = np.sort(np.hstack([beam, new_keys]))[:, :beam_width]

            is_unexpanded = beam & 1 == 0
            query_idx, beam_idx = np.nonzero(
                is_unexpanded & (is_unexpanded.cumsum(1) <= _EXPANDED_PER_STEP)
            )
            beam[query_idx, beam_idx] |= 1
            frontier = self.links[
                self._slots(_decode_node_ids(beam[query_idx, beam_idx]), layer)
            ]
        return np.where(beam == _EMPTY_KEY, NO_NODE, _decode_node_ids(beam))

    def _insert(self, nodes: np.ndarray, level: int, beam_width: int) -> None:
        unit_vectors = self.units[nodes]
        # Earlier nodes in this batch are not yet reachable in the graph, so compare them directly.
        is_earlier = np.tri(len(nodes), k=-1, dtype=bool)
        order = np.argsort(
            np.where(is_earlier, -unit_vectors @ unit_vectors.T, np.inf)
        )[:, : 2 * self.degree]
        batch_neighbors = np.where(
            np.take_along_axis(is_earlier, order, 1), nodes[order], NO_NODE
        )
        nearest = np.zeros((len(nodes), 1), np.int64)
        for layer in self._layers():
            nearest = self._search_layer(
                unit_vectors, nearest, layer, 1 if layer > level else beam_width
            )
            if layer <= level:
                neighbors = self._diverse(
                    nodes, np.hstack([nearest, batch_neighbors]), self.degree
                )
                self.links[self._slots(nodes, layer)[:, : self.degree]] = neighbors
                self._link_back(nodes, neighbors, layer)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbors: int
    ) -> np.ndarray:
        """Select the nearest candidates, skipping any closer to a selected one than to the node."""
        rows = np.arange(len(nodes))
        vectors = self.units[candidates]
        similarity = (vectors @ self.units[nodes, :, None])[..., 0]
        similarity[candidates == NO_NODE] = -np.inf
        pairwise_similarity = vectors @ vectors.transpose(0, 2, 1)
        selected = np.empty((len(nodes), max_neighbors), np.int64)
        for slot in range(max_neighbors):
            best = similarity.argmax(1)
            has_candidate = np.isfinite(similarity[rows, best])
            selected[:, slot] = np.where(has_candidate, candidates[rows, best], NO_NODE)
            similarity[pairwise_similarity[rows, best] > similarity] = -np.inf
            similarity[rows, best] = -np.inf
        return selected

    def _link_back(self, nodes: np.ndarray, neighbors: np.ndarray, layer: int) -> None:
        """Add reverse links from ``neighbors`` to ``nodes``, pruning lists that overflow."""
        row, slot = np.nonzero(neighbors != NO_NODE)
        order = np.argsort(neighbors[row, slot], kind="stable")
        targets, target_idx = np.unique(
            neighbors[row, slot][order], return_inverse=True
        )
        slots = self._slots(targets, layer)
        incoming = _to_padded_matrix(
            target_idx, nodes[row][order], len(targets), NO_NODE
        )
        merged = -np.sort(-np.hstack([self.links[slots], incoming]))
        capacity = slots.shape[1]
        n_links = (merged != NO_NODE).sum(1)
        overflowing = np.argsort(-n_links, kind="stable")[
            : np.count_nonzero(n_links > capacity)
        ]
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            candidates = merged[batch, : n_links[batch[0]]]
            merged[batch, :capacity] = self._diverse(
                targets[batch], candidates, capacity
            )
        self.links[slots] = merged[:, :capacity]


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFF_FFFF) >> 1


def _to_padded_matrix(
    row_idx: np.ndarray, values: np.ndarray, n_rows: int, padding: int
) -> np.ndarray:
    """Scatter values into the rows of a padded matrix. ``row_idx`` must be sorted ascending."""
    counts = np.bincount(row_idx, minlength=n_rows)
    matrix = np.full((n_rows, counts.max(initial=0)), padding)
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values
    return matrix
