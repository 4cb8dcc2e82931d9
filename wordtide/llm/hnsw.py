"""A hierarchical navigable small world (HNSW) index for one shard of vectors.

This follows Malkov and Yashunin (2018), with each step vectorized over a batch of queries. The
vectors arrive in random order, so a node's level can be derived from its index: every layer holds a
prefix of the layer below. Adjacency lists are padded with the node's own index.

A dense cluster of near-duplicates would saturate any beam that reaches it and hide the nodes beyond.
A vector inserted very close to an existing node therefore gets no edges. It is *anchored* to that
node, and becomes a candidate whenever a search comes close enough to its anchor.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The number of neighbours selected for a new node, and the size ratio between adjacent layers.
DEGREE = 16
MAX_DEGREE = 2 * DEGREE
BUILD_BEAM_WIDTH = 40
ANCHOR_COSINE = 0.9

MAX_BLOCK_QUERIES = 512
MAX_VISITED_BYTES = 32 << 20
MAX_GATHER_ELEMENTS = 4 << 20

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of float32 unit ``vectors``, with adjacency ``layers`` (top first) and ``anchors``."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    anchors: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Insert the vectors in batches. Each layer is a snapshot taken once its nodes are inserted."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > DEGREE:
            layer_sizes.insert(0, layer_sizes[0] // DEGREE)
        node_ids = np.arange(len(vectors), dtype=np.int32)
        adjacency = np.repeat(node_ids[:, None], MAX_DEGREE, axis=1)
        layers = []
        anchors = node_ids.copy()
        num_inserted = 1
        for size in layer_sizes:
            while num_inserted < size:
                graph = cls(vectors, [*layers, adjacency[:num_inserted]], anchors)
                batch = node_ids[
                    num_inserted : min(
                        size, 2 * num_inserted, num_inserted + graph.block_queries
                    )
                ]
                graph._insert(batch, adjacency)
                num_inserted += len(batch)
            layers.append(adjacency[:size].copy())
        # A ring through the bottom layer keeps it connected, so a wide enough beam is exhaustive.
        ring = node_ids.copy()
        unanchored = node_ids[anchors == node_ids]
        ring[unanchored] = np.roll(unanchored, -1)
        ring = np.where((adjacency == ring[:, None]).any(axis=1), node_ids, ring)
        return cls(vectors, [*layers[:-1], np.column_stack([adjacency, ring])], anchors)

    @property
    def block_queries(self) -> int:
        """The maximum number of queries per batch that keeps memory use bounded."""
        return max(
            1,
            min(
                MAX_BLOCK_QUERIES,
                MAX_VISITED_BYTES // len(self.vectors),
                self._gathered_lists,
            ),
        )

    @property
    def _gathered_lists(self) -> int:
        return max(1, MAX_GATHER_ELEMENTS // (MAX_DEGREE * self.vectors.shape[1]))

    @cached_property
    def _radii(self) -> np.ndarray:
        """The maximum angle between each node and any vector anchored to it."""
        cosines = np.ones(len(self.vectors), np.float32)
        np.minimum.at(
            cosines,
            self.anchors,
            np.einsum("ij,ij->i", self.vectors, self.vectors[self.anchors]),
        )
        return np.arccos(cosines)

    def candidates(self, queries: np.ndarray, min_cosine: float, beam: int) -> Pairs:
        """Yield (query index, vector index) pairs whose cosine similarity may be at least ``min_cosine``.

        Each pair is yielded once, in chunks of bounded size.
        """
        members = np.argsort(self.anchors, kind="stable")
        group_sizes = np.bincount(self.anchors)
        thresholds = np.cos(
            np.minimum(math.acos(max(min_cosine, -1)) + self._radii, math.pi)
        )
        group_ends = np.cumsum(group_sizes)
        chunk_size = self._gathered_lists * MAX_DEGREE
        for rows, nodes in self._reach(queries, thresholds, beam):
            pair_ends = np.cumsum(group_sizes[nodes])
            for start in range(0, pair_ends.max(initial=0), chunk_size):
                offsets = np.arange(start, min(start + chunk_size, pair_ends[-1]))
                pair_idx = np.searchsorted(pair_ends, offsets, side="right")
                yield rows[pair_idx], members[
                    group_ends[nodes[pair_idx]] - (pair_ends[pair_idx] - offsets)
                ]

    def _reach(self, queries: np.ndarray, thresholds: np.ndarray, beam: int) -> Pairs:
        """Run a range search, yielding the (query, node) pairs found to meet the node's cosine threshold.

        Beam search locates each query's neighbourhood. From there, edges are followed as long as they
        stay within it, so the number of matches is not limited by the beam width.
        """
        for start in range(0, len(queries), self.block_queries):
            batch = queries[start : start + self.block_queries]
            nodes, cosines = self._nearest(batch, beam)
            rows, cols = np.nonzero(cosines >= thresholds[nodes])
            visited = np.zeros((len(batch), len(self.vectors)), bool)
            frontier = [np.stack([rows, nodes[rows, cols]])]
            visited[*frontier[0]] = True
            while frontier:
                (rows, nodes), remaining = np.hsplit(
                    frontier.pop(), [self._gathered_lists]
                )
                yield start + rows, nodes
                flat_idx = (
                    rows[:, None] * len(self.vectors) + self.layers[-1][nodes]
                ).ravel()
                rows, nodes = np.divmod(
                    np.unique(flat_idx[~visited.ravel()[flat_idx]]), len(self.vectors)
                )
                visited[rows, nodes] = True
                in_range = (
                    np.einsum("ij,ij->i", batch[rows], self.vectors[nodes])
                    >= thresholds[nodes]
                )
                frontier += [
                    pairs
                    for pairs in (
                        remaining,
                        np.stack([rows[in_range], nodes[in_range]]),
                    )
                    if pairs.size
                ]

    def _nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Descend greedily through the upper layers, then run a beam search on the bottom layer."""
        entry_points = np.zeros(len(queries), np.int32)
        for adjacency in self.layers[:-1]:
            entry_points = self._search_layer(adjacency, queries, entry_points, 1)[0][
                :, 0
            ]
        return self._search_layer(self.layers[-1], queries, entry_points, beam)

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest nodes found for each query and their cosines; ``-inf`` marks unused entries."""
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(adjacency)), bool)
        visited[rows, entry_points] = True
        nodes = np.repeat(entry_points[:, None], beam, axis=1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entry_points])
        unexpanded = cosines.copy()
        while len(rows := rows[unexpanded[rows].max(axis=1) > -np.inf]):
            best = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best] = -np.inf
            neighbours = adjacency[nodes[rows, best]]
            neighbour_cosines = self._cosines(queries[rows], neighbours)
            neighbour_cosines[visited[rows[:, None], neighbours]] = -np.inf
            visited[rows[:, None], neighbours] = True
            top_k = np.argpartition(
                np.hstack([cosines[rows], neighbour_cosines]), -beam, axis=1
            )[:, -beam:]
            top_k += np.arange(len(rows))[:, None] * (beam + adjacency.shape[1])
            for current, new in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (unexpanded, neighbour_cosines),
            ):
                current[rows] = np.hstack([current[rows], new]).take(top_k)
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, batch: np.ndarray, adjacency: np.ndarray) -> None:
        """Connect new nodes to their nearest neighbours and to each other, then add the reverse edges."""
        nearest, cosines = self._nearest(self.vectors[batch], BUILD_BEAM_WIDTH)
        is_unanchored = self._anchor(batch, nearest, cosines)
        batch = batch[is_unanchored]
        nearest = nearest[is_unanchored]
        cosines = cosines[is_unanchored]
        peers = batch[
            np.argsort(self.vectors[batch] @ self.vectors[batch].T, axis=1)[
                :, -DEGREE // 2 :
            ]
        ]
        candidates = np.hstack(
            [np.where(cosines > -np.inf, nearest, batch[:, None]), peers]
        )
        adjacency[batch, :DEGREE] = self._diverse(batch, candidates, DEGREE)

        sources = np.repeat(batch, DEGREE)
        targets = adjacency[batch, :DEGREE].ravel()
        is_new = (sources != targets) & (adjacency[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        round_ids, cols = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), DEGREE // 2
        )
        for round_id in np.unique(round_ids):
            in_round = round_ids == round_id
            nodes, rows = np.unique(targets[in_round], return_inverse=True)
            incoming = np.repeat(nodes[:, None], DEGREE // 2, axis=1)
            incoming[rows, cols[in_round]] = sources[in_round]
            adjacency[nodes] = self._trimmed(
                nodes, np.hstack([adjacency[nodes], incoming])
            )

    def _anchor(
        self, batch: np.ndarray, nearest: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Anchor new vectors to nearby nodes or earlier batch members, and return the unanchored mask."""
        has_anchor = cosines.max(axis=1) >= ANCHOR_COSINE
        self.anchors[batch[has_anchor]] = nearest[
            has_anchor, cosines[has_anchor].argmax(axis=1)
        ]
        if len(remaining := batch[~has_anchor]):
            first_match = (
                self.vectors[remaining] @ self.vectors[remaining].T >= ANCHOR_COSINE
            ).argmax(axis=1)
            self.anchors[remaining] = np.where(
                first_match[first_match] == first_match,
                remaining[first_match],
                remaining,
            )
        return self.anchors[batch] == batch

    def _trimmed(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each node's candidates, pruned to a diverse subset if they exceed ``MAX_DEGREE``."""
        padding_last = np.argsort(candidates == nodes[:, None], axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, padding_last, axis=1)
        overflow_rows = np.flatnonzero(candidates[:, MAX_DEGREE] != nodes)
        for start in range(0, len(overflow_rows), self.block_queries):
            rows = overflow_rows[start : start + self.block_queries]
            candidates[rows, :MAX_DEGREE] = self._diverse(
                nodes[rows], candidates[rows], MAX_DEGREE
            )
        return candidates[:, :MAX_DEGREE]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours per node, nearest first.

        A candidate is skipped if it is closer to an already selected neighbour than to the node.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, cosines)
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        selected = cosines > -np.inf
        for col in range(candidates.shape[1] - 1):
            selected[:, col + 1 :] &= ~(
                selected[:, col, None] & occludes[:, col, col + 1 :]
            )
        ranks = np.cumsum(selected, axis=1) - 1
        rows, cols = np.nonzero(selected & (ranks < k))
        neighbours = np.repeat(nodes[:, None], k, axis=1)
        neighbours[rows, ranks[rows, cols]] = candidates[rows, cols]
        return neighbours
