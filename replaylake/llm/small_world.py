"""Hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) over one shard's unit vectors.

Searches and insertions are batched so that all the work is vectorized.

Near-duplicates would use all their links on each other and fill the beam of any nearby search, so searches could
neither reach nor leave them. A vector with a near-duplicate in the graph is therefore not linked, but added to the
cluster of that node, its *hub*. A search that gets close to a hub also scans its cluster members.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from replaylake.llm.batches import lengths_to_offsets, positions_within_runs

_MAX_INSERT_BATCH = 512

# A beam entry packs the distance, the node and a low bit that is set once the node has been expanded, so entries sort
# by distance. An empty entry has infinite distance, node 0 and the expanded bit set.
_EMPTY_ENTRY = (int(np.float32(np.inf).view(np.int32)) << 32) | 1


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index. ``layers`` holds, top layer first, the links of a prefix of the nodes. Self-links are padding.

    ``hubs`` maps each vector to the hub of its near-duplicate cluster, or to itself. A member's cosine similarity to
    its hub is safely above ``threshold``, the similarity that searches look for.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    hubs: np.ndarray
    threshold: float

    @classmethod
    def build(
        cls, vectors: np.ndarray, threshold: float, degree: int, beam: int
    ) -> "SmallWorld":
        """Index vectors, which must be in random order. Each node creates ``degree`` links and keeps up to double."""
        graph = cls(vectors, [], np.arange(len(vectors)), threshold)
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        links = np.zeros((1, 2 * degree), np.int32)
        for size in reversed(layer_sizes):
            num_inserted = len(links)
            links = np.vstack(
                [
                    links,
                    np.arange(num_inserted, size, dtype=np.int32)[:, None].repeat(
                        2 * degree, axis=1
                    ),
                ]
            )
            graph.layers.append(links)
            while num_inserted < size:
                batch = np.arange(
                    num_inserted,
                    min(
                        size,
                        num_inserted + min(num_inserted // 4 + 1, _MAX_INSERT_BATCH),
                    ),
                )
                graph._insert(batch, degree, beam)
                num_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, entry_points: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first and padded with -1.

        The search starts at the top layer, unless ``entry_points`` into the bottom layer are given. If the beam is at
        least as wide as the graph, brute force returns every node, reachable or not. A hub close enough to the query
        is replaced by the nearest member of its cluster.
        """
        if beam >= len(self.vectors):
            return np.argsort(-queries @ self.vectors.T, axis=1)
        neighbours = self._descend(
            queries, beam, None if entry_points is None else self.hubs[entry_points]
        )
        in_range = self._cosines(neighbours, queries) >= np.cos(
            min(2 * np.arccos(self.threshold), np.pi)
        )
        query_idx, rank = np.nonzero(
            in_range & np.isin(neighbours, np.flatnonzero(np.bincount(self.hubs) > 1))
        )
        matched_hubs = neighbours[query_idx, rank]
        for hub in np.unique(matched_hubs):
            members = np.flatnonzero(self.hubs == hub)
            hub_mask = matched_hubs == hub
            neighbours[query_idx[hub_mask], rank[hub_mask]] = members[
                (queries[query_idx[hub_mask]] @ self.vectors[members].T).argmax(axis=1)
            ]
        return neighbours

    def relatives(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``nodes`` and the other members of each node's cluster."""
        by_hub, starts = self._families
        sizes = starts[self.hubs[nodes] + 1] - starts[self.hubs[nodes]]
        positions = np.arange(len(nodes)).repeat(sizes)
        members = by_hub[
            starts[self.hubs[nodes[positions]]] + positions_within_runs(sizes)
        ]
        return (
            positions[members != nodes[positions]],
            members[members != nodes[positions]],
        )

    @cached_property
    def _families(self) -> tuple[np.ndarray, np.ndarray]:
        """Vector indices sorted by hub, and each hub's start offset. Only valid once the graph is fully built."""
        return np.argsort(self.hubs, kind="stable"), lengths_to_offsets(
            np.bincount(self.hubs, minlength=len(self.hubs))
        )

    def _descend(
        self, queries: np.ndarray, beam: int, entry_points: np.ndarray | None = None
    ) -> np.ndarray:
        if entry_points is None:
            entry_points = np.zeros(len(queries), np.int64)
            for links in self.layers[:-1]:
                entry_points = self._search_layer(links, queries, entry_points, 1)[:, 0]
        return self._search_layer(self.layers[-1], queries, entry_points, beam)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        results = np.empty((len(queries), beam), np.int64)
        visited = np.zeros(len(queries) * len(links), bool)
        active = np.arange(len(queries))
        beams = np.full_like(results, _EMPTY_ENTRY)
        nodes = entry_points[:, None]
        while len(active):
            visit_idx = active[:, None] * len(links) + nodes
            distance = 2 - self._cosines(nodes, queries[active])
            candidates = np.where(
                visited.take(visit_idx),
                _EMPTY_ENTRY,
                distance.view(np.int32).astype(np.int64) << 32 | nodes << 1,
            )
            visited[visit_idx] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1, kind="stable")[
                :, :beam
            ]
            nearest_unexpanded = (beams & 1).argmin(axis=1)
            has_unexpanded = beams[np.arange(len(active)), nearest_unexpanded] & 1 == 0
            results[active[~has_unexpanded]] = beams[~has_unexpanded]
            active = active[has_unexpanded]
            beams = beams[has_unexpanded]
            expanded = np.arange(len(active)), nearest_unexpanded[has_unexpanded]
            beams[expanded] |= 1
            nodes = links[(beams[expanded] & 0xFFFFFFFF) >> 1]
        return np.where(results == _EMPTY_ENTRY, -1, (results & 0xFFFFFFFF) >> 1)

    def _cosines(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        neighbours = self._descend(self.vectors[batch], beam)
        self._choose_hubs(batch, neighbours[:, 0])
        batch, neighbours = (
            batch[self.hubs[batch] == batch],
            neighbours[self.hubs[batch] == batch],
        )
        links = self.layers[-1]
        batch_vectors = self.vectors[batch]
        batch_neighbours = batch[
            np.argsort(-batch_vectors @ batch_vectors.T, axis=1)[:, : degree // 2]
        ]
        selected = self._diverse(
            batch,
            np.hstack(
                [np.where(neighbours < 0, batch[:, None], neighbours), batch_neighbours]
            ),
            degree,
        )
        links[batch, :degree] = selected
        sources = np.tile(batch, degree)
        targets = selected.T.ravel()
        missing_backlinks = np.flatnonzero(
            (links[targets] != sources[:, None]).all(axis=1)
        )
        missing_backlinks = missing_backlinks[
            np.argsort(targets[missing_backlinks], kind="stable")
        ]
        targets, row, counts = np.unique(
            targets[missing_backlinks], return_inverse=True, return_counts=True
        )
        column = positions_within_runs(counts)
        incoming = targets[:, None].repeat(degree, axis=1)
        incoming[row[column < degree], column[column < degree]] = sources[
            missing_backlinks
        ][column < degree]
        candidates = np.hstack([links[targets], incoming])
        is_valid = candidates != targets[:, None]
        candidates = np.take_along_axis(
            candidates, np.argsort(~is_valid, axis=1, kind="stable"), axis=1
        )
        links[targets], candidate_counts = candidates[:, : 2 * degree], is_valid.sum(
            axis=1
        )
        if (needs_pruning := candidate_counts > 2 * degree).any():
            links[targets[needs_pruning]] = self._diverse(
                targets[needs_pruning],
                candidates[needs_pruning, : candidate_counts.max()],
                2 * degree,
            )

    def _choose_hubs(self, batch: np.ndarray, nearest: np.ndarray) -> None:
        """Assign each near-duplicate in the batch to a hub: an existing graph node or an earlier node in the batch."""
        batch_vectors = self.vectors[batch]
        duplicate_threshold = 1 - 0.9 * (1 - self.threshold)
        self.hubs[batch] = np.where(
            self._cosines(nearest[:, None], batch_vectors)[:, 0] >= duplicate_threshold,
            nearest,
            batch,
        )
        is_duplicate = np.triu(
            batch_vectors @ batch_vectors.T >= duplicate_threshold, 1
        )
        for i in np.flatnonzero(is_duplicate.any(axis=1)):
            if self.hubs[batch[i]] == batch[i]:
                self.hubs[batch[is_duplicate[i] & (self.hubs[batch] == batch)]] = batch[
                    i
                ]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, most: int
    ) -> np.ndarray:
        """Select, nearest first, up to ``most`` candidates closer to their node than to any already selected one."""
        cosines = self._cosines(candidates, self.vectors[nodes])
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        is_selected = candidates != nodes[:, None]
        for column in range(candidates.shape[1] - 1):
            is_selected[:, column + 1 :] &= ~(
                is_selected[:, column, None] & dominates[:, column, column + 1 :]
            )
        top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(
            np.where(is_selected, candidates, nodes[:, None]), top_indices, 1
        )
