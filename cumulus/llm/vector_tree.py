"""A tree of clusters of vectors, searched from the most promising cluster on."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

BRANCHES = 8
STEPS = 10


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors' directions, in single precision."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _clusters(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """k-means: the cluster of each point."""
    centres = points[rng.choice(len(points), min(BRANCHES, len(points)), replace=False)]
    for _ in range(STEPS):
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    return nearest


class VectorTree:
    """Hierarchical k-means: a cluster with more than ``leaf_size`` of the points is split into up to eight."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        rng = np.random.default_rng(0)
        centres, self.children, members = [points.mean(axis=0)], [[]], [np.arange(len(points))]
        for node, own in enumerate(members):  # grows while it is read
            if len(own) <= leaf_size:
                continue
            cluster = _clusters(points[own], rng)
            parts = [part for c in range(BRANCHES) if len(part := own[cluster == c])]
            if len(parts) == 1:  # all points are alike
                continue
            self.children[node] = [*range(len(members), len(members) + len(parts))]
            members += parts
            centres += [points[part].mean(axis=0) for part in parts]
            self.children += [[] for _ in parts]
        self.centres = np.array(centres, dtype=np.float32)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest child at every node."""
        at = np.zeros(len(vectors), dtype=np.int64)
        for node, children in enumerate(self.children):  # a child always comes after its parent
            here = np.flatnonzero(at == node) if children else ()
            if len(here):
                own = self.centres[children]
                at[here] = np.array(children)[np.argmin((own ** 2).sum(axis=1) - 2 * vectors[here] @ own.T, axis=1)]
        return at

    def leaves_near(self, vectors: np.ndarray) -> Iterator[Iterator[int]]:
        """For each vector all leaves, best bin first: always the nearest cluster that any node on the way has left to open."""
        for start in range(0, len(vectors), 256):
            distances = (self.centres ** 2).sum(axis=1) - 2 * vectors[start:start + 256] @ self.centres.T
            for own in distances.tolist():
                yield self._best_bin_first(own)

    def _best_bin_first(self, distances: list[float]) -> Iterator[int]:
        queue = [(distances[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (distances[child], child))
