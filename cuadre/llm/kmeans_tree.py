"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014).

The tree stores centroids rather than the indexed vectors. It is fitted on a bounded sample and
shipped to the tasks that assign vectors to leaves or select the leaves to probe for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored as arrays indexed by node id. The root is 0; leaves have no ``children``.

    ``reach`` estimates the maximum offset of a node's vectors from its centroid along any single
    direction, so high-variance nodes are expanded before compact ones whose centroid scores the same.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(0)
        nodes = [np.arange(len(sample))]
        centroids = []
        reach = []
        children = []
        for indices in nodes:
            vectors = sample[indices]
            centroids.append(vectors.mean(axis=0))
            reach.append(np.sqrt(2 * np.log(len(indices)) * vectors.var(axis=0).mean()))
            labels = _kmeans(
                vectors, min(branching, ceil(len(indices) / leaf_size)), rng
            )
            clusters = [indices[labels == label] for label in np.unique(labels)]
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(nodes), len(nodes) + len(clusters)))
            nodes.extend(clusters)
        return cls(np.array(centroids), np.array(reach), children)

    @property
    def leaf_count(self) -> int:
        return sum(not child_ids for child_ids in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by greedily descending to the nearest centroid."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        queue = [(0, np.arange(len(vectors)))]
        for node, indices in queue:
            leaf_ids[indices] = node
            if child_ids := self.children[node]:
                nearest = _assign_nearest_centroid(
                    vectors[indices], self.centres[child_ids.start : child_ids.stop]
                )
                queue.extend(
                    (child_ids[i], indices[nearest == i]) for i in np.unique(nearest)
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, expanding the node with the highest estimated inner product first."""
        norm = np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            node = heappop(heap)[1]
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query + norm * self.reach[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heappush(heap, entry)
            else:
                yield node


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label, using k-means++ initialisation and Lloyd's algorithm."""
    centroids = vectors[:1]
    sq_distances = np.full(len(vectors), np.inf)
    for _ in range(n_clusters - 1):
        sq_distances = np.minimum(
            sq_distances, ((vectors - centroids[-1]) ** 2).sum(axis=1)
        )
        if 0 < sq_distances.sum() < np.inf:
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=sq_distances / sq_distances.sum())]
            )
    labels = _assign_nearest_centroid(vectors, centroids)
    for _ in range(_LLOYD_ITERATIONS):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        prev_labels, labels = labels, _assign_nearest_centroid(vectors, centroids)
        if (prev_labels == labels).all():
            break
    return labels


def _assign_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(axis=1)
