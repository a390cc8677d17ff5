"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, log, sqrt
from typing import Self

import numpy as np

from costloom.llm.arrays import first_occurrence_indices, factorize

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node id. The root is node 0, and leaves have no children."""

    centers: np.ndarray
    # Expected inner-product margin of a node's best vector over its center, for a unit-norm query.
    optimism: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Fit a tree by recursively clustering a sample.

        A node becomes a leaf once it has at most ``leaf_size`` vectors or they are all identical.
        """
        return cls._grow(sample, branching, leaf_size, splits_equal=False)[0]

    @classmethod
    def file(
        cls, vectors: np.ndarray, branching: int, leaf_size: int
    ) -> tuple[Self, np.ndarray]:
        """Return a tree with at most ``leaf_size`` vectors per leaf, and each vector's leaf id.

        Identical vectors that overflow a leaf are split across several leaves in input order.
        """
        return cls._grow(vectors, branching, leaf_size, splits_equal=True)

    @classmethod
    def _grow(
        cls, sample: np.ndarray, branching: int, leaf_size: int, splits_equal: bool
    ) -> tuple[Self, np.ndarray]:
        rng = np.random.default_rng(0)
        leaf_ids = np.zeros(len(sample), np.int64)
        node_rows = [np.arange(len(sample))]
        centers = []
        margins = []
        children = []
        for node, rows in enumerate(node_rows):
            vectors, leaf_ids[rows] = sample[rows], node
            centers.append(vectors.mean(axis=0))
            margins.append(sqrt(2 * log(len(rows)) * vectors.var(axis=0).mean()))
            num_clusters = min(branching, ceil(len(rows) / leaf_size))
            labels = _fit_kmeans(vectors, num_clusters, rng)
            clusters = [rows[labels == label] for label in np.unique(labels)]
            if len(clusters) == 1:
                clusters = (
                    np.array_split(rows, num_clusters)
                    if splits_equal and num_clusters > 1
                    else []
                )
            children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            node_rows.extend(clusters)
        return cls(np.array(centers), np.array(margins), children), leaf_ids

    @classmethod
    def from_arrays(
        cls, centers: np.ndarray, margins: np.ndarray, children: np.ndarray
    ) -> Self:
        """Deserialize a tree from the output of ``to_arrays``."""
        return cls(centers, margins, [range(*bounds) for bounds in children.tolist()])

    def to_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Serialize the tree to arrays that can be stored in a table."""
        bounds = [(child_ids.start, child_ids.stop) for child_ids in self.children]
        return self.centers, self.optimism, np.array(bounds)

    def grafted(self, subtrees: Mapping[int, Self]) -> Self:
        """Return a copy of this tree with the given leaves replaced by their subtrees."""
        centers = [self.centers]
        margins = [self.optimism]
        children = list(self.children)
        for leaf, subtree in subtrees.items():
            offset = len(children) - 1
            root_children, *descendant_children = (
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            )
            children[leaf] = root_children
            children.extend(descendant_children)
            centers.append(subtree.centers[1:])
            margins.append(subtree.optimism[1:])
        return type(self)(np.concatenate(centers), np.concatenate(margins), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest center at every level."""
        leaf_ids = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if (child_ids := self.children[node]) and len(rows):
                leaf_ids[rows] = child_ids.start + _nearest_centroids(
                    vectors[rows], self.centers[child_ids]
                )
                stack.extend(
                    (child, rows[leaf_ids[rows] == child]) for child in child_ids
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the node with the highest estimated inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centers[child_slice] @ query
                    + query_norm * self.optimism[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _nearest_centroids(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centers.T - (centers**2).sum(axis=1)).argmax(axis=1)


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    if num_clusters == 1:
        return np.zeros(len(vectors), np.int64)
    distinct_indices = first_occurrence_indices(factorize(vectors))
    labels = _nearest_centroids(
        vectors, vectors[rng.permutation(distinct_indices)[:num_clusters]]
    )
    for _ in range(_LLOYD_ITERATIONS):
        is_member = (np.flatnonzero(np.bincount(labels))[:, None] == labels).astype(
            np.float64
        )
        prev_labels = labels
        labels = _nearest_centroids(
            vectors, is_member @ vectors / is_member.sum(1)[:, None]
        )
        if np.array_equal(prev_labels, labels):
            break
    return labels
