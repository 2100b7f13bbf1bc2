"""An array-backed forest of random-projection trees.

All trees are perfect binary trees of equal depth. Node 1 is the root, and node k has children 2k
and 2k+1. Leaf ids are consecutive across the whole forest, in tree order.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_FOREST_BYTES = 64 * 2**20

_SAMPLE_ROWS_PER_LEAF = 8


@dataclass(frozen=True)
class ProjectionForest:
    """The splitting hyperplane (unit normal and offset) of every internal node in each tree."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, seed: int) -> "ProjectionForest":
        """Build a forest from a sample of vectors.

        Each node is split at the median projection onto the line through two of its points, chosen
        at random.
        """
        dimensions = sample.shape[1]
        max_leaves = MAX_FOREST_BYTES // (trees * dimensions * sample.itemsize)
        depth = (
            max(min(len(sample) // _SAMPLE_ROWS_PER_LEAF, max_leaves), 1).bit_length()
            - 1
        )
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 2**depth, dimensions))
        offsets = np.zeros((trees, 2**depth))
        for tree in range(trees):
            points = rng.permutation(sample)[: len(sample) >> depth << depth]
            for level in range(depth):
                nodes = slice(2**level, 2 ** (level + 1))
                node_indices = np.arange(2**level)
                points = points.reshape(2**level, -1, dimensions)
                node_size = points.shape[1]
                first = rng.integers(node_size, size=2**level)
                second = (first + rng.integers(1, node_size, 2**level)) % node_size
                directions = points[node_indices, first] - points[node_indices, second]
                norms = np.linalg.norm(directions, axis=1, keepdims=True)
                np.divide(directions, norms, normals[tree, nodes], where=norms > 0)
                projections = np.einsum("npd,nd->np", points, normals[tree, nodes])
                offsets[tree, nodes] = np.median(projections, axis=1)
                points = points[node_indices[:, None], projections.argsort(axis=1)]
        return cls(normals, offsets)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.normals.shape[2]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        num_trees, leaves_per_tree = self.offsets.shape
        nodes = np.ones((num_trees, len(vectors)), np.int32)
        for node_ids, normals, offsets in zip(nodes, self.normals, self.offsets):
            for _ in range(leaves_per_tree.bit_length() - 1):
                node_ids += node_ids + (
                    np.einsum("vd,vd->v", vectors, normals[node_ids])
                    > offsets[node_ids]
                )
        return nodes.T + (np.arange(num_trees, dtype=np.int32) - 1) * leaves_per_tree

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using a priority queue shared by all trees.

        A branch's cost is the sum of the query's squared distances to the hyperplanes crossed to
        reach it. Only hyperplanes on traversed paths are evaluated, rather than the whole forest.
        """
        num_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(query.dot(self.normals[tree, node])) - self.offsets.item(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node
