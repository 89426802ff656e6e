"""A forest of random-projection trees, fitted on a sample and searched through one queue."""

from __future__ import annotations

import heapq

import numpy as np


class Forest:
    """Balanced trees whose nodes split vectors by a hyperplane.

    ``normals`` and ``offsets`` hold the inner nodes of each tree level by
    level: the children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``. A
    leaf is numbered from 0 in its tree.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth, inner = depth, (1 << depth) - 1
        self.normals = np.zeros((trees, inner, sample.shape[1]), np.float32)
        self.offsets = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                rows = members.pop(node)
                if len(rows) > 1:
                    # The direction between two members follows the data better than a free one.
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    normal = a - b
                else:
                    normal = rng.normal(size=sample.shape[1])
                length = np.linalg.norm(normal)
                normal = normal / length if length else rng.normal(size=sample.shape[1])
                side = sample[rows] @ normal
                cut = float(np.median(side)) if len(rows) else 0.0
                self.normals[tree, node], self.offsets[tree, node] = normal, cut
                right = side > cut
                if node < inner // 2:
                    members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree: one column for each tree."""
        found = np.zeros((len(vectors), len(self.normals)), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                margin = np.einsum("ij,ij->i", vectors, normals[node]) - offsets[node]
                node = 2 * node + 1 + (margin > 0)
            found[:, tree] = node - len(offsets)
        return found

    def search(self, vector: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs nearest to a vector, from all trees by one priority queue.

        A branch ranks by its narrowest margin on the way down: how far the
        vector lies on the wrong side, at worst. Leaves are taken until they
        hold ``wanted`` rows, counted by ``sizes``.
        """
        margins = self.normals @ vector - self.offsets
        inner = margins.shape[1]
        queue, found, rows = [(-np.inf, tree, 0) for tree in range(len(margins))], [], 0
        while queue and rows < wanted:
            rank, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (max(rank, abs(float(margin))), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node - inner))
            rows += sizes[tree, node - inner]
        return found
