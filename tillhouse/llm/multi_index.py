"""The inverted multi-index of Babenko and Lempitsky (2012).

Each half of a vector has its own codebook. A pair of codewords defines a cell, so two small codebooks produce a
fine grid, and the squared distance to a cell is the sum of the squared distances in the two halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 12

# Maximum number of vector-to-codeword distances held in memory at once.
_MAX_DISTANCES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class MultiIndex:
    """Equal-sized codebooks for the first (``front``) and second (``back``) halves of a vector."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Run k-means on each half of the sampled vectors."""
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(
            *(
                _fit_kmeans(half, min(num_codewords, len(sample)), rng)
                for half in halves
            )
        )

    @property
    def cells(self) -> int:
        """The number of cells in the index."""
        return len(self.front) * len(self.back)

    @property
    def dimension(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.front.shape[1] + self.back.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The queue holds
        the next unvisited cell of each row, and a row enters the queue when the previous row is first visited.
        """
        halves = np.split(vectors, [self.front.shape[1]], axis=1)
        distances = [
            _compute_ranking_distances(half, codebook)
            for half, codebook in zip(halves, (self.front, self.back))
        ]
        front_codes, back_codes = (
            np.argsort(half_distances, axis=1, kind="stable")
            for half_distances in distances
        )
        front_distances, back_distances = (
            np.sort(half_distances, axis=1) for half_distances in distances
        )
        back_distances = np.pad(
            back_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_indices = np.arange(len(vectors))
        visited_counts = np.zeros(front_distances.shape, np.int32)
        queue = front_distances + back_distances[:, :1]
        num_active_rows = 1
        for _ in range(self.cells):
            row = queue[:, :num_active_rows].argmin(axis=1)
            column = visited_counts[vector_indices, row]
            yield front_codes[vector_indices, row] * len(self.back) + back_codes[
                vector_indices, column
            ]
            visited_counts[vector_indices, row] += 1
            queue[vector_indices, row] = (
                front_distances[vector_indices, row]
                + back_distances[vector_indices, column + 1]
            )
            num_active_rows = max(num_active_rows, row.max(initial=0) + 2)

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return the ``num_cells`` nearest cells for each vector, starting with the cell it is assigned to."""
        blocks = _split_into_blocks(vectors, len(self.front))
        return np.concatenate(
            [
                np.column_stack(list(islice(self.traverse(block), num_cells)))
                for block in blocks
            ]
        )

    def probes_for(
        self,
        vectors: np.ndarray,
        cosine_threshold: float,
        target_recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the probes needed for ``target_recall`` on worst-case neighbours, exactly at the threshold."""
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= vectors * np.einsum("ij,ij->i", orthogonal, vectors)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbours = (
            cosine_threshold * vectors + np.sqrt(1 - cosine_threshold**2) * orthogonal
        )
        vector_cells, neighbour_cells = (
            self.nearest_cells(points, 1)[:, 0] for points in (vectors, neighbours)
        )
        is_retrieved = np.zeros(len(vectors), bool)
        for num_probes, (vector_probes, neighbour_probes) in enumerate(
            zip(self.traverse(vectors), self.traverse(neighbours)), 1
        ):
            is_retrieved |= (vector_probes == neighbour_cells) | (
                neighbour_probes == vector_cells
            )
            if is_retrieved.mean() >= target_recall:
                return num_probes
        return self.cells


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _compute_ranking_distances(block, centroids).argmin(axis=1)
                for block in _split_into_blocks(points, num_clusters)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _compute_ranking_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_blocks(points: np.ndarray, num_codewords: int) -> list[np.ndarray]:
    return np.array_split(
        points, 1 + len(points) * num_codewords // _MAX_DISTANCES_PER_BLOCK
    )
