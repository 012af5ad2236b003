"""Detect cliques of mutually similar vectors without pairwise comparisons.

Angles obey the triangle inequality, so any two vectors within half the threshold angle of the same centre meet
the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_CLIQUE = -1

# Maximum number of sampled vectors to try as clique seeds. This also bounds the number of centres.
_SEEDS = 1024

# Prevents rounding errors from linking a pair just below the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit-length clique ``centres`` and the minimum ``cosine`` similarity to a centre required for membership."""

    centres: np.ndarray
    cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float, min_members: float) -> Cliques:
        """Fit a centre to each cluster of at least ``min_members`` unit vectors in a shuffled sample."""
        min_cosine = np.sqrt((1 + threshold) / 2) + _EPSILON
        centres = []
        unassigned = np.ones(len(sample), bool)
        for seed in filter(unassigned.__getitem__, range(min(_SEEDS, len(sample)))):
            is_neighbour = unassigned & (sample @ sample[seed] >= max(threshold, 0))
            if np.count_nonzero(is_neighbour) < min_members:
                continue
            centre = sample[is_neighbour].sum(axis=0)
            centre /= np.linalg.norm(centre)
            is_member = unassigned & (sample @ centre >= min_cosine)
            if np.count_nonzero(is_member) >= min_members:
                centres.append(centre)
                unassigned &= ~is_member
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_cosine)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the clique index of each unit vector, or ``NO_CLIQUE``."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CLIQUE, np.int32)
        cosines = vectors @ self.centres.T
        return np.where(
            cosines.max(axis=1) >= self.cosine, cosines.argmax(axis=1), NO_CLIQUE
        ).astype(np.int32)

    def collapse(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors that belong to no clique, followed by the clique centres."""
        return np.vstack([vectors[self.assign(vectors) == NO_CLIQUE], self.centres])
