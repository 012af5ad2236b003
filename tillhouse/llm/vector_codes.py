"""Int8 scalar quantisation of vectors, used to prune most candidate pairs at a fraction of the shuffle cost."""

from __future__ import annotations

import numpy as np

_QUANTISATION_LEVELS = 127

# Allows for float32 rounding error in cosine similarities.
_SAFETY_MARGIN = 1e-3


def encode(vectors: np.ndarray) -> np.ndarray:
    """Quantise each vector to int8, scaled so that its largest absolute component is 127."""
    return np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * _QUANTISATION_LEVELS
    ).astype(np.int8)


def may_reach_cosine(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask over all code pairs, false only where the original vectors cannot reach the cosine threshold."""
    (left, left_error), (right, right_error) = _decode_unit_vectors(
        left
    ), _decode_unit_vectors(right)
    max_angle = min(np.arccos(threshold) + left_error + right_error, np.pi)
    return left @ right.T >= np.float32(np.cos(max_angle) - _SAFETY_MARGIN)


def _decode_unit_vectors(codes: np.ndarray) -> tuple[np.ndarray, float]:
    """Return unit vectors and their maximum angular error, given half a quantisation step in every component."""
    values = codes.astype(np.float32)
    norms = np.linalg.norm(values, axis=1, keepdims=True)
    sine = np.sqrt(codes.shape[1]) / 2 / norms.min(initial=np.inf)
    return values / norms, np.arcsin(sine) if sine < 1 else np.pi
