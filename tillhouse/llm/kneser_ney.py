"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

Text is normalised to lower-case letters and marks, with each run of other characters collapsed to one space.
A model consists of two lookup tables sorted by 64-bit hash: the discounted probability of each n-gram, and the
backoff weight from each context to the next shorter one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    iter_ngram_windows,
    lengths_to_offsets,
    iter_chunks,
    row_sums,
    run_starts,
    mix64,
    unpack,
)

CODE_POINTS = sys.maxunicode + 1
_BEGIN, _END, _SPACE = 1, 2, 0x20


@dataclass(frozen=True)
class HashArray:
    """Lookup table stored as parallel arrays of sorted hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> HashArray:
        """Merge ``(hashes, values)`` pairs into one lookup table."""
        hashes, values = (np.concatenate(column) for column in zip(*parts))
        order = hashes.argsort()
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing hashes."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language."""

    discounted: HashArray
    fallback: HashArray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct highest-order n-grams. Lower orders use continuation counts."""
        discounted, backoff = [], []
        while ngrams.shape[1]:
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = np.clip(
                singletons / max(singletons + 2 * doubletons, 1), 0.1, 0.9
            )
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted.append(
                (_hash_ngrams(ngrams), (counts - discount) / totals[context_ids])
            )
            backoff.append((contexts, discount * np.bincount(context_ids) / totals))
            _, indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[indices, 1:]
        return cls(HashArray.of(discounted), HashArray.of(backoff))


def compute_ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given its context."""
    levels = []
    for start in reversed(range(ngrams.shape[1])):
        hashes, indices, inverse = np.unique(
            _hash_ngrams(ngrams[:, start:]), return_index=True, return_inverse=True
        )
        levels.append((hashes, _hash_ngrams(ngrams[indices, start:-1]), inverse))
    for model in models:
        probabilities = np.full(len(ngrams), 1 / CODE_POINTS)
        for hashes, contexts, inverse in levels:
            probabilities *= model.fallback.get(contexts, 1.0)[inverse]
            probabilities += model.discounted.get(hashes, 0.0)[inverse]
        yield probabilities


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its normalised length (0 if it has no letters)."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for start, chunk in iter_chunks(texts):
        characters, offsets, has_letter = _normalise_texts(chunk)
        chunk_rows = slice(start, start + len(chunk))
        for ngrams, ngram_ids, row_offsets in _iter_distinct_ngrams(
            characters, offsets, order
        ):
            for model_index, probabilities in enumerate(
                compute_ngram_probabilities(models, ngrams)
            ):
                bits[chunk_rows, model_index] -= row_sums(
                    np.log2(probabilities).take(ngram_ids), row_offsets, np.float64
                )
        bits[chunk_rows] /= np.diff(offsets)[:, None] + 1
        lengths[chunk_rows] = np.diff(offsets) * has_letter
    return bits, lengths


def count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's distinct n-grams, as rows of code points, and their counts."""
    for _, chunk in iter_chunks(texts):
        for ngrams, ngram_ids, _ in _iter_distinct_ngrams(
            *_normalise_texts(chunk)[:2], order
        ):
            yield ngrams, np.bincount(ngram_ids)


def _iter_distinct_ngrams(
    characters: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's distinct n-grams, the n-gram index at each position, and the per-text offsets."""
    for ngrams, is_valid, row_offsets in iter_ngram_windows(
        characters, offsets, order, _BEGIN, _END
    ):
        positions = np.flatnonzero(is_valid)
        ngram_ids, distinct_hashes = pd.factorize(
            _hash_ngrams(ngrams).take(positions), size_hint=1 << 16
        )
        distinct_positions = np.empty(len(distinct_hashes), np.int64)
        distinct_positions[ngram_ids] = positions
        yield ngrams[distinct_positions], ngram_ids, row_offsets


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.repeat(mix64(np.array([ngrams.shape[1] + 1], np.uint64)), len(ngrams))
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points, the per-text offsets, and whether each text contains a letter."""
    data, offsets = unpack(texts)
    decoded = [str(text, "utf-8", "replace") for text in np.split(data, offsets[1:-1])]
    offsets = lengths_to_offsets([len(text) for text in decoded])
    char_map, is_letter = _build_character_tables()
    characters = char_map[np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")]
    keep_mask = (characters != _SPACE) | run_starts(characters, offsets)
    num_dropped = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        characters[keep_mask],
        offsets - num_dropped,
        row_sums(is_letter[characters], offsets, np.bool_),
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its normalised form and to whether it is a letter."""
    all_characters = (
        np.arange(CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    letters, marks = (
        regex.findall(pattern, all_characters) for pattern in (r"\p{L}", r"\p{M}")
    )
    char_map = np.full(CODE_POINTS, _SPACE, np.uint32)
    is_letter = np.zeros(CODE_POINTS, bool)
    char_map[list(map(ord, letters + marks))] = [
        ord(character.lower()[0]) for character in letters + marks
    ]
    is_letter[list(map(ord, letters))] = True
    return char_map, is_letter
