"""Compute token counts and token ids that exactly match the tokenizer library's output for whole texts.

The texts of an Arrow batch form one byte stream, which is split into segments at safe boundaries and processed
in batches of equal byte size, so one long text uses no more memory than many short ones. Most segments are
words already in the task's cache, and only cache misses are sent to the library.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull

from tillhouse.llm.arrays import CHUNK_BYTES, lengths_to_offsets, pack, row_sums, unpack
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.llm.workers import prepare, release_memory

# A task clears its segment cache above this many bytes, including Python's per-entry overhead.
_MEMORY_BYTES = 80 * 1024 * 1024
_ENTRY_BYTES = 130

# Limit the segments per call, because the library holds over 100 bytes for each token in a call.
_SEGMENTS_PER_CALL = 512


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, batch_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add or replace ``n_bytes`` and ``n_tokens`` without a shuffle. Only the counts leave the Python worker.

    BOS and EOS tokens are not counted, and special tokens within a text get the library's default handling.
    Both counts are 0 for a null text. Rows are counted independently, and all other columns are preserved.
    """
    vocabulary_bc = prepare(documents.sparkSession).sparkContext.broadcast(vocabulary)

    @arrow_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BatchTokenizer(vocabulary_bc.value, batch_bytes)) as tokenizer:
            for texts in batches:
                yield pa.array(tokenizer.lengths(texts))

    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_batch_tokens("text")}
    )


class BatchTokenizer:
    """Tokenizes the batches of one task, caching the token ids of each segment."""

    def __init__(self, vocabulary: Vocabulary, batch_bytes: int = CHUNK_BYTES) -> None:
        self.encoder = vocabulary.encoder()
        self.batch_bytes = batch_bytes
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0
        release_memory()

    def close(self) -> None:
        """Release the tokenizer and its segment cache before the worker's next task."""
        del self.encoder, self.known
        release_memory()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return sum(
            (lengths for lengths, _, _ in self._batches(texts)),
            np.zeros(len(texts), np.int64),
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        parts = [np.zeros(0, np.uint32)]
        total_lengths = np.zeros(len(texts), np.int64)
        for lengths, distinct_ids, segment_indices in self._batches(texts):
            parts.append(unpack(distinct_ids.take(segment_indices), np.uint32)[0])
            total_lengths += lengths
        return np.concatenate(parts), lengths_to_offsets(total_lengths)

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        """Yield each batch's token counts per text, token ids per distinct segment, and dictionary indices."""
        if self.encoder.prefix:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self.encoder.prefix),
            )
        data, offsets = unpack(texts)
        for bounds in self._segment_bounds(data, offsets):
            segments = pack(data, bounds).dictionary_encode()
            distinct_ids = self._encode(
                segments.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            lengths = np.diff(unpack(distinct_ids, np.uint32)[1])[
                segments.indices.to_numpy()
            ]
            yield row_sums(
                lengths, np.searchsorted(bounds[:-1], offsets)
            ), distinct_ids, segments.indices

    def _segment_bounds(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield segment boundaries per batch. Bytes after the last safe boundary carry over to the next batch."""
        padded, last_bound = np.pad(data, (2, 1)), 0
        for start in range(1, len(data) + 1, self.batch_bytes):
            is_boundary = self.encoder.safe_cuts(
                padded[start : start + self.batch_bytes + 2]
            )
            is_boundary[
                offsets[(offsets >= start) & (offsets < start + len(is_boundary))]
                - start
            ] = True
            bounds = np.concatenate(([last_bound], start + np.flatnonzero(is_boundary)))
            if len(bounds) > 1:
                yield bounds
                last_bound = bounds[-1]

    def _encode(self, segments: list[bytes]) -> pa.Array:
        if self.known_bytes > _MEMORY_BYTES:
            self.known, self.known_bytes = {}, 0
        packed = list(map(self.known.get, segments))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            encoded = self.encoder.encode(
                [segments[i].decode(errors="replace") for i in indices]
            )
            for i, ids in zip(indices, encoded):
                packed[i] = self.known[segments[i]] = array("I", ids).tobytes()
                self.known_bytes += _ENTRY_BYTES + len(segments[i]) + 4 * len(ids)
        return pa.array(packed, pa.large_binary())
