"""Words inside a task. A word is a run of anything but ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import lengths_to_offsets, row_sums, run_starts, unpack


def count_words(texts: pa.Array) -> pa.Array:
    """The number of words of each text."""
    data, offsets = unpack(texts)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return pa.array(
        np.diff(
            np.searchsorted(
                np.flatnonzero(inside & run_starts(inside, offsets)), offsets
            )
        )
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word with A-Z in lower case, and the offsets of the texts."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    parts = split.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.dictionary_encode()
    distinct = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return distinct[encoded.indices.to_numpy()[is_word]], lengths_to_offsets(
        row_sums(is_word, split.offsets.to_numpy())
    )
