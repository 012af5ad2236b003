"""Array helpers for work inside a task.

Values of several rows lie in one flat array, with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text is worked on at once. Temporary arrays take some dozen times as much.
CHUNK_BYTES = 2 * 1024 * 1024

# The golden ratio in 64 bits, an odd multiplier for rolling hashes.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def unpack(
    rows: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries as flat values of ``dtype``, and their offsets. A null row is empty."""
    rows = pc.fill_null(rows.cast(pa.large_binary()), b"")
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary per row, without copying the values."""
    ends = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(values)]
    )


def unpack_matrix(
    rows: pa.Array | pa.ChunkedArray, dtype: type | str, width: int
) -> np.ndarray:
    """Binaries of equal length as the rows of a matrix."""
    return unpack(rows, dtype)[0].reshape(-1, width)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """One binary per row of a matrix."""
    return pack(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def as_lists(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """One list per row of flat values, or of a matrix."""
    offsets = (
        np.arange(len(values) + 1) * values.shape[1] if offsets is None else offsets
    )
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values.ravel())


def as_structs(**fields: pa.Array | np.ndarray) -> pa.Array:
    """One struct per row of the named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def run_starts(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Whether each value differs from the one before it, or is the first of its row."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    if offsets is not None:
        starts[offsets[offsets < len(values)]] = True
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that spreads every bit over all others (SplitMix64's finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about ``WORKING_BYTES`` together, each time with the row of the first."""
    offsets, first = unpack(texts)[1], 0
    while first < len(texts):
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1,
        )
        yield first, texts[first:stop]
        first = stop


def iter_ngram_windows(
    symbols: np.ndarray, offsets: np.ndarray, length: int, begin: int, end: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The gram that ends at each symbol and at each row's ``end`` mark, a bounded window at a time.

    A row's first grams are padded with ``begin``. Each window is a matrix of grams, a mask of those that
    lie within one row, and the offsets of all rows among the masked grams.
    """
    marks = np.tile([begin] * (length - 1) + [end], len(offsets) - 1)
    places = np.column_stack([offsets[:-1]] * (length - 1) + [offsets[1:]]).ravel()
    stream = np.insert(symbols, places, marks)
    waiting = offsets + np.arange(len(offsets))
    for start in range(0, len(stream) - length + 1, CHUNK_BYTES):
        grams = np.lib.stride_tricks.sliding_window_view(
            stream[start : start + CHUNK_BYTES + length - 1], length
        )
        whole = grams[:, -1] != begin
        count = np.count_nonzero(whole)
        yield grams, whole, np.clip(waiting, 0, count)
        waiting = waiting - count
