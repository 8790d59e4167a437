"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus per-row sizes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def element_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all rows."""
    offsets = row_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes in order of appearance, and the first index of each distinct value."""
    codes = pd.factorize(values)[0]
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column with ``sizes[i]`` consecutive elements in row ``i``."""
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(row_offsets(sizes) * element_bytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row sizes, treating null as empty."""
    rows = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // np.dtype(dtype).itemsize


def iter_row_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole rows. Each may exceed ``max_bytes``, but by less than its last row."""
    starts = row_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(column)]))
