"""Utilities for ragged arrays stored as a flat NumPy array plus offsets, where row i is
``flat[offsets[i]:offsets[i + 1]]``. This matches Arrow's memory layout, which minimizes copying.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

# Approximate bytes of text processed at once, to bound task memory and fit in the CPU cache.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(flat, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, about 10x faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def pack_lists(rows: list[list[int]]) -> pa.BinaryArray:
    """Pack each list into one binary value of little-endian uint32s."""
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return to_binary_array(
        np.fromiter(chain.from_iterable(rows), "<u4", offsets[-1]), offsets
    )


def expand_codes(
    dictionary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each code to the uint32s in its dictionary entry; return values and row offsets."""
    data, byte_offsets = flatten_bytes(dictionary.take(codes))
    return data.view("<u4"), byte_offsets[offsets] // 4


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance; return the codes and dictionary."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``size`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``size`` bytes, keeping each text intact."""
    return row_slices(flatten_bytes(texts)[1], size)
