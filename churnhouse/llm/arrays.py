"""NumPy and Arrow array helpers for executor-side code."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, including the end. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Batch consecutive items into slices. A slice may exceed `target_size` by less than the size of its last item."""
    boundaries = find_run_boundaries((np.cumsum(sizes) - sizes) // target_size)
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Batch texts into slices of about `target_bytes` bytes to bound memory usage."""
    return slice_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), target_bytes
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
