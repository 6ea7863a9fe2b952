"""Ragged array utilities. Segment i of a flat array is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit dtype. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists become empty segments."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack segments into an Arrow binary array, which Spark can transfer without per-element serialization."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array. The array must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
