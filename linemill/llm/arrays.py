"""Arrow and numpy helpers for the code that runs inside tasks.

A *ragged* array is a flat array of values with ``bounds``: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger than their input text.
SLICE_BYTES = 1 << 20

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to the bounds of a ragged array."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each row of a ragged array. Empty rows reduce to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = operation.reduceat(values, bounds[:-1][non_empty], axis=0)
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def rank_within_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order, each key's group offset in that order, and its 0-based rank within the group."""
    order = np.argsort(keys, kind="stable")
    runs = run_bounds(keys[order])
    group_start, rank = np.empty((2, len(keys)), np.int64)
    group_start[order], rank[order] = np.repeat(
        runs[:-1], np.diff(runs)
    ), concat_ranges(0, np.diff(runs))
    return order, group_start, rank


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a list column. Nulls are treated as empty lists."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), lengths_to_bounds(lengths)


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark transfers without per-element overhead."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary or string column. Nulls are treated as empty."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def even_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows of the given sizes into slices that each total about ``target_size``."""
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // target_size)
    ):
        yield slice(start, stop)


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into slices of about ``slice_bytes``. Individual texts are never split."""
    return even_slices(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, slice_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by an integer column at each key change. A key may span consecutive output batches."""
    for batch in batches:
        keys = np.asarray(batch[key])
        for start, stop in pairwise(run_bounds(keys)):
            yield int(keys[start]), batch[start:stop]
