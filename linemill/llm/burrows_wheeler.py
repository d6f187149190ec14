"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

This is the external-memory construction of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets"). The transform has one *row* per suffix, in sorted order, holding the
symbol that precedes that suffix. Iteration ``j`` inserts every string's suffix of length ``j``. It streams the
previous iteration's file into a new one while computing the insertion positions for the next iteration.

Suffixes with the same first symbol form a *bucket*. A file is a sequence of *blocks* of whole buckets, and only
one block is in memory at a time. Suffixes in different buckets have no common prefix, so the only state carried
between blocks is a count of each symbol.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from linemill.llm.arrays import lengths_to_bounds, run_bounds

# The symbol that precedes a whole string. Each string ends with its own sentinel, which sorts before all bytes.
END_SYMBOL = 0

BLOCK_ROWS = 1 << 18


class BwtRows(NamedTuple):
    """For each suffix in sorted order: its preceding symbol and its LCP with the previous suffix."""

    symbols: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert in one iteration, sorted by row, with their string index and LCPs with the adjacent rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def between(self, start: int, end: int) -> _Insertions:
        """Return the insertions in the block ``[start, end)``, with rows relative to ``start``."""
        in_block = slice(*np.searchsorted(self.rows, [start, end]))
        return _Insertions(
            self.strings[in_block],
            self.rows[in_block] - start,
            self.above[in_block],
            self.below[in_block],
        )


def transform(
    data: np.ndarray,
    bounds: np.ndarray,
    file_system: FileSystem,
    temp_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> BwtRows:
    """Compute the BWT of a ragged byte array. The distinct bytes are encoded as symbols starting at 1.

    Equal suffixes of different strings are ordered by string index. At most two files exist in ``temp_dir``
    at a time, with names unique to this call, and none remain after a successful call.
    """
    lengths = np.diff(bounds)
    byte_counts = np.bincount(data, minlength=1)
    bucket_sizes = np.append(len(lengths), byte_counts[byte_counts > 0])
    codes = np.append(np.cumsum(byte_counts > 0)[data], END_SYMBOL).astype(
        np.min_scalar_type(len(bucket_sizes) - 1)
    )
    first_buckets = run_bounds(lengths_to_bounds(bucket_sizes)[:-1] // block_rows)
    dtypes = codes.dtype, np.min_scalar_type(lengths.max(initial=0))
    path_prefix = f"{temp_dir}/{uuid.uuid4().hex}"

    def read_blocks(column: int, sizes: np.ndarray) -> Iterator[BwtRows]:
        """Yield the blocks of an iteration's file, then delete the file."""
        with file_system.open_input_stream(
            f"{path_prefix}-{column}", compression=None
        ) as file:
            for size in sizes:
                yield BwtRows(
                    *(
                        np.frombuffer(file.read_buffer(size * dtype.itemsize), dtype)
                        for dtype in dtypes
                    )
                )
        file_system.delete_file(f"{path_prefix}-{column}")

    string_ids = np.arange(len(lengths))
    insertions = _Insertions(
        string_ids, string_ids, np.zeros_like(string_ids), np.zeros_like(string_ids)
    )
    bucket_starts = lengths_to_bounds(
        np.where(np.arange(len(bucket_sizes)) == END_SYMBOL, bucket_sizes, 0)
    )
    blocks = [BwtRows(*(np.empty(0, dtype) for dtype in dtypes))] * (
        len(first_buckets) - 1
    )
    for column in range(lengths.max(initial=0) + 1):
        prev_symbols = np.where(
            lengths > column,
            codes.take(bounds[1:] - 1 - column, mode="clip"),
            END_SYMBOL,
        )
        symbol_counts = np.zeros_like(bucket_sizes)
        extended = []
        with file_system.open_output_stream(
            f"{path_prefix}-{column}", compression=None
        ) as file:
            for block, (start, end) in zip(
                blocks, pairwise(bucket_starts[first_buckets])
            ):
                block_insertions = insertions.between(start, end)
                block = _insert_suffixes(
                    block, block_insertions, prev_symbols[block_insertions.strings]
                )
                file.write(block.symbols)
                file.write(block.common)
                extended.append(
                    _extend_suffixes(block, block_insertions, symbol_counts)
                )
        blocks = read_blocks(column, np.diff(bucket_starts[first_buckets]))
        bucket_starts = lengths_to_bounds(np.append(len(lengths), symbol_counts[1:]))
        insertions = _placed(
            _Insertions(*map(np.concatenate, zip(*extended))),
            prev_symbols,
            bucket_starts,
        )
    return BwtRows(*map(np.concatenate, zip(*blocks)))


def _insert_suffixes(
    block: BwtRows, insertions: _Insertions, symbols: np.ndarray
) -> BwtRows:
    is_existing = np.ones(len(block.symbols) + len(symbols), bool)
    is_existing[insertions.rows] = False
    merged = np.empty(len(is_existing), block.symbols.dtype)
    lcp = np.empty(len(is_existing) + 1, block.common.dtype)
    merged[is_existing], merged[insertions.rows] = block.symbols, symbols
    lcp[:-1][is_existing], lcp[insertions.rows + 1], lcp[insertions.rows] = (
        block.common,
        insertions.below,
        insertions.above,
    )
    return BwtRows(merged, lcp[:-1])


def _extend_suffixes(
    block: BwtRows, insertions: _Insertions, symbol_counts: np.ndarray
) -> _Insertions:
    """Extend each inserted suffix by its preceding symbol, returning rows relative to that symbol's bucket.

    An extended suffix's neighbours come from the nearest rows with the same symbol. Its LCP with each is one
    plus the minimum LCP in between. Adds the block's symbols to ``symbol_counts`` in place.
    """
    symbol_order = np.argsort(block.symbols, kind="stable")
    symbol_bounds = np.append(
        np.searchsorted(
            block.symbols,
            np.arange(len(symbol_counts), dtype=block.symbols.dtype),
            sorter=symbol_order,
        ),
        len(symbol_order),
    )
    symbols = block.symbols[insertions.rows].astype(np.intp)
    start = symbol_bounds[symbols]
    end = symbol_bounds[symbols + 1]
    indices = _bisect(symbol_order, insertions.rows, start, end)
    ranks = symbol_counts[symbols] + indices - start
    symbol_counts += np.diff(symbol_bounds)

    lcp_above, lcp_below = np.ones((2, len(indices)), np.int64)
    has_above = indices > start
    has_below = indices + 1 < end
    lcp_above[has_above] += _range_minimum(
        block.common,
        symbol_order[indices[has_above] - 1] + 1,
        insertions.rows[has_above],
    )
    lcp_below[has_below] += _range_minimum(
        block.common,
        insertions.rows[has_below] + 1,
        symbol_order[indices[has_below] + 1],
    )
    return _Insertions(insertions.strings, ranks, lcp_above, lcp_below)


def _bisect(
    values: np.ndarray, targets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Binary search for the index of each target within its own sorted range ``values[start:end]``."""
    indices, last = start, end - 1
    for bit in reversed(range(int((end - start).max(initial=0)).bit_length())):
        candidates = np.minimum(indices + (1 << bit), last)
        indices = np.where(values[candidates] <= targets, candidates, indices)
    return indices


def _range_minimum(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range. Ranges are reduced in reverse so numpy skips the gaps."""
    endpoints = np.column_stack([first, last])[::-1].ravel()
    return np.minimum(np.minimum.reduceat(values, endpoints)[-2::-2], values[last])


def _placed(
    extended: _Insertions, prev_symbols: np.ndarray, bucket_starts: np.ndarray
) -> _Insertions:
    """Convert bucket-relative rows to global rows and drop strings that are fully inserted."""
    buckets = prev_symbols[extended.strings].astype(np.intp)
    rows = bucket_starts[buckets] + extended.rows
    lcp_above = extended.above * (extended.rows > 0)
    lcp_below = extended.below * (rows + 1 < bucket_starts[buckets + 1])
    active = np.flatnonzero(buckets != END_SYMBOL)
    order = active[np.argsort(rows[active])]
    return _Insertions(
        extended.strings[order], rows[order], lcp_above[order], lcp_below[order]
    )


def inverse_suffix_array(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array: for each byte position, the row of the suffix that starts there."""
    lengths = np.diff(bounds)
    lf_mapping = np.empty(len(symbols), np.min_scalar_type(len(symbols)))
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=lf_mapping.dtype
    )
    suffix_ranks = np.empty(bounds[-1], lf_mapping.dtype)
    string_ids = rows = np.arange(len(lengths))
    for column in range(lengths.max(initial=0)):
        is_active = lengths[string_ids] > column
        string_ids = string_ids[is_active]
        rows = lf_mapping[rows[is_active]]
        suffix_ranks[bounds[string_ids + 1] - 1 - column] = rows
    return suffix_ranks


def longest_repeats(bwt: BwtRows, bounds: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte position."""
    return np.maximum(bwt.common, np.roll(bwt.common, -1))[
        inverse_suffix_array(bwt.symbols, bounds)
    ]
