"""Split texts into segments so that identical byte windows fall in segments with the same anchor.

A window of ``width`` bytes contains ``choices`` k-grams, and the one with the minimum hash is its *anchor*
(Schleimer et al., "Winnowing"). Adjacent windows usually share an anchor, and together form a *segment*.
Every window belongs to exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    concat_ranges,
    lengths_to_row_indices,
    run_bounds,
)

_WINDOWS_AT_ONCE = 1 << 15
_POSITION_BITS = np.uint64((1 << 32) - 1)


class Segments(NamedTuple):
    """A ragged array of segments with per-text ``bounds``. ``uses`` counts each segment's distinct anchor positions."""

    anchor: np.ndarray
    anchor_start: np.ndarray
    start: np.ndarray
    length: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray


def split_segments(
    data: np.ndarray, bounds: np.ndarray, width: int, choices: int
) -> Segments:
    """Split a ragged byte array into segments. Each has fewer than ``2 * choices`` windows and depends only on its text."""
    run_starts, anchor_positions, anchors = _find_anchor_changes(data, width, choices)
    window_ends = bounds[1:] - width + 1
    first_runs = np.searchsorted(run_starts, bounds[:-1], side="right") - 1
    run_counts = np.where(
        window_ends > bounds[:-1],
        np.searchsorted(run_starts, window_ends) - first_runs,
        0,
    )
    text_idx = lengths_to_row_indices(run_counts)
    run_idx = concat_ranges(first_runs, run_counts)
    starts = np.maximum(run_starts[run_idx] - bounds[text_idx], 0)
    ends = (
        np.minimum(np.append(run_starts, len(data))[run_idx + 1], window_ends[text_idx])
        - bounds[text_idx]
        + width
        - 1
    )

    # In periodic text like "ababab", the same anchor is selected at a new position every few bytes. Merge these runs.
    merged_bounds = run_bounds(text_idx, anchors[run_idx], starts // choices)
    first = merged_bounds[:-1]
    last = merged_bounds[1:] - 1
    segment_counts = np.bincount(text_idx[first], minlength=len(run_counts))
    anchor_fields = (
        anchors[run_idx[first]],
        anchor_positions[run_idx[first]] - bounds[text_idx[first]],
    )
    return Segments(
        *anchor_fields,
        starts[first],
        ends[last] - starts[first],
        np.diff(merged_bounds),
        lengths_to_bounds(segment_counts),
    )


def _find_anchor_changes(data: np.ndarray, width: int, choices: int) -> np.ndarray:
    """Return the start, anchor position and anchor hash of each window at which the anchor position changes."""
    chunk_size = min(len(data), _WINDOWS_AT_ONCE + width - 1)
    bases = GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (np.cumprod(np.full(chunk_size, base)) for base in bases)
    powers *= GOLDEN_GAMMA
    positions = np.arange(chunk_size, dtype=np.uint64)
    anchor_bytes = width - choices + 1

    chunk_changes = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - width + 1, _WINDOWS_AT_ONCE):
        chunk = data[offset : offset + chunk_size]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= inverse_powers[: len(hashes)]
        window_minima = _sliding_minimum(
            hashes & ~_POSITION_BITS | positions[: len(hashes)], choices
        )
        run_starts = run_bounds(window_minima)[:-1]
        anchor_positions = (window_minima[run_starts] & _POSITION_BITS).view(np.int64)
        chunk_changes.append(
            np.stack(
                [
                    offset + run_starts,
                    offset + anchor_positions,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    changes = np.concatenate(chunk_changes, axis=1)
    return changes[:, run_bounds(changes[1])[:-1]]


def _sliding_minimum(values: np.ndarray, count: int) -> np.ndarray:
    window_size = 1
    while window_size < count:
        step = min(window_size, count - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values
