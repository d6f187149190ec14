"""Shifted Hilbert curves over random projections of unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES, BITS = 16, 8

# Maximum shift of a curve's grid, as a fraction of the coordinate range.
_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Return the Hilbert index of each cell as big-endian bytes.

    ``cells`` has shape (axis, point) and holds unsigned ``bits``-bit coordinates. Uses the algorithm from Skilling,
    "Programming the Hilbert curve".
    """
    cells = cells.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in cells:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (cells[0] ^ axis) & (low_mask ^ invert_mask)
            cells[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([cells >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=0), axis=0).T


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each with its own grid shift and ``AXES`` directions scaled by the data's standard deviation."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> Curves:
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        u, _, vh = np.linalg.svd(
            rng.normal(size=(num_curves, AXES, sample.shape[1])), full_matrices=False
        )
        directions = u @ vh
        std_devs = np.stack(
            [(basis @ sample.T).std(axis=1, keepdims=True) for basis in directions]
        )
        return cls(
            centre,
            directions / np.maximum(std_devs, 1e-9),
            rng.uniform(0, _SHIFT, (num_curves, AXES, 1)),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys as rows of bytes, ordered by curve and then by vector."""
        # Approximate the normal CDF so that points are distributed about evenly over the cells of each axis.
        cdf = 0.5 + 0.5 * np.tanh(
            0.85 * self.projections @ (unit_vectors - self.centre).T
        )
        cells = (cdf + self.shifts) / (1 + _SHIFT) * ((1 << BITS) - 1)
        return hilbert_keys(np.concatenate(cells, axis=1))
