"""Hilbert curve sort keys for projected vectors. Nearby vectors tend to get nearby keys."""

from dataclasses import dataclass

import numpy as np

# 12 axes of 5 bits each give a 60-bit key, which fits in a bigint.
_AXES, _BITS = 12, 5
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class ShiftedCurves:
    """A set of Hilbert curves, each with its own random projection and grid shift.

    Neighbours split by a cell boundary on one curve can stay close on another (Liao, Lopez
    and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves", 2001).
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> "ShiftedCurves":
        """Generate random curves, using ``sample`` only to centre and scale the axes."""
        rng = np.random.default_rng(seed)
        axes = np.linalg.qr(rng.normal(size=(n_curves, sample.shape[1], _AXES))).Q
        std = np.maximum((sample @ axes).std(axis=1, keepdims=True), 1e-6)
        shifts = rng.uniform(0, _MAX_SHIFT, std.shape)
        return cls(sample.mean(axis=0), axes / std, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return an array where ``keys[c, r]`` is the Hilbert index of vector r on curve c."""
        scaled = (1 + np.tanh((vectors - self.centre) @ self.projections)) / 2
        cells = (scaled + self.shifts) / (1 + _MAX_SHIFT) * 2**_BITS
        return np.array(
            [hilbert_keys(curve.astype(np.int64), _BITS) for curve in cells]
        )


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** n_bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert Curve", 2004.
    """
    axes = cells.T.copy()
    # From the highest bit down, reflect and swap the lower bits to match their cell's orientation.
    for level in reversed(range(1, n_bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_mask * level_bit
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(n_bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
