"""Inverted file index with product-quantised residuals (IVF-PQ).

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subvectors, each stored as the index of its nearest codeword (Jégou, Douze and Schmid,
"Product Quantization for Nearest Neighbor Search", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np

_N_CODEWORDS = 256
_POINTS_PER_CENTROID = 24
_LLOYD_ITERATIONS = 6


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse centroids and codebooks, where ``codewords[s, c]`` is codeword c of subspace s.

    ``spread`` is the square root of the explained variance ratio of the residuals' first principal
    component.
    """

    centres: np.ndarray
    codewords: np.ndarray
    spread: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, n_subspaces: int
    ) -> "ProductQuantiser":
        """Train on a randomly ordered ``sample``. ``n_subspaces`` must divide its dimension."""
        centres = _k_means(sample, n_lists)
        residuals = sample - centres[_nearest(sample, centres)]
        codewords = [
            _k_means(subvector, _N_CODEWORDS)
            for subvector in np.hsplit(residuals, n_subspaces)
        ]
        variances = np.linalg.eigvalsh(residuals.T @ residuals)
        spread = (
            math.sqrt(variances[-1] / variances.sum()) if variances[-1] > 0 else 1.0
        )
        return cls(centres, np.array(codewords), spread)

    def probes(
        self, rows: np.ndarray, radius: float, sigmas: float
    ) -> tuple[np.ndarray, ...]:
        """Return each row's assigned list and a mask of the lists to probe within ``radius``.

        If two rows are in different lists, their distances to the boundary sum to their separation
        along its normal, so one row is within half that separation. Probing up to half the radius
        therefore gives full recall. In practice only about ``spread`` of a distance projects onto
        any one direction, so ``sigmas`` times that is nearly always enough.
        """
        distances = _squared_distances(rows, self.centres)
        list_ids = distances.argmin(axis=1)
        margins = distances - distances.min(axis=1, keepdims=True)
        centre_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres).clip(0)
        )
        return list_ids, margins <= centre_distances * radius * min(
            1.0, sigmas * self.spread
        )

    def encode(
        self, rows: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of each row's residual and its reconstruction error."""
        subvectors = np.hsplit(rows - self.centres[list_ids], len(self.codewords))
        codes = list(map(_nearest, subvectors, self.codewords))
        errors = [
            subvector - codebook[code]
            for subvector, codebook, code in zip(subvectors, self.codewords, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def distances(
        self, rows: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes to unquantised ``rows`` by table lookup."""
        subvectors = np.hsplit(rows - self.centres[list_id], len(self.codewords))
        total = np.zeros((len(codes), len(rows)), np.float32)
        for subvector, codebook, code in zip(subvectors, self.codewords, codes.T):
            total += _squared_distances(
                codebook.astype(np.float32), subvector.astype(np.float32)
            )[code]
        return total


def _squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    distances = -2 * rows @ others.T
    distances += np.square(others).sum(axis=1)
    distances += np.square(rows).sum(axis=1, keepdims=True)
    return distances


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = np.array_split(rows, math.ceil(len(rows) * len(centres) / 2**18))
    return np.concatenate(
        [_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _k_means(rows: np.ndarray, n_clusters: int) -> np.ndarray:
    rows = rows[: n_clusters * _POINTS_PER_CENTROID]
    centres = rows[:n_clusters].copy()
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest(rows, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centres)) for column in rows.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
