"""Compute Hilbert curve keys for vectors under several random projections and shifts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

AXES = 12
BITS = 5

# Each query considers 2 ** _SPARE_AXES times as many candidate orthants as it has probes.
_SPARE_AXES = 4
_BOUNDARY_EPSILON = 1e-6


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling 2004). The index must fit in 63 bits."""
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_mask * level_bit
            axis ^= swap_mask
    keys, parity = np.zeros(len(coords), np.int64), 0
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ axis >> level & 1
            keys = 2 * keys + parity
    return keys


class HilbertCurves(NamedTuple):
    """Random projections from vectors to a grid, one per curve.

    Maximum inner product search is first reduced to nearest neighbour search (Bachrach et al. 2014): candidates get
    an extra component that places them on a sphere, and queries are scaled onto its equator.
    """

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        """Generate random projections, standardize them on a sample of the vectors, and randomly shift each grid."""
        rng = np.random.default_rng(seed)
        augmented = _project_onto_sphere(sample, radius)
        directions = rng.standard_normal(
            (num_curves, max(augmented.shape[1], AXES), AXES)
        )
        projections = np.linalg.qr(directions).Q[:, : augmented.shape[1]]
        projections /= np.maximum(
            (augmented @ projections).std(axis=1, keepdims=True), 1e-9
        )
        shifts = rng.uniform(-0.25, 0.25, (num_curves, 1, AXES)) - (
            augmented @ projections
        ).mean(axis=1, keepdims=True)
        return cls(radius, projections, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per candidate and one column per curve."""
        return np.transpose(
            [_grid_keys(points) for points in self._project(vectors, self.radius)]
        )

    def probe_keys(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """Return ``probes`` multi-probe search keys per query and curve, the most promising first.

        A curve traverses one orthant at a time, so neighbours on opposite sides of a boundary get distant keys.
        The first probe is the query itself. The others are its nearest points in the orthants with the lowest
        crossing cost (cf. Lv et al. 2007).
        """
        num_axes = min(AXES, (probes - 1).bit_length() + _SPARE_AXES)
        flip_masks = (np.arange(1 << num_axes)[:, None] >> np.arange(AXES) & 1).astype(
            bool
        )
        keys = []
        for points in self._project(
            queries, np.linalg.norm(queries, axis=1, keepdims=True)
        ):
            nearest_orthants = np.argsort(
                np.abs(points) @ flip_masks.T, axis=1, kind="stable"
            )[:, :probes]
            flipped_coords = np.where(points < 0, _BOUNDARY_EPSILON, -_BOUNDARY_EPSILON)
            probe_points = np.where(
                flip_masks[nearest_orthants], flipped_coords[:, None], points[:, None]
            )
            keys.append(_grid_keys(probe_points.reshape(-1, AXES)).reshape(-1, probes))
        return np.stack(keys, axis=1)

    def _project(self, vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
        return _project_onto_sphere(vectors, radius) @ self.projections + self.shifts


def _grid_keys(points: np.ndarray) -> np.ndarray:
    # tanh spreads the points roughly uniformly over the grid and keeps outliers in bounds.
    normalized = 0.5 + 0.5 * np.tanh(0.85 * points)
    return hilbert_keys(
        np.minimum(normalized * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS
    )


def _project_onto_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
