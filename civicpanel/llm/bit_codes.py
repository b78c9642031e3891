"""Binary quantisation of unit vectors using a random rotation, based on RaBitQ (SIGMOD 2024).

Each vector's residual from a centroid is randomly rotated and reduced to its sign bits. Correcting by
the cosine between the residual and its sign vector gives an unbiased estimate of any inner product.
The same cosine determines the standard error of the estimate.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np


class BinaryCodes(NamedTuple):
    """Packed sign bits and three correction scalars for each vector in a batch."""

    bits: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    shift: np.ndarray


class Quantiser:
    """Binary quantiser for vectors around a centroid. Codes use ``max(bits, dimension)`` bits, rounded up to bytes."""

    def __init__(self, centroid: np.ndarray, bits: int, seed: int):
        self._centre = centroid
        self._bits = -(-max(bits, len(centroid)) // 8) * 8
        self._rotation = _rotation(len(centroid), self._bits, seed)

    def encode(self, unit_vectors: np.ndarray) -> BinaryCodes:
        """Encode unit vectors as binary codes."""
        residuals = unit_vectors - self._centre
        rotated = residuals @ self._rotation
        squared_norms = np.square(residuals).sum(axis=1)
        projections = np.abs(rotated).sum(axis=1) / np.sqrt(self._bits)
        scale = np.divide(
            squared_norms,
            projections,
            out=np.zeros(len(unit_vectors)),
            where=projections > 0,
        )
        error = np.sqrt(
            np.maximum(np.square(scale) - squared_norms, 0) / (self._bits - 1)
        )
        corrections = (
            values.astype(np.float32)
            for values in (scale, error, residuals @ self._centre)
        )
        return BinaryCodes(np.packbits(rotated > 0, axis=1), *corrections)

    def estimate(
        self, queries: np.ndarray, codes: BinaryCodes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated inner products and standard error bounds for each unit query and encoded vector."""
        residuals = queries - self._centre
        rotated = (residuals @ self._rotation / np.sqrt(self._bits)).astype(np.float32)
        signs = np.unpackbits(codes.bits, axis=1).astype(np.float32) * 2 - 1
        products = (
            rotated @ signs.T * codes.scale
            + codes.shift
            + (queries @ self._centre).astype(np.float32)[:, None]
        )
        return products, np.outer(
            np.linalg.norm(residuals, axis=1).astype(np.float32), codes.error
        )


@lru_cache(maxsize=4)
def _rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return the first ``dimension`` rows of a random rotation matrix for vectors zero-padded to length ``bits``."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))
    return (q * np.sign(np.diag(r))).T
