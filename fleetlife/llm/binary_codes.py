"""Binary quantisation of unit vectors with unbiased inner-product estimates (Gao and Long, 2024).

Each vector is randomly rotated and quantised to the signs of its components, which identify a
hypercube vertex. Its *correction factor* is the inner product of the rotated vector and that vertex,
both of unit length. The vertex's inner product with a rotated query vector, divided by the factor,
is an unbiased estimate of the inner product of the two original vectors.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser that encodes and compares vectors using a fixed random ``rotation``."""

    rotation: np.ndarray

    @classmethod
    def draw(cls, dimension: int, rng: np.random.Generator) -> "Quantiser":
        orthogonal, triangular = np.linalg.qr(
            rng.standard_normal((dimension, dimension))
        )
        return cls((orthogonal * np.sign(np.diag(triangular))).astype(np.float32))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction factor of each row."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        factors = np.abs(rotated).sum(axis=1) / len(self.rotation) ** 0.5
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate inner products, with one row per code and one column per unit vector."""
        dimension = len(self.rotation)
        vertices = (
            2 * np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) - 1
        )
        vertices /= dimension**0.5 * factors[:, None]
        return vertices @ (unit_vectors.astype(np.float32) @ self.rotation).T

    def standard_errors(self, factors: np.ndarray, inner_product: float) -> np.ndarray:
        """Return the standard error of each code's estimate, given the true ``inner_product``."""
        variances = np.maximum(factors**-2 - 1, 0) * (1 - inner_product**2)
        return np.sqrt(variances / max(len(self.rotation) - 1, 1))


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length, in double precision and without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
