"""Binary quantization of unit vectors with unbiased inner product estimates.

A code holds the sign bits of a randomly rotated vector. Dividing it by a stored correction factor
(the inner product of code and vector) gives the vector plus an orthogonal error with a uniformly
random direction (Gao and Long, "RaBitQ", SIGMOD 2024). The paper compares a code with an exact
vector. In a self-join both sides are quantized, and sharing a rotation would correlate their
errors, so every vector is encoded with two independent rotations, one per join side.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from edgeframe.llm.vectors import rowwise_dot

# Pad low-dimensional vectors to this many bits before rotating, to tighten the error bounds.
_MIN_BITS = 256


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer for ``dims``-dimensional vectors. Rotations are deterministic per seed."""

    dims: int
    seed: int

    @cached_property
    def _rotations(self) -> np.ndarray:
        n_bits = max(_MIN_BITS, 8 * math.ceil(self.dims / 8))
        gaussian = np.random.default_rng([self.seed, 0]).standard_normal(
            (2, n_bits, self.dims)
        )
        return np.linalg.qr(gaussian).Q.astype(np.float32)

    @cached_property
    def code_type(self) -> np.dtype:
        """Structured dtype holding the correction factor and packed sign bits per join side."""
        n_bytes = self._rotations.shape[1] // 8
        return np.dtype([("factors", "<f4", 2), ("signs", np.uint8, (2, n_bytes))])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        codes = np.empty(len(unit_vectors), self.code_type)
        for side, rotation in enumerate(self._rotations):
            rotated = unit_vectors.astype(np.float32) @ rotation.T
            codes["factors"][:, side] = np.abs(rotated).sum(1)
            codes["signs"][:, side] = np.packbits(rotated > 0, axis=1)
        return codes

    def decode(self, codes: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased vector estimates and the squared norm of each estimate's error."""
        signs = (
            np.unpackbits(codes["signs"][:, side], axis=1).astype(np.float32) * 2 - 1
        )
        estimates = signs @ self._rotations[side] / codes["factors"][:, side, None]
        return estimates, np.maximum(rowwise_dot(estimates, estimates) - 1, 0)

    def margin(self, cosine, left_error, right_error, risk: float):
        """Return a bound on underestimating ``cosine``, exceeded with probability about ``risk``."""
        variance = (left_error + right_error) * (
            1 - cosine**2
        ) + left_error * right_error
        # The constant allows for float32 rounding error.
        return np.sqrt(-2 * math.log(risk) * variance / max(self.dims - 1, 1)) + 1e-4
