"""Binary quantization of unit vectors with unbiased inner-product estimates (RaBitQ: Gao and Long, SIGMOD 2024).

A code holds the sign bits of a randomly rotated vector, and its correction factor is the cosine similarity between the
two. Inverting the rotation and dividing by the factor gives the original vector plus zero-mean noise of known variance.
Each vector is encoded under two independent rotations, so the first code of one vector and the second code of another
give an unbiased estimate of their inner product without access to either original vector.
"""

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import to_matrix

MIN_CODE_BITS = 256


class Codebook:
    """Two random rotations for quantizing vectors of a given dimension, zero-padded to the code length."""

    def __init__(self, dimension: int):
        self.dimension = dimension
        self.bits = max(MIN_CODE_BITS, -(-dimension // 64) * 64)
        gaussians = np.random.default_rng(dimension).standard_normal(
            (2, self.bits, dimension)
        )
        self._rotations = np.linalg.qr(gaussians).Q

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's two codes, packed into one row of 64-bit words, and their correction factors."""
        rotated = (vectors @ self._rotations.reshape(-1, self.dimension).T).reshape(
            len(vectors), 2, self.bits
        )
        codes = (
            np.packbits(rotated > 0, axis=2).reshape(len(vectors), -1).view(np.int64)
        )
        return codes, (np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)).astype(
            np.float32
        )

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors reconstructed from code 0 or 1, and their per-dimension noise variance."""
        bits = np.unpackbits(
            codes.view(np.uint8).reshape(len(codes), 2, self.bits // 8)[:, code_index],
            axis=1,
        )
        factors = factors[:, code_index]
        vectors = (2 * bits.astype(np.float32) - 1) @ self._rotations[
            code_index
        ].astype(np.float32)
        return vectors / (factors[:, None] * self.bits**0.5), np.maximum(
            factors**-2 - 1, 0
        ) / (self.bits - 1)

    def may_reach(
        self, left: tuple, right: tuple, threshold: float, deviations: float
    ) -> tuple[np.ndarray, ...]:
        """Return the row index pairs whose upper confidence bound on similarity is at least `threshold`.

        `left` and `right` are `(codes, factors)` tuples.
        """
        (left_vectors, left_variance), (right_vectors, right_variance) = self.decode(
            *left, 0
        ), self.decode(*right, 1)

        def margin(var_a, var_b):
            return (
                deviations
                * np.sqrt(
                    (1 - threshold**2) * (var_a + var_b)
                    + self.dimension * var_a * var_b
                )
                + 1e-4
            )

        estimates = left_vectors @ right_vectors.T
        max_margin = margin(left_variance.max(initial=0), right_variance.max(initial=0))
        rows, columns = np.nonzero(estimates >= threshold - max_margin)
        is_candidate = (
            estimates[rows, columns]
            + margin(left_variance[rows], right_variance[columns])
            >= threshold
        )
        return rows[is_candidate], columns[is_candidate]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors, which must be finite, non-zero and of equal dimension."""
    vectors = rescale_vectors(to_matrix(embeddings))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
