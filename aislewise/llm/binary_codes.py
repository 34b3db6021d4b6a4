"""Binary quantization of unit vectors with correction factors, based on RaBitQ (Gao and Long 2024).

A code stores the sign bits of a randomly rotated vector, and its correction factor is the cosine similarity
between the vector and those signs. Dividing the signs by the factor gives an unbiased estimate of the vector.
Each vector gets two codes from independent rotations, so the dot product of one vector's first estimate and
another's second is an unbiased estimate of their cosine similarity that needs neither original vector.
"""

import math

import numpy as np

_MIN_CODE_BITS = 256


class BinaryQuantizer:
    """Quantizer that encodes vectors of a fixed dimension using two seeded random rotations."""

    def __init__(self, dimension: int, seed: int):
        self.bits = max(_MIN_CODE_BITS, 8 * math.ceil(dimension / 8))
        gaussian = np.random.default_rng([seed, dimension]).normal(
            size=(2, self.bits, self.bits)
        )
        orthogonal, triangular = np.linalg.qr(gaussian)
        rotations = (
            orthogonal * np.sign(np.diagonal(triangular, axis1=1, axis2=2))[:, None]
        )
        self._rotations = np.hstack(rotations[:, :dimension])
        self._first_to_second = (rotations[0].T @ rotations[1]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's two codes, packed into one row of bytes, and its two correction factors."""
        rotated = unit_vectors @ self._rotations
        factors = np.abs(rotated).reshape(len(unit_vectors), 2, self.bits).sum(
            axis=2
        ) / math.sqrt(self.bits)
        return np.packbits(rotated > 0, axis=1), factors.astype(np.float32)

    def estimates(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Estimate pairwise cosine similarities. Entry ``(i, j)`` uses the first code of i and the second of j."""
        signs = (
            np.unpackbits(codes, axis=1).reshape(len(codes), 2, self.bits)
            * np.float32(2)
            - 1
        )
        vectors = signs / (factors[:, :, None] * math.sqrt(self.bits))
        return vectors[:, 0] @ self._first_to_second @ vectors[:, 1].T

    def deviations(self, factors: np.ndarray, cosine: float | np.ndarray) -> np.ndarray:
        """Return the standard error of each estimate, assuming the pair's true similarity is ``cosine``."""
        variance = np.maximum(1 / factors**2 - 1, 0)
        row_var, col_var = variance[:, :1], variance[:, 1]
        return np.sqrt(
            ((1 - cosine**2) * (row_var + col_var) + row_var * col_var)
            / (self.bits - 1)
        )

    def undecided(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        threshold: float | np.ndarray,
        z_score: float,
    ) -> np.ndarray:
        """Return a mask of candidate pairs whose upper confidence bounds reach the threshold in both directions."""
        is_candidate = (
            self.estimates(codes, factors)
            + z_score * self.deviations(factors, threshold)
            >= threshold
        )
        return is_candidate & is_candidate.T


def compute_residuals(
    unit_vectors: np.ndarray, origin: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized residuals and residual norms of unit vectors relative to an origin inside the unit ball."""
    norms = np.linalg.norm(unit_vectors - origin, axis=1)
    return (unit_vectors - origin) / norms[:, None], norms


def residual_threshold(
    threshold: float, norm_a: np.ndarray, norm_b: np.ndarray
) -> np.ndarray:
    """Convert a cosine threshold on unit vectors to the equivalent threshold on residuals with the given norms."""
    return np.clip(
        (norm_a**2 + norm_b**2 - 2 * (1 - threshold)) / (2 * norm_a * norm_b), -1, 1
    )


def select_lsh_bits(
    n_vectors: int, bucket_size: int, threshold: float, recall: float, seed: int
) -> np.ndarray:
    """Select the code bits that form the bucket key of each LSH table.

    Uses enough bits for buckets of about ``bucket_size`` unrelated vectors, and enough tables that
    a pair at the threshold shares a bucket with probability ``recall``.
    """
    n_bits = 2 * _MIN_CODE_BITS
    p_flip = math.acos(threshold) / math.pi
    key_bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / bucket_size)))
    hamming_pmf = np.array(
        [
            math.comb(n_bits, k) * p_flip**k * (1 - p_flip) ** (n_bits - k)
            for k in range(n_bits + 1)
        ]
    )
    p_miss = np.array(
        [
            1 - math.comb(n_bits - k, key_bits) / math.comb(n_bits, key_bits)
            for k in range(n_bits + 1)
        ]
    )
    n_tables = 1
    while hamming_pmf @ p_miss**n_tables > 1 - recall:
        n_tables += 1
    rng = np.random.default_rng(seed)
    return np.stack(
        [rng.choice(n_bits, key_bits, replace=False) for _ in range(n_tables)]
    )


def buckets(codes: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    """Return the bucket ID of each code (row) in each LSH table (column)."""
    return np.unpackbits(codes, axis=1)[:, bit_indices] @ (
        1 << np.arange(bit_indices.shape[1])
    )
