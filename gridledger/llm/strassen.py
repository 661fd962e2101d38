"""Exact products of integer matrices (Strassen, "Gaussian elimination is not optimal", 1969)."""

import numpy as np

# Fall back to standard multiplication when any dimension is at most this size.
LEAF_SIZE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices using Strassen's algorithm.

    Odd dimensions are zero-padded. Intermediate overflow is harmless: every step is exact modulo
    2**64, so a result is correct as long as it fits in 64 bits.
    """
    if min(*left.shape, len(right)) <= leaf_size:
        return left @ right.T
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = inner_products(a11 + a22, b11 + b22, leaf_size)
    m2 = inner_products(a21 + a22, b11, leaf_size)
    m3 = inner_products(a11, b12 - b22, leaf_size)
    m4 = inner_products(a22, b21 - b11, leaf_size)
    m5 = inner_products(a11 + a12, b22, leaf_size)
    m6 = inner_products(a21 - a11, b11 + b12, leaf_size)
    m7 = inner_products(a12 - a22, b21 + b22, leaf_size)
    products = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return products[: len(left), : len(right)]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
