"""Cholesky decomposition and inversion of a symmetric matrix using only matrix products.

LAPACK cannot skip a linearly dependent column. In some NumPy builds its threaded routines also
deadlock on large matrices after the process forks, which PySpark does to launch the JVM.
"""

import numpy as np


def cholesky(matrix: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
    """Return the lower Cholesky factor. Columns with a pivot at or below tolerance stay zero."""
    factor = np.zeros_like(matrix)
    for k, tolerance in enumerate(tolerances):
        residual = matrix[k:, k] - factor[k:, :k] @ factor[k, :k]
        if residual[0] > tolerance:
            factor[k:, k] = residual / np.sqrt(residual[0])
    return factor


def invert_lower(factor: np.ndarray) -> np.ndarray:
    """Invert a lower triangular matrix by forward substitution."""
    inverse = np.diag(1 / factor.diagonal())
    for k in range(len(factor)):
        inverse[k, :k] = -(factor[k, :k] @ inverse[:k, :k]) / factor[k, k]
    return inverse
