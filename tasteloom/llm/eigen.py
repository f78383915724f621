"""Symmetric eigendecomposition, computed in single precision and refined to double using matrix products.

The iterative refinement follows Ogita and Aishima (2018) and roughly doubles the correct digits per step. It cannot
separate eigenvectors whose eigenvalues are closer than the current error. Such a cluster is shifted to zero, which
widens its relative gaps, and solved as a smaller subproblem (Ogita and Aishima 2019).
"""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 20
# Eigenvalues are clustered unless their gap exceeds this multiple of the current error.
CLUSTER_MARGIN = 100
# Dividing by a smaller gap would amplify rounding errors enough to corrupt the correction.
MIN_EIGENVALUE_GAP = 1e-6


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in ascending order and orthonormal eigenvectors as columns, both to double precision."""
    scale = np.abs(matrix).sum(axis=1).max(initial=0) or 1.0
    matrix, tolerance = matrix / scale, 2 * np.finfo(float).eps * (
        1 + np.sqrt(len(matrix))
    )
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(MAX_ITERATIONS):
        values, vectors, error = _refine_eigenpairs(matrix, vectors)
        if error <= tolerance:
            return scale * values, vectors
        for cluster in _find_clusters(values, _cluster_gap_threshold(error)):
            basis = vectors[:, cluster]
            shift = (values[cluster[0]] + values[cluster[-1]]) / 2
            shifted = basis.T @ (matrix @ basis - shift * basis)
            if np.abs(shifted).max() > tolerance / 2:
                vectors[:, cluster] = (
                    basis @ compute_eigenpairs((shifted + shifted.T) / 2)[1]
                )
    raise ArithmeticError(
        f"the eigenvectors are still off by {error:.1e} after {MAX_ITERATIONS} steps"
    )


def _refine_eigenpairs(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one refinement step. Return the sorted eigenvalues, their refined vectors and the input vectors' error."""
    gram_residual = np.eye(len(vectors)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    coupling = projected + gram_residual * values - np.diag(values)
    error = np.abs([coupling, gram_residual]).max(initial=0)

    gaps = values - values[:, None]
    correction = np.divide(
        coupling,
        gaps,
        out=gram_residual / 2,
        where=np.abs(gaps) > _cluster_gap_threshold(error),
    )
    order = np.argsort(values, kind="stable")
    return values[order], (vectors + vectors @ correction)[:, order], error


def _cluster_gap_threshold(error: float) -> float:
    return max(CLUSTER_MARGIN * error, MIN_EIGENVALUE_GAP)


def _find_clusters(sorted_values: np.ndarray, max_gap: float) -> list[np.ndarray]:
    """Return the indices of each run of two or more values in which neighbours differ by at most ``max_gap``."""
    runs = np.split(
        np.arange(len(sorted_values)),
        np.flatnonzero(np.diff(sorted_values) > max_gap) + 1,
    )
    return [run for run in runs if len(run) > 1]
