"""Symmetric eigendecomposition, computed in single precision and refined to double (Ogita and Aishima, 2018, 2019).

Each refinement step takes four matrix products, and convergence is quadratic. The step divides by eigenvalue gaps, so
it cannot resolve clustered eigenvalues. Each cluster is shifted to lie around 0, where its relative gaps are large,
and solved recursively as a smaller eigenproblem.
"""

from __future__ import annotations

import numpy as np

_MAX_REFINEMENTS = 12
# The remaining error is the square of the correction, so a correction below this leaves only rounding error.
_CONVERGENCE_TOLERANCE = np.sqrt(np.finfo(float).eps)
# Eigenvalues are clustered unless their gap exceeds this multiple of the largest coupling between two vectors.
_GAP_FACTOR = 100


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Signs are normalised so that each eigenvector's largest-magnitude entry is positive.
    """
    vectors = _solve_eigenvectors(
        matrix, noise=np.finfo(float).eps * np.abs(matrix).max()
    )
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def compute_float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute float32 eigenvectors after scaling the matrix into float32 range and downcasting it."""
    return np.linalg.eigh(
        (matrix / np.abs(matrix).max()).astype(np.float32)
    ).eigenvectors


def compute_correction(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the correction ``E`` for the refinement ``vectors @ (I + E)``, and the unresolved eigenvalue clusters."""
    orthogonality_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    projected = (projected + projected.T) / 2
    values = projected.diagonal() / (1 - orthogonality_error.diagonal())
    coupling = projected + orthogonality_error * values
    np.fill_diagonal(coupling, 0)

    min_gap = max(
        _GAP_FACTOR * np.abs(coupling).max(),
        _GAP_FACTOR * _CONVERGENCE_TOLERANCE * np.abs(values).max(),
    )
    order = np.argsort(values)
    starts_cluster = np.diff(values[order], prepend=-np.inf) > min_gap
    cluster_ids = starts_cluster.cumsum()[np.argsort(order)]
    correction = np.divide(
        coupling,
        values - values[:, None],
        out=orthogonality_error / 2,
        where=cluster_ids != cluster_ids[:, None],
    )
    return correction, [
        members
        for members in np.split(order, np.flatnonzero(starts_cluster))
        if len(members) > 1
    ]


def _solve_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Compute float64 eigenvectors, treating entries up to ``noise`` as rounding error from the original matrix."""
    identity = np.eye(len(matrix))
    if np.abs(matrix * (1 - identity)).max() <= noise:
        return identity
    vectors = compute_float32_eigenvectors(matrix).astype(np.float64)
    for _ in range(_MAX_REFINEMENTS):
        correction, clusters = compute_correction(matrix, vectors)
        vectors += vectors @ correction
        for members in clusters:
            basis = vectors[:, members]
            transformed = matrix @ basis
            shifted = basis.T @ (
                transformed
                - basis * np.vdot(basis, transformed) / np.vdot(basis, basis)
            )
            vectors[:, members] = basis @ _solve_eigenvectors(
                (shifted + shifted.T) / 2, noise
            )
        if np.abs(correction).max() < _CONVERGENCE_TOLERANCE:
            return vectors
    raise ArithmeticError(
        f"The eigenvectors had not settled after {_MAX_REFINEMENTS} refinements."
    )
