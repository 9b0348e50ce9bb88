"""Matrix-free Jacobi-Davidson solver for a symmetric matrix's leading eigenpairs (Sleijpen and van der Vorst, 1996).

A matrix product may require a full table scan, so all operations work on blocks of columns: one product
covers every unconverged eigenpair. Only a few such blocks are held in memory, never the matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Extra eigenpairs to refine, so that a small gap after the last requested eigenvalue does not slow convergence.
GUARD_PAIRS = 4

# Before each expansion, the search space is truncated to this many blocks of its best Ritz vectors.
RESTART_BLOCKS = 3


def leading_eigenpairs(
    product: MatrixProduct,
    dimension: int,
    k: int,
    inner_steps: int = 8,
    max_iterations: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a positive semi-definite matrix and their unit eigenvectors.

    Eigenvalues are in descending order and eigenvectors are columns. Each iteration extracts the best pairs from
    the search space by Rayleigh-Ritz, locks the leading ones whose residuals are within rounding error, and
    expands the space with a correction for each unconverged pair.
    """
    k = min(k, dimension)
    tolerance = 4 * np.sqrt(dimension) * np.finfo(float).eps
    eigenvalues = np.empty(0)
    locked = np.empty((dimension, 0))
    basis = _orthonormalise_against(
        np.random.default_rng(0).standard_normal((dimension, k + GUARD_PAIRS)), locked
    )
    images = product(basis)
    for _ in range(max_iterations):
        ritz_values, basis, images = _rayleigh_ritz(
            basis, images, RESTART_BLOCKS * (k + GUARD_PAIRS)
        )
        active = slice(k - len(eigenvalues) + GUARD_PAIRS)
        full_basis = np.hstack([locked, basis])
        residuals = _project_out(
            full_basis, images[:, active] - basis[:, active] * ritz_values[active]
        )
        norms = np.linalg.norm(residuals, axis=0)
        is_unconverged = norms > tolerance * max(
            eigenvalues.max(initial=0), ritz_values[0]
        )
        correction_operator = partial(
            _apply_projected_operator, product, np.hstack([locked, basis[:, active]])
        )
        # A Ritz value underestimates its eigenvalue by at most the residual norm. Adding the norm to the shift
        # steers early iterations towards the top of the spectrum.
        shifts = (ritz_values[active] + norms)[is_unconverged]

        n_converged = np.append(is_unconverged, True).argmax()
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if len(eigenvalues) >= k:
            order = np.argsort(-eigenvalues, kind="stable")[:k]
            return eigenvalues[order], locked[:, order]

        corrections = minres(
            partial(correction_operator, shifts),
            -residuals[:, is_unconverged],
            inner_steps,
        )
        new_vectors = _orthonormalise_against(corrections, full_basis)
        new_vectors = (
            new_vectors
            if new_vectors.size
            else _orthonormalise_against(residuals[:, is_unconverged], full_basis)
        )
        basis = np.hstack([basis[:, n_converged:], new_vectors])
        images = np.hstack([images[:, n_converged:], product(new_vectors)])
    raise ArithmeticError(
        f"Only {len(eigenvalues)} of {k} eigenpairs converged in {max_iterations} iterations."
    )


def minres(
    operator: MatrixProduct, rhs: np.ndarray, max_steps: int, reduction: float = 0.02
) -> np.ndarray:
    """Solve one symmetric system per column with MINRES (Paige and Saunders, 1975).

    Stops when every relative residual is at most ``reduction``, or after ``max_steps`` iterations.
    """
    beta = residual = np.linalg.norm(rhs, axis=0)
    tolerance = reduction * beta
    lanczos = _safe_divide(rhs, beta)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cos = prev_cos = np.ones_like(beta)
    sin = prev_sin = np.zeros_like(beta)
    for _ in range(max_steps):
        image = operator(lanczos) - beta * prev_lanczos
        alpha = np.vecdot(lanczos, image, axis=0)
        image = image - alpha * lanczos
        next_beta = np.linalg.norm(image, axis=0)

        # Apply the last two Givens rotations and a new one to triangularise this column of the tridiagonal matrix.
        unrotated = cos * alpha - prev_cos * sin * beta
        diagonal = np.hypot(unrotated, next_beta)
        prev_terms = (
            sin * alpha + prev_cos * cos * beta
        ) * direction + prev_sin * beta * prev_direction
        prev_cos = cos
        prev_sin = sin
        cos = _safe_divide(unrotated, diagonal)
        sin = _safe_divide(next_beta, diagonal)
        prev_direction = direction
        direction = _safe_divide(lanczos - prev_terms, diagonal)
        solution = solution + cos * residual * direction
        residual = -sin * residual
        if (np.abs(residual) <= tolerance).all():
            break
        prev_lanczos = lanczos
        lanczos = _safe_divide(image, next_beta)
        beta = next_beta
    return solution


def _apply_projected_operator(
    product: MatrixProduct, fixed: np.ndarray, shifts: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Apply the correction equation operator: the matrix, shifted per column, with ``fixed`` projected out."""
    block = _project_out(fixed, block)
    return _project_out(fixed, product(block) - block * shifts)


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    projected = basis.T @ images
    ritz_values, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    top_vectors = eigenvectors[:, ::-1][:, :max_pairs]
    return ritz_values[::-1][:max_pairs], basis @ top_vectors, images @ top_vectors


def _orthonormalise_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the component of ``block`` orthogonal to ``basis``."""
    normalised = _safe_divide(block, np.linalg.norm(block, axis=0))
    singular_vectors, singular_values, _ = np.linalg.svd(
        _project_out(basis, _project_out(basis, normalised)), full_matrices=False
    )
    return np.linalg.qr(
        _project_out(basis, singular_vectors[:, singular_values > 1e-8])
    )[0]


def _project_out(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning zero where the denominator is zero so exactly solved columns stay unchanged."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
