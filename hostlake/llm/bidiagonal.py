"""Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X that is accessed only through passes over its rows.

Step j multiplies by X and then by its transpose:

    alpha[j] u[j] = X v[j] - beta[j-1] u[j-1]          beta[j] v[j+1] = X' u[j] - alpha[j] v[j]

Each new vector is fully reorthogonalised against its left or right basis. The alphas and betas form a small bidiagonal
matrix, whose singular values and vectors converge to the leading ones of X.

A left vector u has one entry per row, so it is stored implicitly as the short vector w with u = X w, and each task
computes its own entries. Both products thus take a single pass, and executors remain stateless. To keep w small
when X is nearly singular, X is augmented with the rows of a scaled identity matrix. This damping preserves the right
singular vectors and adds a known constant to the squared singular values.
"""

from collections.abc import Callable

import numpy as np

# Takes w and returns X' u followed by the squared norm of u, where u = X w.
MatVecFn = Callable[[np.ndarray], np.ndarray]

_TOLERANCE = 1e-14


def truncated_svd(
    matvec: MatVecFn, dimensions: int, k: int, frobenius_norm_sq: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values in descending order, and their right singular vectors as rows.

    ``frobenius_norm_sq`` is the sum of all squared entries and must be positive. Runs at most one pass per dimension.
    A start vector finds a repeated singular value only once, and each further copy takes as many steps again. Early
    stopping therefore requires the values to stay converged and unchanged for as many steps as it took to find them.
    """
    rng = np.random.default_rng(0)
    damping = frobenius_norm_sq / dimensions
    right_basis = left_basis = gram_products = np.empty((0, dimensions))
    alphas = []
    betas = []
    top_values = np.empty(0)
    last_unstable_step = 0
    right = _normalize(rng.standard_normal(dimensions))
    for step in range(1, dimensions + 1):
        left = right - betas[-1] * left_basis[-1] if betas else right
        *gram_product, norm_sq = matvec(left)
        gram_product = np.array(gram_product) + damping * left
        norm_sq = norm_sq + damping * left @ left

        projections = left_basis @ gram_product
        alphas.append(np.sqrt(norm_sq - projections @ projections))
        left_basis = np.vstack(
            [left_basis, (left - projections @ left_basis) / alphas[-1]]
        )
        gram_products = np.vstack(
            [gram_products, (gram_product - projections @ gram_products) / alphas[-1]]
        )
        right_basis = np.vstack([right_basis, right])
        residual = _orthogonalize(gram_products[-1] - alphas[-1] * right, right_basis)

        bidiag_u, singular_values, bidiag_vt = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        beta = np.linalg.norm(residual)
        tolerance = _TOLERANCE * singular_values[0]
        has_converged = beta * np.abs(bidiag_u[-1, :k]).max() <= tolerance
        if not (
            has_converged
            and len(top_values) == k
            and np.allclose(top_values, singular_values[:k], 0, 100 * tolerance)
        ):
            last_unstable_step = step
        top_values = singular_values[:k]
        if step in (dimensions, 2 * last_unstable_step):
            break
        betas.append(beta if beta > tolerance else 0.0)
        right = _normalize(
            residual
            if betas[-1]
            else _orthogonalize(rng.standard_normal(dimensions), right_basis)
        )
    return top_values**2 - damping, bidiag_vt[:k] @ right_basis


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalize ``vector`` against ``basis``. A second Gram-Schmidt pass corrects rounding error from the first."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
