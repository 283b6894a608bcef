"""Leading eigenpairs of a symmetric matrix that is known only through its products.

Jacobi-Davidson: the best pairs of a search space are taken by Rayleigh-Ritz, and
the space grows by solutions of the projected correction equation
``(I - QQ')(A - value I)(I - QQ') t = -residual``, solved roughly by MINRES. All
wanted pairs advance together, so one product serves a block of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``A x = b`` for every column ``b``, by ``steps`` products."""
    beta = np.linalg.norm(right, axis=0)
    solution = np.zeros_like(right)
    before, basis = np.zeros_like(right), right / np.where(beta > 0, beta, 1)
    older, old = np.zeros_like(right), np.zeros_like(right)
    cosines, sines = [np.ones_like(beta)] * 2, [np.zeros_like(beta)] * 2
    left_over = beta.copy()
    beta = np.zeros_like(beta)
    for _ in range(steps):
        image = product(basis) - beta * before
        alpha = np.sum(basis * image, axis=0)
        image -= alpha * basis
        next_beta = np.linalg.norm(image, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, then a new one.
        far = sines[0] * beta
        near = cosines[0] * beta * cosines[1] + sines[1] * alpha
        here = cosines[1] * alpha - sines[1] * cosines[0] * beta
        length = np.hypot(here, next_beta)
        safe = np.where(length > 0, length, 1)
        cosines, sines = [cosines[1], here / safe], [sines[1], next_beta / safe]
        direction = (basis - far * older - near * old) / safe
        solution += np.where(length > 0, cosines[1] * left_over, 0) * direction
        left_over = -sines[1] * left_over
        older, old = old, direction
        before, basis = basis, image / np.where(next_beta > 0, next_beta, 1)
        beta = next_beta
    return solution


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns ``against``."""
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-8 * max(sizes.max(initial=0), 1e-300)]
    return vectors


def leading_pairs(product: Product, size: int, wanted: int, tolerance: float = 1e-13, inner_steps: int = 3,
                  most_rounds: int = 200, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by a block of columns. A pair is locked once its
    residual is below ``tolerance`` times the largest eigenvalue. Locked vectors leave
    the search space, which restarts from its best vectors when it holds six times
    the wanted number. Raises ``ArithmeticError`` if ``most_rounds`` do not suffice.
    """
    wanted = min(wanted, size)
    locked, locked_values = np.zeros((size, 0)), np.zeros(0)
    start = np.random.default_rng(seed).standard_normal((size, min(size, 2 * wanted)))
    basis = orthonormal(start, locked)
    images = product(basis)
    for _ in range(most_rounds):
        inside = basis.T @ images
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        missing = wanted - len(locked_values)
        residuals = images[:, :missing] - basis[:, :missing] * values[:missing]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(values[0], locked_values.max(initial=0))
        found = np.linalg.norm(residuals, axis=0) <= tolerance * largest
        # Only a leading run is locked: a larger value may still be on its way behind an open pair.
        done = missing if found.all() else int(np.argmin(found))
        locked = np.hstack((locked, basis[:, :done]))
        locked_values = np.append(locked_values, values[:done])
        if done == missing:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        basis, images, values, residuals = basis[:, done:], images[:, done:], values[done:], residuals[:, done:]
        if basis.shape[1] > 6 * wanted:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        open_pairs = residuals.shape[1]
        around = np.hstack((locked, basis[:, :open_pairs]))

        def corrected(block: np.ndarray) -> np.ndarray:
            block = block - around @ (around.T @ block)
            image = product(block) - block * values[:open_pairs]
            return image - around @ (around.T @ image)

        residuals -= around @ (around.T @ residuals)
        steps = minres(corrected, -residuals, inner_steps)
        more = orthonormal(steps, np.hstack((locked, basis)))
        if not more.shape[1]:  # nothing new came of it: search in a fresh direction
            more = orthonormal(np.random.default_rng(seed + 1).standard_normal((size, wanted)), np.hstack((locked, basis)))
        if more.shape[1]:
            basis, images = np.hstack((basis, more)), np.hstack((images, product(more)))
    raise ArithmeticError(f"{wanted - len(locked_values)} eigenpairs did not converge in {most_rounds} rounds")
